"""Streaming fare anomaly alerts for overpriced short trips."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.operators.fares import AnomalyRule
from fleetlake.schemas import RIDE
from fleetlake.sources.avro import read_records
from fleetlake.sources.stored import SnapshotTable
from fleetlake.streaming.queries import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    parquet_sink,
    start_query,
    supervise_queries,
)

_RIDE_FIELDS = (
    "request_id",
    "driver_name",
    "distance_km",
    "traffic_delay_multiplier",
    "fare_euros",
)
_ALERT_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, request_id string, driver_name string, "
    "fare_euros double, fence_euros double"
)


@dataclass(frozen=True)
class FareAlerts:
    """Write fare alerts for a stream of ride `messages` to a table under `root`.

    The outlier threshold (fence) is computed from `past_rides` once, before the first start, and persisted across
    restarts.
    """

    messages: DataFrame
    past_rides: DataFrame
    root: str
    rule: AnomalyRule = AnomalyRule()

    def fence_euros(self) -> float | None:
        """Return the persisted outlier threshold, computing it on first use, or `None` if the cohort is empty."""
        table = SnapshotTable(self.messages.sparkSession, f"{self.root}/fence")
        threshold_df = (
            table.read()
            if table.committed()
            else table.replace(self.rule.fence(self.past_rides))
        )
        row = threshold_df.first()
        return row.fence_euros if row else None

    def start(self, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start or resume the alert query, which is stateless and requires no shuffle."""
        threshold = F.lit(self.fence_euros()).cast("double")
        alerts = self.rule.above(
            read_records(self.messages, RIDE, _RIDE_FIELDS), threshold
        )
        writer = parquet_sink(
            alerts.select(*StructType.fromDDL(_ALERT_SCHEMA).names),
            f"{self.root}/alerts",
        )
        return start_query(writer, "fare_alerts", f"{self.root}/checkpoint", trigger)

    def run(self, trigger: str = CATCH_UP) -> DataFrame:
        """Process the available messages and return all alerts. With an interval `trigger`, run until stopped."""
        supervise_queries(lambda: self.start(trigger))
        return self.read()

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.messages.sparkSession.read.schema(_ALERT_SCHEMA).parquet(
            f"{self.root}/alerts"
        )
