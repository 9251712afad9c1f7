"""Streaming aggregations over event-time windows.

The live tables have no watermark, so late rides are always counted and window state is never evicted.
`ClosedWindows` makes the opposite trade-off: state is bounded and rows are final, but rides behind the watermark
can be dropped.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.functions.geo import CELL, PICKUP, SERVICE_AREA, grid_cell
from fleetlake.functions.means import Measures, mean_aggs
from fleetlake.functions.numbers import is_finite
from fleetlake.functions.times import HOUR, floor_time
from fleetlake.operators.hourly import RIDE_MEANS
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.operators.supply import available_driver_id, with_supply_gap
from fleetlake.reporting import write_run_report
from fleetlake.streaming.live_table import LiveTable
from fleetlake.streaming.queries import (
    CATCH_UP,
    parquet_sink,
    start_query,
    supervise_queries,
)


def _aggregate_by_window(
    rides: DataFrame, window: str, measures: Measures
) -> DataFrame:
    metrics = rides.groupBy(F.window("event_time", window)).agg(
        F.count("*").alias("total_rides"), *mean_aggs(measures)
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return metrics.select(*bounds, "total_rides", *measures)


def ride_metrics(rides: DataFrame, root: str, window: str = "1 hour") -> LiveTable:
    """Track the ride count and mean ETA, fare, traffic and rating per tumbling window."""
    return LiveTable(
        "ride_metrics",
        _aggregate_by_window(filter_timed_rides(rides), window, RIDE_MEANS),
        ["window_start"],
        root,
    )


class DemandAndSupply(LiveTable):
    """Ride requests versus distinct available drivers per tumbling window.

    State holds one small entry per window and driver, plus a null-driver entry for the window's ride count. Unlike a
    streaming `distinct`, this partially aggregates a fleet account's reports before the shuffle. A driver increments
    a window's count only in the first batch they appear in, when their minimum and maximum batch times are equal.
    """

    def __init__(
        self,
        rides: DataFrame,
        reports: DataFrame,
        root: str,
        window_seconds: int = HOUR,
    ):
        window_start = floor_time("event_time", window_seconds).alias("window_start")
        window_state = (
            filter_timed_rides(rides)
            .select(window_start, F.lit(True).alias("is_ride"))
            .unionByName(
                reports.select(window_start, available_driver_id().alias("driver_id")),
                allowMissingColumns=True,
            )
            # In a streaming query this is the batch timestamp, which is checkpointed and stable across retries.
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("window_start", "driver_id")
            .agg(
                F.count("is_ride").alias("rides"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        schema = "window_start timestamp, requested_rides bigint, available_drivers bigint, gap bigint, ratio double"
        super().__init__(
            "demand_and_supply",
            window_state,
            ["window_start"],
            root,
            StructType.fromDDL(schema),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for the windows affected by this batch."""
        updates = batch_df.groupBy("window_start").agg(
            F.max("rides").alias("rides"),
            F.count_if(F.col("is_new") & F.col("driver_id").isNotNull()).alias(
                "new_drivers"
            ),
        )
        totals = updates.join(self.before(batch_id), "window_start", "left").select(
            "window_start",
            F.greatest("rides", "requested_rides").alias("requested_rides"),
            (F.col("new_drivers") + F.coalesce("available_drivers", F.lit(0))).alias(
                "available_drivers"
            ),
        )
        return with_supply_gap(totals, "available_drivers")


def surge_map(
    rides: DataFrame,
    root: str,
    window: str = "1 hour",
    slide: str = "15 minutes",
    cell_degrees: float = 0.01,
) -> LiveTable:
    """Track the ride count and mean and maximum surge per sliding window and pickup cell in the service area."""
    metrics = (
        filter_timed_rides(
            rides.filter(SERVICE_AREA.contains(PICKUP) & is_finite("surge_multiplier"))
        )
        .groupBy(
            F.window("event_time", window, slide), *grid_cell(PICKUP, cell_degrees)
        )
        .agg(
            F.count("*").alias("total_rides"),
            F.avg("surge_multiplier").alias("avg_surge"),
            F.max("surge_multiplier").cast("double").alias("max_surge"),
        )
    )
    flattened = metrics.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )
    return LiveTable("surge_map", flattened, ["window_start", *CELL], root)


class _ArrivalCounts(LiveTable):
    """Running ride counts per window, including late rides. Totals build on stored rows, so the query is stateless."""

    def __init__(self, rides: DataFrame, root: str, window: str):
        windowed = (
            filter_timed_rides(rides)
            .select(F.window("event_time", window), "event_time")
            .select("window.*", "event_time")
        )
        schema = "window_start timestamp, window_end timestamp, arrived bigint, newest timestamp"
        stream = windowed.toDF("window_start", "window_end", "newest").withColumn(
            "arrived", F.lit(1)
        )
        super().__init__(
            "window_arrivals",
            stream,
            ["window_start", "window_end"],
            root,
            StructType.fromDDL(schema),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return updated totals for the windows affected by this batch."""
        grouped = batch_df.unionByName(
            self.before(batch_id), allowMissingColumns=True
        ).groupBy(*self.keys)
        is_updated = F.bool_or(F.isnull("batch_id")).alias("touched")
        return grouped.agg(
            F.sum("arrived").alias("arrived"),
            F.max("newest").alias("newest"),
            is_updated,
        ).filter("touched")


@dataclass(frozen=True)
class ClosedWindows:
    """Append each window's ride count and `measures` once, when the watermark (set by `delay`) reaches its end.

    The window's state is then evicted, and its late rides are dropped. Spark does not report the number of dropped
    rides, so a second query counts all arrivals. Batches of `rides` must be in event-time order, so read a file
    backlog as a single batch.
    """

    rides: DataFrame
    root: str
    measures: Measures = field(default_factory=RIDE_MEANS.copy)
    window: str = "1 hour"
    delay: str = "10 minutes"

    def _figures(self) -> DataFrame:
        watermarked = filter_timed_rides(self.rides).withWatermark(
            "event_time", self.delay
        )
        return _aggregate_by_window(watermarked, self.window, self.measures)

    def _arrivals(self) -> _ArrivalCounts:
        return _ArrivalCounts(self.rides, f"{self.root}/arrivals", self.window)

    def _start(self, trigger: str) -> StreamingQuery:
        writer = parquet_sink(self._figures(), f"{self.root}/windows")
        return start_query(writer, "closed_windows", f"{self.root}/checkpoint", trigger)

    def run(self, trigger: str = CATCH_UP) -> DataFrame:
        """Run until caught up (or stopped, with an interval `trigger`), write a lateness report and return the table."""
        supervise_queries(
            lambda: self._start(trigger), lambda: self._arrivals().start(trigger)
        )
        window_count, dropped_count = (
            self.dropped_rides().agg(F.count("*"), F.sum("dropped_rides")).first()
        )
        metrics = {
            "late_rides_dropped": dropped_count or 0,
            "windows_affected": window_count,
        }
        write_run_report(self.rides.sparkSession, self.root, "lateness", metrics)
        return self.read()

    def read(self) -> DataFrame:
        """Return the windows finalized so far."""
        return self.rides.sparkSession.read.schema(self._figures().schema).parquet(
            f"{self.root}/windows"
        )

    def dropped_rides(self) -> DataFrame:
        """Count dropped late rides per closed window across all runs. Exact once both queries reach the same offsets."""
        arrivals = self._arrivals().read()
        is_closed = (
            F.col("window_end") + F.expr(f"INTERVAL {self.delay}")
            <= arrivals.agg(F.max("newest")).scalar()
        )
        joined = arrivals.filter(is_closed).join(
            self.read(), ["window_start", "window_end"], "left"
        )
        dropped_count = F.col("arrived") - F.coalesce("total_rides", F.lit(0))
        return joined.filter(dropped_count > 0).select(
            "window_start", dropped_count.alias("dropped_rides")
        )
