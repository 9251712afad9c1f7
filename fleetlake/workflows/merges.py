"""Merge topic messages into stored tables. Merges are idempotent for rides, drivers and totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlake.functions.means import (
    final_mean_aggs,
    merge_partial_aggs,
    partial_mean_aggs,
)
from fleetlake.functions.times import (
    HOUR,
    day_partition_value,
    floor_time,
    parse_timestamp,
)
from fleetlake.operators.fleet import get_latest_reports
from fleetlake.operators.ranking import get_earliest_per_key
from fleetlake.operators.rides import deduplicate_rides
from fleetlake.schemas import DRIVER, DRIVER_REPORT, MESSAGE_ORDER, REPORT_ORDER, RIDE
from fleetlake.sources.avro import (
    MALFORMED_MESSAGE,
    select_malformed_messages,
    decode_messages,
    select_valid_records,
    read_records,
)
from fleetlake.sources.stored import DailyTable, InsertOnlyTable, SnapshotTable
from fleetlake.workspace import materialize


def _quarantine_table(spark: SparkSession, root: str) -> InsertOnlyTable:
    return InsertOnlyTable(
        spark, f"{root}/quarantine", MALFORMED_MESSAGE, ["msg_partition", "msg_offset"]
    )


def _decode_and_quarantine(
    messages: DataFrame, schema: StructType, quarantine: InsertOnlyTable
) -> DataFrame:
    """Quarantine malformed messages and return the valid decoded records."""
    decoded = materialize(decode_messages(messages, schema), "decoded")
    quarantine.insert_missing(select_malformed_messages(decoded).distinct())
    return select_valid_records(decoded)


class RideTable:
    """Deduplicated rides with their `origin` ("lake" or "feed"). Merges append new rides without a table rewrite."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([*RIDE.fields, StructField("origin", StringType())])
        self.rides = InsertOnlyTable(spark, f"{root}/rides", schema, ["request_id"])
        self.quarantine = _quarantine_table(spark, root)

    def load(self, rides: DataFrame) -> None:
        """Insert the rides from a lake that are not already in the table."""
        self.rides.insert_missing(
            deduplicate_rides(rides).withColumn("origin", F.lit("lake"))
        )

    def merge(self, messages: DataFrame) -> None:
        """Insert rides that are not already in the table, using the earliest message for each."""
        earliest = get_earliest_per_key(
            _decode_and_quarantine(messages, RIDE, self.quarantine),
            ["request_id"],
            MESSAGE_ORDER,
        )
        self.rides.insert_missing(earliest.withColumn("origin", F.lit("feed")))

    def read(self) -> DataFrame:
        """Return all rides merged so far."""
        return self.rides.read()


class DriverTable:
    """The latest report per driver, with the `change` made by the last write: "inserted", "updated" or "kept"."""

    def __init__(self, spark: SparkSession, root: str):
        self.drivers = SnapshotTable(spark, f"{root}/drivers")
        self.quarantine = _quarantine_table(spark, root)

    def load(self, reports: DataFrame) -> None:
        """Upsert driver reports, updating an existing row only if the incoming report is strictly newer."""
        incoming = get_latest_reports(reports.select(*DRIVER_REPORT.names))
        if not self.drivers.committed():
            self.drivers.replace(incoming.withColumn("change", F.lit("inserted")))
            return

        def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
            report = F.struct(*DRIVER_REPORT.names).alias(side)
            return df.select(
                "driver_id", report, F.struct(*REPORT_ORDER).alias(f"{side}_order")
            )

        is_newer = F.col("incoming_order") > F.col("stored_order")
        change = (
            F.when(F.col("stored").isNull(), "inserted")
            .when(is_newer, "updated")
            .otherwise("kept")
        )
        latest = F.when(change == "kept", F.col("stored")).otherwise(F.col("incoming"))
        joined = prepare_join_side(self.read(), "stored").join(
            prepare_join_side(incoming, "incoming"), "driver_id", "full"
        )
        self.drivers.replace(
            joined.select(latest.alias("winner"), change.alias("change")).select(
                "winner.*", "change"
            )
        )

    def merge(self, messages: DataFrame) -> None:
        """Decode driver messages and upsert them with `load`, using the message timestamp as the event time."""
        self.load(
            _decode_and_quarantine(messages, DRIVER, self.quarantine).withColumnRenamed(
                "msg_time", "event_time"
            )
        )

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self.drivers.read()


class HourlyRollup:
    """Ride count, mean fare and mean ETA per clock hour and vehicle type, updated incrementally for late rides.

    New rides are first inserted into a deduplicated ledger, whose ids are scanned once per merge regardless of the
    number of days. The summary stores sums and counts partitioned by date, and only partitions with new rides are
    rewritten. It also records its position in the ledger, so the next call resumes after a failure at any point.
    """

    KEYS = ("hour_start", "vehicle_type")
    MEANS = {"avg_fare": "fare_euros", "avg_eta": "pickup_eta_min"}
    FIELDS = ("request_id", "timestamp", "vehicle_type", "fare_euros", "pickup_eta_min")

    def __init__(self, spark: SparkSession, root: str):
        ledger_schema = StructType(
            [
                *(RIDE[name] for name in self.FIELDS),
                StructField("arrival", StringType()),
            ]
        )
        partials_ddl = ", ".join(
            f"{name}_sum double, {name}_count bigint" for name in self.MEANS
        )
        summary_schema = StructType.fromDDL(
            f"hour_start timestamp, vehicle_type string, rides bigint, {partials_ddl}"
        )
        self.ledger = InsertOnlyTable(
            spark, f"{root}/ledger", ledger_schema, ["request_id"]
        )
        self.summary = DailyTable(spark, f"{root}/daily_summary", summary_schema)

    def _count(self, rides: DataFrame) -> None:
        self.ledger.insert_missing(rides)
        last_version, last_arrival = self.summary.progress() or (0, None)
        for version in self.ledger.committed():
            if version > last_version or (version == last_version and last_arrival):
                self._fold(
                    version, after=last_arrival if version == last_version else ""
                )

    def _fold(self, version: int, after: str) -> None:
        """Merge one ledger version into the summary, one arrival date at a time."""
        totals = (
            self.ledger.read([version])
            .withColumn("hour_start", floor_time(parse_timestamp("timestamp"), HOUR))
            .filter(F.col("hour_start").isNotNull())
            .groupBy(F.coalesce("arrival", F.lit("lake")).alias("arrival"), *self.KEYS)
            .agg(F.count("*").alias("rides"), *partial_mean_aggs(self.MEANS))
        )
        totals = materialize(totals.filter(F.col("arrival") > after), "hourly-totals")
        days_by_arrival = dict(
            totals.groupBy("arrival")
            .agg(F.collect_set(day_partition_value("hour_start")))
            .collect()
        )
        for arrival, days in sorted(days_by_arrival.items()):
            combined = (
                totals.filter(F.col("arrival") == arrival)
                .drop("arrival")
                .unionByName(self.summary.read(days))
            )
            merged = combined.groupBy(*self.KEYS).agg(
                F.sum("rides").alias("rides"), *merge_partial_aggs(self.MEANS)
            )
            progress = version, None if arrival == max(days_by_arrival) else arrival
            self.summary.replace_days(
                merged.withColumn("day", day_partition_value("hour_start")), progress
            )

    def load(self, rides: DataFrame) -> None:
        """Add the rides from a lake to the rollup, skipping any that were already counted."""
        self._count(
            rides.select(*self.FIELDS)
            .distinct()
            .withColumn("arrival", F.lit(None).cast("string"))
        )

    def merge(self, messages: DataFrame) -> None:
        """Add new rides to the rollup, using the earliest message for each."""
        earliest = get_earliest_per_key(
            read_records(messages, RIDE, self.FIELDS), ["request_id"], MESSAGE_ORDER
        )
        self._count(
            materialize(
                earliest.select(
                    *self.FIELDS, day_partition_value("msg_time").alias("arrival")
                ),
                "arrivals",
            )
        )

    def read(self) -> DataFrame:
        """Return the current summary."""
        grouped = self.summary.read().groupBy(*self.KEYS)
        return grouped.agg(
            F.sum("rides").alias("total_rides"), *final_mean_aggs(self.MEANS)
        )
