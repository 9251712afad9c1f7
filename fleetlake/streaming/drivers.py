"""Live tables for driver state, available supply, working sessions and the daily leaderboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.means import mean_aggs
from fleetlake.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    time_slot,
    utc_date,
)
from fleetlake.operators.fleet import get_latest_reports
from fleetlake.operators.ranking import get_latest_per_key
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.operators.supply import AVAILABLE, BUSY
from fleetlake.operators.workload import filter_assigned_rides, get_top_drivers
from fleetlake.schemas import REPORT_ORDER
from fleetlake.streaming.live_table import LiveTable


def driver_state(reports: DataFrame, root: str) -> LiveTable:
    """Track the latest report per driver. Late reports never overwrite newer ones, and state never expires."""
    return LiveTable("driver_state", get_latest_reports(reports), ["driver_id"], root)


class AvailableSupply(LiveTable):
    """Driver counts per vehicle type: total, available, and reported available within the last `fresh_minutes`.

    Freshness is relative to the maximum event time across all reports, so a replay matches the live run.
    """

    def __init__(self, reports: DataFrame, root: str, fresh_minutes: int = 30):
        states = get_latest_reports(
            reports.select("driver_id", *REPORT_ORDER, "vehicle_type", "status")
        )
        super().__init__("available_supply", states, ["driver_id"], root)
        self.fresh_minutes = fresh_minutes

    def read(self) -> DataFrame:
        """Return the driver counts per vehicle type."""
        max_event_time = self.stored_rows().agg(F.max("event_time")).scalar()
        states = (
            super()
            .read()
            .withColumn("age", micros_between("event_time", max_event_time))
        )
        is_available = F.col("status") == AVAILABLE
        return states.groupBy("vehicle_type").agg(
            F.count("*").alias("drivers"),
            F.count_if(is_available).alias("available_drivers"),
            F.count_if(
                is_available & (F.col("age") <= self.fresh_minutes * MICROS_PER_MINUTE)
            ).alias("fresh_available"),
        )


class DriverSessions(LiveTable):
    """Sessionize each driver's reports, splitting on gaps over `gap_minutes`. A late report can merge two sessions.

    State is keyed by driver and `gap_minutes` time bucket. A bucket cannot span two sessions, so buckets are merged
    into sessions on read. Unlike a session window without a watermark, this partially aggregates a fleet account's
    reports before the shuffle and writes only the rows that a batch changed.
    """

    def __init__(self, reports: DataFrame, root: str, gap_minutes: int = 30):
        buckets = reports.groupBy(
            "driver_id", time_slot("event_time", gap_minutes * MINUTE).alias("period")
        ).agg(
            F.min("event_time").alias("first_report"),
            F.max("event_time").alias("last_report"),
            F.count("*").alias("reports"),
            F.count_if(F.col("status") == BUSY).alias("busy_reports"),
        )
        super().__init__("working_sessions", buckets, ["driver_id", "period"], root)
        self.gap_minutes = gap_minutes

    def read(self) -> DataFrame:
        """Return one row per session. The window processes at most one row per bucket, even for high-volume drivers."""
        driver_window = Window.partitionBy("driver_id").orderBy("period")
        gap_micros = micros_between(
            F.lag("last_report").over(driver_window), "first_report"
        )
        buckets = (
            super()
            .read()
            .withColumn(
                "after_pause", gap_micros > self.gap_minutes * MICROS_PER_MINUTE
            )
        )
        return (
            buckets.withColumn("session", F.count_if("after_pause").over(driver_window))
            .groupBy("driver_id", "session")
            .agg(
                F.min("first_report").alias("first_report"),
                F.max("last_report").alias("last_report"),
                F.sum("reports").alias("reports"),
                F.sum("busy_reports").alias("busy_reports"),
            )
            .drop("session")
        )


class Leaderboard(LiveTable):
    """The top `size` drivers per day by ride count.

    Counts increase monotonically, so only the previous top drivers and those updated in the batch need re-ranking.
    """

    def __init__(self, rides: DataFrame, root: str, size: int = 10):
        workload = (
            filter_timed_rides(filter_assigned_rides(rides))
            .groupBy(utc_date("event_time").alias("ride_date"), "driver_name")
            .agg(
                F.count("*").alias("rides_served"),
                *mean_aggs({"avg_distance_km": "distance_km"})
            )
        )
        schema = "ride_date date, place int, driver_name string, rides_served bigint, avg_distance_km double"
        super().__init__(
            "leaderboard",
            workload,
            ["ride_date", "place"],
            root,
            StructType.fromDDL(schema),
        )
        self.size = size

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the daily rankings after applying this batch."""
        previous_top = self.before(batch_id).select(*batch_df.columns)
        batch_top = get_top_drivers(batch_df, self.size, "ride_date").select(
            *batch_df.columns
        )
        candidates = get_latest_per_key(
            previous_top.unionByName(batch_top),
            ["ride_date", "driver_name"],
            ["rides_served"],
        )
        return get_top_drivers(candidates, self.size, "ride_date")
