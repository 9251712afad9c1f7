"""Streaming as-of join of each ride to its driver's most recent report."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.geo import POSITION
from fleetlake.functions.times import (
    MICROS_PER_MINUTE,
    MINUTE,
    micros_between,
    time_slot,
)
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.operators.sequences import union_trips_and_reports, asof_join_reports
from fleetlake.operators.workload import filter_assigned_rides
from fleetlake.partitioning import spread
from fleetlake.sources.lake import append_partitioned, read_partitions
from fleetlake.streaming.live_table import LiveTable
from fleetlake.workspace import cached, materialize_on_driver

_MATCH_SCHEMA = (
    "request_id string, ride_time timestamp, driver_id string, report_time timestamp, status string, "
    "driver_latitude double, driver_longitude double, msg_offset bigint, msg_partition bigint"
)


def _candidate_time_buckets(is_report: Column) -> Column:
    """Explode an event into its own time bucket and an adjacent one: previous for a ride, next for a report."""
    adjacent_bucket = F.col("slot") + F.when(is_report, 1).otherwise(-1)
    return F.explode(F.array("slot", adjacent_bucket)).alias("slot")


class RidePositions(LiveTable):
    """Inner-join each ride, on driver name, to the latest report in the preceding `max_age_minutes`.

    Spark's stream-stream join would pair every ride of a fleet account with all of that account's reports in range.
    Instead, each batch is appended to a history table and an as-of join runs over the events the batch can affect.
    Late data on either side can only improve a match, so the row with the latest report is current. The history is
    partitioned into `max_age_minutes` time buckets, so a new row reads only its own bucket and one adjacent bucket.
    """

    newest_by = ("report_time", "msg_offset", "msg_partition")

    # Matches are rarely superseded, so a snapshot per generation would not shrink the table.
    copies_forward = False

    # Broadcast the join keys of batches up to this size to avoid shuffling the history.
    small_batch_rows = 50_000

    def __init__(
        self, rides: DataFrame, reports: DataFrame, root: str, max_age_minutes: int = 20
    ):
        trips = filter_timed_rides(filter_assigned_rides(rides)).select(
            "driver_name", "event_time", "request_id"
        )
        events = union_trips_and_reports(
            trips, reports, ["driver_id", "status", *POSITION]
        )
        super().__init__(
            "ride_positions",
            events,
            ["request_id"],
            root,
            StructType.fromDDL(_MATCH_SCHEMA),
        )
        self.max_age_minutes = max_age_minutes
        self.history = f"{root}/history"

    def _earlier_events_near(
        self, new_events: DataFrame, bucket_counts: DataFrame
    ) -> DataFrame:
        """Return historical events that share a driver name and a candidate time bucket with a new event."""
        batch_keys = new_events.select(
            "driver_name", _candidate_time_buckets(F.isnull("trip"))
        )
        history_df = read_partitions(
            self.history,
            new_events.schema,
            bucket_counts.select(_candidate_time_buckets(F.col("is_report"))),
        )
        join_keys = ["driver_name", "slot"]
        batch_rows = sum(row["count"] for row in bucket_counts.collect())
        if batch_rows <= self.small_batch_rows:
            return history_df.join(
                F.broadcast(batch_keys.distinct()), join_keys, "left_semi"
            )
        total_rows = history_df.count() + 2 * batch_rows
        return spread(history_df, total_rows, join_keys).join(
            spread(batch_keys, total_rows, join_keys).distinct(), join_keys, "left_semi"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's matches and append its events to the history, scanning the sources only once."""
        batch_id_col = F.lit(batch_id).cast("long")
        bucket = time_slot("event_time", self.max_age_minutes * MINUTE)
        metadata_columns = {
            "arrival": batch_id_col,
            "trip": F.col("trip").withField("arrival", batch_id_col),
            "slot": bucket,
        }
        with ExitStack() as caches:
            events = new_events = caches.enter_context(
                cached(batch_df.withColumns(metadata_columns))
            )
            bucket_counts = materialize_on_driver(
                new_events.groupBy("slot", F.isnull("trip").alias("is_report")).count()
            )
            # A retried batch may already be in the history. This is safe because identical events count only once.
            history_df = self._earlier_events_near(new_events, bucket_counts)
            if history_df.inputFiles():
                events = new_events.unionByName(
                    caches.enter_context(cached(history_df))
                )
            super().store(
                asof_join_reports(events.drop("slot"), caches=caches), batch_id
            )
            append_partitioned(new_events, self.history, "slot", bucket_counts)

    def changes(self, matched_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the matches within `max_age_minutes` whose ride or report arrived in this batch."""
        is_new_match = F.greatest("arrival", "report.arrival") == batch_id
        is_recent = (
            micros_between("report.event_time", "event_time")
            <= self.max_age_minutes * MICROS_PER_MINUTE
        )
        return (
            matched_df.filter(is_new_match & is_recent)
            .select("request_id", F.col("event_time").alias("ride_time"), "report.*")
            .withColumnsRenamed(
                {
                    "event_time": "report_time",
                    "latitude": "driver_latitude",
                    "longitude": "driver_longitude",
                }
            )
        )

    def read(self) -> DataFrame:
        """Return each matched ride with its latest matching report so far."""
        return super().read().drop("msg_offset", "msg_partition")

    def _newest(self, df: DataFrame) -> DataFrame:
        # Nearly every stored match is current, so deduplicating before the shuffle would only add a second sort.
        return super()._newest(spread(df, df.count(), self.keys))
