"""Jobs that ingest, publish to and audit the ride and driver topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import hourly, quality, reconciliation
from fleetlake.operators.rides import filter_timed_rides
from fleetlake.schemas import RIDE
from fleetlake.sources.avro import read_records, record_id
from fleetlake.sources.stored import SnapshotTable
from fleetlake.sources.tables import read_table, table_path
from fleetlake.sources.topics import FolderTopic, Topic
from fleetlake.streaming.ingest import (
    DRIVERS,
    FEEDS,
    RIDES,
    FeedLake,
    configured_start,
    resolve_feed_topics,
    ingest_feeds,
)
from fleetlake.streaming.queries import CATCH_UP
from fleetlake.workflows.producer import publish_reports, publish_rides, replay_lakes
from fleetlake.workspace import new_folder

DEFAULT_SUBSCRIPTION_TIME = datetime(2025, 4, 8, tzinfo=UTC)


def _ride_topic(data_dir: str, now: datetime | None = None) -> FolderTopic:
    return FolderTopic(table_path(data_dir, RIDES.recording), RIDES.name, now=now)


def _driver_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, DRIVERS.recording), DRIVERS.name)


def _backfill_feeds(
    spark: SparkSession, rides: Topic, drivers: Topic, root: str
) -> tuple[FeedLake, FeedLake]:
    return ingest_feeds(
        spark,
        rides,
        drivers,
        root,
        {RIDES.name: "earliest", DRIVERS.name: "earliest"},
        CATCH_UP,
    )


def _format_messages(messages: DataFrame, id_col: str) -> DataFrame:
    value_hex = F.lower(F.hex("msg_value")).alias("value_hex")
    return messages.select(
        record_id("msg_value").alias(id_col), "topic", "msg_key", "msg_time", value_hex
    )


def ride_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the entire ride topic into a lake and return the stored rides."""
    lake = FeedLake(spark, RIDES, output or new_folder(spark, "lake"))
    lake.catch_up(_ride_topic(data_dir))
    return lake.records().select(*RIDE.names)


def driver_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the entire driver topic into a lake and return the reports with event time, partition and offset."""
    lake = FeedLake(spark, DRIVERS, output or new_folder(spark, "lake"))
    lake.catch_up(_driver_topic(data_dir))
    return lake.records()


def stream_ride_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the entire ride topic into a lake, deduplicating resent messages, and return the stored rides."""
    lake = FeedLake(
        spark, RIDES, output or new_folder(spark, "lake"), keep_resends=False
    )
    lake.catch_up(_ride_topic(data_dir))
    return lake.records().select(*RIDE.names)


def ride_ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subscribed_at: datetime = DEFAULT_SUBSCRIPTION_TIME,
) -> DataFrame:
    """Replay the ride topic from the latest offsets as of `subscribed_at`, skipping the backlog."""
    lake = FeedLake(spark, RIDES, output or new_folder(spark, "lake"))
    lake.catch_up(_ride_topic(data_dir, now=subscribed_at), start="latest")
    return lake.records().select(
        "msg_partition", "msg_offset", "request_id", "timestamp", "fare_euros"
    )


def dual_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill both feeds concurrently and return message counts per feed and partition."""
    output = output or new_folder(spark, "lakes")
    ride_lake, driver_lake = _backfill_feeds(
        spark, _ride_topic(data_dir), _driver_topic(data_dir), output
    )
    return ride_lake.account().unionByName(driver_lake.account())


def live_broker_ingest(
    spark: SparkSession, recordings: str | None, output: str | None = None
) -> DataFrame:
    """Ingest available messages from both topics on the configured broker and return totals per feed.

    If the session has no broker settings and a `recordings` directory is given, replay it from the earliest offsets.
    The `source` column shows which was used. Configuring only one feed or an incomplete connection is an error.
    """
    topics = resolve_feed_topics(spark, *FEEDS, offline_folder=recordings)
    is_replay = isinstance(topics[0], FolderTopic)
    offsets = {
        feed.name: configured_start(spark, feed, "earliest" if is_replay else "latest")
        for feed in FEEDS
    }
    ride_lake, driver_lake = ingest_feeds(
        spark, *topics, output or new_folder(spark, "lakes"), offsets, CATCH_UP
    )
    source = F.lit("folder" if is_replay else "broker").alias("source")
    feeds = (
        ride_lake.account().unionByName(driver_lake.account()).groupBy("feed", source)
    )
    return feeds.agg(
        F.count("*").alias("partitions"),
        *(F.sum(name).alias(name) for name in ("stored", "quarantined")),
    )


def live_broker_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay both lakes to their topics in time order and return message and byte counts per five-minute window.

    Without broker settings, this is a dry run that uses directories under `output` as topics. The `publish` command
    does the same work, but writes to directories only when explicitly requested.
    """
    topics = resolve_feed_topics(
        spark, *FEEDS, offline_folder=output or new_folder(spark, "topics")
    )
    return replay_lakes(
        *(read_table(spark, data_dir, feed.table) for feed in FEEDS), *topics
    )


def feeds_to_hourly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest both topics, then write and return the hourly report of rides, fares, ratings and supply."""
    output = output or new_folder(spark, "lakes")
    ride_lake, driver_lake = _backfill_feeds(
        spark, _ride_topic(data_dir), _driver_topic(data_dir), output
    )
    totals = hourly.aggregate_ride_totals(filter_timed_rides(ride_lake.records()))
    supply = hourly.supply_by_shift(driver_lake.records())
    report = hourly.build_hourly_report(totals, supply)
    return (
        SnapshotTable(spark, f"{output}/hourly_report").replace(report).orderBy("hour")
    )


def publish_ride_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ride lake to the broker (or `output` when offline) and return the sent messages, hex-encoded."""
    (topic,) = resolve_feed_topics(
        spark, RIDES, offline_folder=output or new_folder(spark, "topics")
    )
    return _format_messages(
        publish_rides(read_table(spark, data_dir, "rides"), topic), "request_id"
    ).drop("msg_time")


def publish_driver_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the driver lake to the broker (or `output` when offline) and return the sent messages, hex-encoded."""
    (topic,) = resolve_feed_topics(
        spark, DRIVERS, offline_folder=output or new_folder(spark, "topics")
    )
    return _format_messages(
        publish_reports(read_table(spark, data_dir, "driver_updates"), topic),
        "driver_id",
    )


def feed_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both topics with their lakes and return stored, mismatched, missing and malformed offset ranges."""
    rides, drivers = (
        [read_table(spark, data_dir, name) for name in (feed.recording, feed.table)]
        for feed in FEEDS
    )
    reconciled_rides = reconciliation.reconcile_rides(*rides).withColumn(
        "feed", F.lit(RIDES.name)
    )
    reconciled_reports = reconciliation.reconcile_reports(*drivers).withColumn(
        "feed", F.lit(DRIVERS.name)
    )
    return reconciliation.collapse_to_offset_ranges(
        reconciled_rides.unionByName(reconciled_reports)
    )


def feed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages missing from either topic, reported as offset gaps per partition."""
    rides = read_table(spark, data_dir, "ride_messages").withColumn(
        "feed", F.lit(RIDES.name)
    )
    drivers = read_table(spark, data_dir, "driver_messages").withColumn(
        "feed", F.lit(DRIVERS.name)
    )
    return quality.find_offset_gaps(rides.unionByName(drivers))


def ride_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of ride messages per hour, to help choose a watermark."""
    rides = read_records(
        read_table(spark, data_dir, "ride_messages"), RIDE, ["timestamp"]
    )
    return quality.lateness_by_hour(filter_timed_rides(rides))
