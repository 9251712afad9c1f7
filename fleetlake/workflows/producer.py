"""Producer workflows that publish stored or newly priced records to topics."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.concurrency import map_concurrently
from fleetlake.functions.times import MINUTE, floor_time, parse_timestamp
from fleetlake.operators.trips import price_trips, validate_requests
from fleetlake.schemas import DRIVER, RIDE
from fleetlake.sources.avro import encode_records
from fleetlake.sources.stored import InsertOnlyTable, SnapshotTable
from fleetlake.sources.topics import Topic
from fleetlake.streaming.ingest import DRIVERS, RIDES
from fleetlake.streaming.queries import DEFAULT_TRIGGER, start_query
from fleetlake.workspace import materialize

TICK_SECONDS = 5 * MINUTE


def _encode_ride_messages(rides: DataFrame, now: datetime) -> DataFrame:
    return encode_records(
        rides, RIDE, F.coalesce(parse_timestamp("timestamp"), F.lit(now))
    )


def _encode_report_messages(reports: DataFrame) -> DataFrame:
    return encode_records(reports, DRIVER, F.col("event_time"))


def publish_rides(rides: DataFrame, topic: Topic) -> DataFrame:
    """Publish and return one message per row, with the ride's timestamp, or the current time if that is invalid."""
    return topic.publish(_encode_ride_messages(rides, datetime.now(UTC)))


def publish_reports(reports: DataFrame, topic: Topic) -> DataFrame:
    """Publish and return one message per row, timestamped with the report's `event_time`."""
    return topic.publish(_encode_report_messages(reports))


def replay_lakes(
    rides: DataFrame, reports: DataFrame, ride_topic: Topic, driver_topic: Topic
) -> DataFrame:
    """Publish all rows of both lakes concurrently, in timestamp order within each topic partition.

    Returns the `messages` and `payload_bytes` that this call delivered, per `feed` and five-minute `tick_start`.
    Rides without a valid timestamp are published with the current time and counted under a null `tick_start`.
    """
    now = datetime.now(UTC)
    feeds = {
        RIDES.name: (_encode_ride_messages(rides, now), ride_topic),
        DRIVERS.name: (_encode_report_messages(reports), driver_topic),
    }

    def publish_feed(feed: str) -> DataFrame:
        messages, topic = feeds[feed]
        tick = floor_time(F.nullif("msg_time", F.lit(now)), TICK_SECONDS)
        grouped = topic.publish(messages, in_time_order=True).groupBy(
            F.lit(feed).alias("feed"), tick.alias("tick_start")
        )
        return grouped.agg(
            F.count("*").alias("messages"),
            F.sum(F.length("msg_value")).alias("payload_bytes"),
        )

    return DataFrame.unionByName(
        *map_concurrently(rides.sparkSession, publish_feed, feeds)
    )


def start_publishing(
    stream: DataFrame,
    publish: Callable[[DataFrame, Topic], DataFrame],
    topic: Topic,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Start publishing a stream with `publish_rides` or `publish_reports`. A batch may be resent after a crash."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: publish(batch, topic))
    return start_query(writer, "publish", checkpoint, trigger)


def price_and_publish(
    requests: DataFrame,
    reports: DataFrame,
    tariffs: DataFrame,
    topic: Topic,
    output: str,
) -> DataFrame:
    """Price each distinct request, then publish and return the priced rides.

    Before publishing, writes the rides to `priced` under `output` and rejected requests to `quarantine`, with a
    reason. Published ids are tracked per topic, so a rerun skips them. Duplicate messages occur only after a crash
    between publishing and recording the ids.
    """
    spark = requests.sparkSession
    validated = materialize(validate_requests(requests, tariffs), "requests")
    is_rejected = F.col("reason").isNotNull()
    SnapshotTable(spark, f"{output}/quarantine").replace(
        validated.filter(is_rejected).select(*requests.columns, "reason")
    )
    priced = SnapshotTable(spark, f"{output}/priced").replace(
        price_trips(validated.filter(~is_rejected), reports)
    )
    id_schema = StructType([RIDE["request_id"]])
    published_ids = InsertOnlyTable(
        spark, f"{output}/sent/{topic.fingerprint()}", id_schema, id_schema.names
    )
    publish_rides(priced.join(published_ids.read(), "request_id", "left_anti"), topic)
    published_ids.insert_missing(priced)
    return priced
