"""Ingest the ride and driver topics into their lake tables, quarantining malformed payloads.

One query per feed decodes each message once and writes both outcomes to a single sink, so a batch's valid and
quarantined rows are committed atomically. There is no shuffle unless deduplication is enabled.
"""

import functools
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.functions.times import utc_date
from fleetlake.schemas import DRIVER, DRIVER_REPORT, MESSAGE, RIDE
from fleetlake.sources.avro import (
    MALFORMED_MESSAGE,
    ENVELOPE_COLUMNS,
    decode_messages,
    record_digest,
)
from fleetlake.sources.lake import (
    LAKE_PARTITION_SCHEMA,
    QUARANTINED,
    STORED,
    read_all_outcomes,
    read_lake,
)
from fleetlake.sources.tables import table_path
from fleetlake.sources.topics import (
    FolderTopic,
    StartingOffsets,
    Topic,
    get_configured_topic,
    get_feed_setting,
    parse_start,
    get_topic_name,
)
from fleetlake.streaming.queries import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    parquet_sink,
    start_query,
    supervise_queries,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A feed definition: the payload schema (`record`), the target `table` and its `schema`, and the table of
    recorded topic messages (`recording`)."""

    name: str
    record: StructType
    id_field: str
    table: str
    schema: StructType
    recording: str


_STORED_RIDE_SCHEMA = StructType(
    [*RIDE.fields, *(MESSAGE[name] for name in ENVELOPE_COLUMNS)]
)
RIDES = Feed("rides", RIDE, "request_id", "rides", _STORED_RIDE_SCHEMA, "ride_messages")
DRIVERS = Feed(
    "drivers", DRIVER, "driver_id", "driver_updates", DRIVER_REPORT, "driver_messages"
)
FEEDS = (RIDES, DRIVERS)


def resolve_feed_topics(
    spark: SparkSession, *feeds: Feed, offline_folder: str | None = None
) -> list[Topic]:
    """Resolve each feed's topic from the session's broker configuration.

    Fall back to recorded messages only if `offline_folder` is given and none of the feeds has any broker setting.
    Live and recorded feeds are never mixed.
    """
    topics = [get_configured_topic(spark, feed.name) for feed in feeds]
    if offline_folder and not any(topics):
        logger.info("No broker is set, so the topics are folders in %s", offline_folder)
        return [
            FolderTopic(
                table_path(offline_folder, feed.recording),
                get_topic_name(spark, feed.name),
            )
            for feed in feeds
        ]
    if unconfigured := [
        feed.name for feed, topic in zip(feeds, topics, strict=True) if topic is None
    ]:
        raise ValueError(f"No broker is set for {' and '.join(unconfigured)}.")
    return topics


def configured_start(
    spark: SparkSession, feed: Feed, default: str = "latest"
) -> StartingOffsets:
    """Return a feed's starting offsets from its `start` setting."""
    return parse_start(get_feed_setting(spark, feed.name, "start") or default)


def decode_without_resends(messages: DataFrame, record: StructType) -> DataFrame:
    """Decode and deduplicate messages, keeping the first occurrence of each record and every malformed message.

    Duplicates can arrive arbitrarily late, so the state store retains one digest per record indefinitely.
    """
    decoded = decode_messages(messages, record, thin_repeats=True)
    offset_key = F.concat_ws(":", "msg_partition", "msg_offset").cast("binary")
    dedup_key = F.when(F.col("decoded"), record_digest(record)).otherwise(offset_key)
    return (
        decoded.withColumn("identity", dedup_key)
        .dropDuplicates(["identity"])
        .drop("identity")
    )


@dataclass(frozen=True)
class FeedLake:
    """A feed's lake table, quarantine and checkpoint under `root`, which analytics jobs can use as their data folder."""

    spark: SparkSession
    feed: Feed
    root: str
    keep_resends: bool = True

    @property
    def path(self) -> str:
        """The Parquet table path, partitioned by `outcome` (`stored` or `quarantined`) and then by arrival date."""
        return table_path(self.root, self.feed.table)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the ingestion query."""
        return f"{self.root}/checkpoints/{self.feed.name}"

    def start(
        self,
        topic: Topic,
        start: StartingOffsets = "latest",
        trigger: str = DEFAULT_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume ingesting the topic."""
        decode = decode_messages if self.keep_resends else decode_without_resends
        decoded = decode(
            topic.subscribe(self.spark, self.checkpoint, start), self.feed.record
        )
        derived_columns = {
            "event_time": F.col("msg_time"),
            "outcome": F.when(F.col("decoded"), STORED).otherwise(QUARANTINED),
            "arrival_date": utc_date("msg_time"),
        }
        columns = dict.fromkeys(
            [
                *self.feed.schema.names,
                *MALFORMED_MESSAGE.names,
                *LAKE_PARTITION_SCHEMA.names,
            ]
        )
        writer = parquet_sink(
            decoded.withColumns(derived_columns).select(*columns), self.path
        ).partitionBy(*LAKE_PARTITION_SCHEMA.names)
        return start_query(writer, f"ingest_{self.feed.name}", self.checkpoint, trigger)

    def catch_up(self, topic: Topic, start: StartingOffsets = "earliest") -> None:
        """Ingest the messages currently available in the topic, then stop."""
        supervise_queries(lambda: self.start(topic, start, CATCH_UP))

    def records(self) -> DataFrame:
        """Return the committed valid records."""
        return read_lake(self.spark, self.path, self.feed.schema)

    def quarantine(self) -> DataFrame:
        """Return the committed malformed messages with their partition, offset and raw payload."""
        return read_lake(self.spark, self.path, MALFORMED_MESSAGE, QUARANTINED)

    def totals(self) -> DataFrame:
        """Return one row with the `stored` and `quarantined` message counts and the distinct ride or driver ID count."""
        return read_all_outcomes(self.spark, self.path, self.feed.schema).agg(
            F.count_if(F.col("outcome") == STORED).alias("stored"),
            F.count_distinct(self.feed.id_field).alias("distinct_ids"),
            F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined"),
        )

    def account(self) -> DataFrame:
        """Return the `stored` and `quarantined` message counts and the offset range per topic partition."""
        outcomes = read_all_outcomes(self.spark, self.path, self.feed.schema)
        return outcomes.groupBy(
            F.lit(self.feed.name).alias("feed"), "msg_partition"
        ).agg(
            F.count_if(F.col("outcome") == STORED).alias("stored"),
            F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )


def ingest_feeds(
    spark: SparkSession,
    ride_topic: Topic,
    driver_topic: Topic,
    root: str,
    starting_offsets: Mapping[str, StartingOffsets] | None = None,
    trigger: str = DEFAULT_TRIGGER,
    seconds: float = math.inf,
) -> tuple[FeedLake, FeedLake]:
    """Ingest both feeds concurrently for `seconds`, or until caught up with `CATCH_UP`, and return the two lakes.

    `starting_offsets` is keyed by feed name ("rides" or "drivers") and defaults to "latest". If one feed fails, both
    are stopped.
    """
    lakes = FeedLake(spark, RIDES, root), FeedLake(spark, DRIVERS, root)
    query_factories = [
        functools.partial(
            lake.start,
            topic,
            (starting_offsets or {}).get(lake.feed.name, "latest"),
            trigger,
        )
        for lake, topic in zip(lakes, (ride_topic, driver_topic), strict=True)
    ]
    supervise_queries(*query_factories, seconds=seconds)
    return lakes
