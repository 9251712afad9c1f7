"""Subscribe and publish to topics backed by a Kafka broker or a Parquet directory.

Both implementations return rows in the `MESSAGE` schema, so downstream code is independent of the backend.
"""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schemas import MESSAGE
from fleetlake.sources import files
from fleetlake.sources.lake import read_parquet_dirs, stream_files

# Starting position of a new subscription. A mapping gives the first offset to read in each partition.
StartingOffsets = Literal["latest", "earliest"] | Mapping[int, int]

SETTINGS_PREFIX = "spark.fleetlake"
CONNECTION_SETTINGS = ("servers", "username", "password")

# Spark's Kafka sink sets a message's timestamp to the send time, so this header preserves the original timestamp.
TIME_HEADER = "msg_time_micros"

_TIMESTAMP_TYPE_CREATE_TIME = 0
_ROW_NUMBER_BITS = 33
_NUMERIC_SETTINGS = {
    "partitions": "partitions",
    "batch_messages": "maxOffsetsPerTrigger",
    "task_messages": "maxRecordsPerPartition",
    "least_tasks": "minPartitions",
}


class Topic(Protocol):
    """A partitioned log of keyless messages."""

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic's messages. `start` applies only to the first run; a restart resumes from `checkpoint`."""

    def publish(self, messages: DataFrame, in_time_order: bool = False) -> DataFrame:
        """Append `msg_value` and `msg_time` rows. Once all are delivered, return them with `topic` and `msg_key`.

        With `in_time_order`, their timestamps are non-decreasing by offset within each partition.
        """

    def fingerprint(self) -> str:
        """Return a short identifier that is unique to this topic and does not expose its address."""


def parse_start(text: str) -> StartingOffsets:
    """Parse starting offsets: `latest`, `earliest`, or a JSON map of partition to offset, such as `{"0": 42}`."""
    if text in ("latest", "earliest"):
        return text
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def _fingerprint(*parts: str) -> str:
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:16]


def _check_start(start: StartingOffsets) -> None:
    if isinstance(start, str) and start not in ("latest", "earliest"):
        raise ValueError(
            f"The start must be 'latest', 'earliest' or an offset per partition, not {start!r}."
        )


def _quote_jaas_value(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class Broker:
    """A Kafka-compatible endpoint that uses SASL/PLAIN over TLS. All fields are excluded from `repr`."""

    servers: str = field(repr=False)
    username: str = field(repr=False)
    password: str = field(repr=False)

    def options(self) -> dict[str, str]:
        """Return connection options for Spark's Kafka source and sink. They contain the password: do not log them."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
            ),
        }


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the `MESSAGE` schema. `TIME_HEADER` takes precedence over the broker's timestamp."""
    header = F.get(F.filter("headers", lambda header: header["key"] == TIME_HEADER), 0)
    header_time = F.timestamp_micros(header["value"].cast("string").try_cast("long"))
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.coalesce(header_time, "timestamp").alias("msg_time"),
        F.when(header_time.isNull(), F.col("timestampType"))
        .otherwise(_TIMESTAMP_TYPE_CREATE_TIME)
        .alias("msg_time_type"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's Kafka connector; `extra_options` are passed to it unchanged.

    A backlog is read in micro-batches of at most `batch_messages` messages. Each micro-batch is split into at least
    `least_tasks` tasks of at most `task_messages` messages, regardless of partition skew. The partition count,
    `partitions`, is required only for publishing in time order.
    """

    broker: Broker
    name: str
    partitions: int | None = None
    batch_messages: int = 500_000_000
    task_messages: int = 500_000
    least_tasks: int = 1
    group_prefix: str = "fleetlake"
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, start: StartingOffsets = "latest") -> dict[str, str]:
        """Return the Kafka source options."""
        _check_start(start)
        return {
            **self.broker.options(),
            "subscribe": self.name,
            "startingOffsets": (
                start
                if isinstance(start, str)
                else json.dumps({self.name: dict(start)})
            ),
            "groupIdPrefix": self.group_prefix,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.batch_messages),
            "maxRecordsPerPartition": str(self.task_messages),
            "minPartitions": str(self.least_tasks),
            **self.extra_options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            **self.broker.options(),
            "topic": self.name,
            "kafka.acks": "all",
            **self.extra_options,
        }

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic's messages. The connector records its own starting offsets in the query's checkpoint."""
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )

    def publish(self, messages: DataFrame, in_time_order: bool = False) -> DataFrame:
        """Publish with at-least-once delivery. With `in_time_order`, one task writes each partition to keep order."""
        micros = F.unix_micros("msg_time").cast("string").cast("binary")
        header = F.struct(F.lit(TIME_HEADER).alias("key"), micros.alias("value"))
        output_df = messages
        columns = [F.col("msg_value").alias("value"), F.array(header).alias("headers")]
        options = self.sink_options()
        if in_time_order:
            if not self.partitions:
                raise ValueError(
                    f"Publishing to {self.name} in time order needs the setting partitions."
                )
            assigned_df = messages.withColumn(
                "partition",
                F.pmod(F.hash("msg_value", "msg_time"), F.lit(self.partitions)),
            )
            output_df = assigned_df.repartitionById(
                self.partitions, "partition"
            ).sortWithinPartitions("msg_time")
            columns.append("partition")
            # With multiple in-flight requests, a retry could reorder messages.
            options = {"kafka.max.in.flight.requests.per.connection": "1", **options}
        output_df.select(*columns).write.format("kafka").options(**options).save()
        return messages.withColumns(
            {"topic": F.lit(self.name), "msg_key": F.lit(None).cast("binary")}
        )

    def fingerprint(self) -> str:
        """Return a hash of the broker address and the topic name."""
        return _fingerprint(self.broker.servers, self.name)


def get_feed_setting(spark: SparkSession, feed: str, name: str) -> str | None:
    """A setting under `spark.fleetlake.<feed>` or, failing that, under `spark.fleetlake.broker`."""
    return spark.conf.get(f"{SETTINGS_PREFIX}.{feed}.{name}", None) or spark.conf.get(
        f"{SETTINGS_PREFIX}.broker.{name}", None
    )


def get_topic_name(spark: SparkSession, feed: str) -> str:
    """The setting `spark.fleetlake.<feed>.topic`, by default the feed's name."""
    return spark.conf.get(f"{SETTINGS_PREFIX}.{feed}.topic", feed)


def get_configured_topic(spark: SparkSession, feed: str) -> KafkaTopic | None:
    """Build a feed's `KafkaTopic` from the session config, or return `None` if no broker is configured.

    Raises `ValueError` if only some of the `CONNECTION_SETTINGS` are set, since that is most likely a typo.
    """
    connection = {
        name: get_feed_setting(spark, feed, name) for name in CONNECTION_SETTINGS
    }
    if not any(connection.values()):
        return None
    if missing := [name for name, value in connection.items() if not value]:
        raise ValueError(
            f"The broker for {feed} lacks the settings {' and '.join(missing)}."
        )
    numeric_settings = {
        param: get_feed_setting(spark, feed, name)
        for param, name in _NUMERIC_SETTINGS.items()
    }
    overrides = {
        param: int(value) for param, value in numeric_settings.items() if value
    }
    return KafkaTopic(Broker(**connection), get_topic_name(spark, feed), **overrides)


def _get_end_offsets(messages: DataFrame) -> dict[int, int]:
    return dict(
        messages.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
    )


def _lookup_partition_offset(offsets: Mapping[int, int], partition: Column) -> Column:
    offset_map = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string, bigint>")
    return F.try_element_at(offset_map, partition.cast("string"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays, backfills and running without a broker.

    In a replay, `now` is the simulated subscription time: "latest" skips the messages sent before it.
    """

    path: str
    name: str
    now: datetime | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return spark.read.schema(MESSAGE).parquet(self.path)

    def end_offsets(
        self, spark: SparkSession, before: datetime | None = None
    ) -> dict[int, int]:
        """Return each partition's last offset plus one, optionally considering only messages sent `before` a time."""
        if not files.exists(spark, self.path):
            return {}
        messages = self.read(spark)
        return _get_end_offsets(
            messages if before is None else messages.filter(F.col("msg_time") < before)
        )

    def subscribe(
        self, spark: SparkSession, checkpoint: str, start: StartingOffsets = "latest"
    ) -> DataFrame:
        """Stream the topic's messages. A partition without a starting offset is read from the beginning."""
        messages = stream_files(spark, self.path, MESSAGE)
        offsets = self._starting_offsets(
            spark, f"{checkpoint}/starting_offsets.json", start
        )
        if not offsets:
            return messages
        start_offset = _lookup_partition_offset(offsets, F.col("msg_partition"))
        return messages.filter(
            start_offset.isNull() | (F.col("msg_offset") >= start_offset)
        )

    def _starting_offsets(
        self, spark: SparkSession, offsets_path: str, start: StartingOffsets
    ) -> dict[int, int]:
        _check_start(start)
        if not files.exists(spark, offsets_path):
            if start == "latest":
                offsets = self.end_offsets(spark, before=self.now)
            else:
                offsets = {} if start == "earliest" else dict(start)
            files.write_text_atomically(spark, offsets_path, json.dumps(offsets))
        return parse_start(files.read_text(spark, offsets_path))

    def _data_files(self, spark: SparkSession) -> set[str]:
        return (
            set(map(unquote, self.read(spark).inputFiles()))
            if files.exists(spark, self.path)
            else set()
        )

    def _offsets_record(self, data_files: set[str]) -> str:
        """Return the end-offset cache path for `data_files`. A crash or an external change causes a cache miss."""
        return f"{self.path}/_offsets/{_fingerprint(*sorted(data_files))}.json"

    def publish(self, messages: DataFrame, in_time_order: bool = False) -> DataFrame:
        """Append the messages. Each task writes one topic partition, which avoids a shuffle.

        Tasks append to the existing partitions, or create new ones if `in_time_order` is set.
        """
        spark = messages.sparkSession
        files_before = self._data_files(spark)
        offsets_path = self._offsets_record(files_before)
        end_offsets = (
            parse_start(files.read_text(spark, offsets_path))
            if files.exists(spark, offsets_path)
            else self.end_offsets(spark)
        )

        first_partition = max(end_offsets, default=-1) + 1 if in_time_order else 0
        numbered_df = (
            messages.sortWithinPartitions("msg_time") if in_time_order else messages
        ).withColumns(
            {
                "msg_partition": F.spark_partition_id().cast("long") + first_partition,
                "row_number": F.monotonically_increasing_id().bitwiseAND(
                    2**_ROW_NUMBER_BITS - 1
                ),
            }
        )
        base_offset = _lookup_partition_offset(end_offsets, F.col("msg_partition"))
        envelope = {
            "msg_offset": F.coalesce(base_offset, F.lit(0)) + F.col("row_number"),
            "topic": F.lit(self.name),
            "msg_key": F.lit(None).cast("binary"),
            "msg_time_type": F.lit(_TIMESTAMP_TYPE_CREATE_TIME),
        }
        numbered_df.withColumns(envelope).select(*MESSAGE.names).write.mode(
            "append"
        ).parquet(self.path)

        files_after = self._data_files(spark)
        written_df = read_parquet_dirs(
            spark, sorted(files_after - files_before), MESSAGE
        )
        if files_after != files_before:
            files.write_text_atomically(
                spark,
                self._offsets_record(files_after),
                json.dumps(end_offsets | _get_end_offsets(written_df)),
            )
        return written_df

    def fingerprint(self) -> str:
        """Return a hash of the directory path."""
        return _fingerprint(self.path)
