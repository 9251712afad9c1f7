"""Reconcile topic messages against the data lake and summarize the results as offset ranges for replay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.sequences import LastValue, RunningSum, with_running_aggregates
from fleetlake.schemas import DRIVER, RIDE
from fleetlake.sources.avro import decode_messages, record_digest
from fleetlake.workspace import materialize

_OFFSET_COLUMNS = ("msg_partition", "msg_offset")
_PARTITION_KEYS = ("feed", "msg_partition")


def _reconcile_records(
    decoded: DataFrame, lake: DataFrame, join_keys: Sequence[str], digest: Column
) -> DataFrame:
    """Compare messages with lake records by digest, so only the keys and a few bytes per row are shuffled."""
    source = decoded.select(
        *dict.fromkeys([*_OFFSET_COLUMNS, *join_keys]), "decoded", digest.alias("sent")
    )
    source = materialize(source, "sent-digests")
    valid = source.filter("decoded")

    # Aggregate first to deduplicate before the shuffle. With few messages, Spark pushes the join below the aggregation.
    lake_digests = lake.groupBy(*join_keys).agg(F.collect_set(digest).alias("stored"))
    target = materialize(
        lake_digests.join(valid, list(join_keys), "left_semi"), "stored-digests"
    )
    verdict = F.when(F.isnull("stored"), "missing").when(
        F.array_contains("stored", F.col("sent")), "stored"
    )
    compared = valid.join(target, list(join_keys), "left").select(
        *_OFFSET_COLUMNS, verdict.otherwise("differs").alias("verdict")
    )
    return compared.unionByName(
        source.filter(~F.col("decoded")).select(
            *_OFFSET_COLUMNS, F.lit("broken").alias("verdict")
        )
    )


def reconcile_rides(messages: DataFrame, rides: DataFrame) -> DataFrame:
    """Match ride messages to the lake on `request_id` and return each message's partition, offset and `verdict`.

    The verdict is "broken" if decoding fails, and otherwise "missing", "stored" or "differs".
    """
    return _reconcile_records(
        decode_messages(messages, RIDE), rides, ["request_id"], record_digest(RIDE)
    )


def reconcile_reports(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile driver messages like `reconcile_rides`, but join on partition and offset and also compare event time."""
    decoded = decode_messages(messages, DRIVER).withColumnRenamed(
        "msg_time", "event_time"
    )
    return _reconcile_records(
        decoded,
        reports,
        _OFFSET_COLUMNS,
        F.struct(F.hex(record_digest(DRIVER)).alias("digest"), "event_time"),
    )


def collapse_to_offset_ranges(verdicts: DataFrame) -> DataFrame:
    """Collapse consecutive messages with the same `verdict` into offset ranges per `feed` and partition.

    Offset gaps do not split a range. A topic has few partitions, each of unbounded size, so both window passes
    split large partitions into range buckets.
    """
    messages = materialize(verdicts, "verdicts")
    # Append a sentinel row to each partition to close its final range.
    with_sentinels = messages.unionByName(
        messages.select(*_PARTITION_KEYS).distinct(), allowMissingColumns=True
    )
    order_by = [F.isnull("msg_offset"), F.col("msg_offset")]
    with_previous = with_running_aggregates(
        with_sentinels,
        _PARTITION_KEYS,
        order_by,
        last=LastValue(F.struct("verdict", "msg_offset")),
        earlier=RunningSum(F.lit(1)),
    )

    boundaries = materialize(
        with_previous.filter(~F.col("verdict").eqNullSafe(F.col("last.verdict"))),
        "verdict-turns",
    )
    ranges = with_running_aggregates(
        boundaries,
        _PARTITION_KEYS,
        ["earlier"],
        first=LastValue(F.struct("msg_offset", "earlier")),
    )
    return ranges.filter(F.col("first").isNotNull()).select(
        *_PARTITION_KEYS,
        F.col("first.msg_offset").alias("first_offset"),
        F.col("last.msg_offset").alias("last_offset"),
        "last.verdict",
        (F.col("earlier") - F.col("first.earlier")).alias("messages"),
    )
