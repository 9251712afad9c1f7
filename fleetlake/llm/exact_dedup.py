"""Exact deduplication: group by a 128-bit content hash, then compare bytes. Uses only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.groups import (
    DOC_KEY_COLUMNS,
    join_by_id,
    dedup_sort_key,
    select_doc_keys,
    with_group_aggregates,
)
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.workspace import materialize

# Matches any whitespace run except a single space. Skipping single spaces avoids most replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text.cast("string"), F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest. Crafted collisions can slow deduplication but never change its result."""
    return F.unhex(F.md5(text))


def _group_duplicates(hashed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return fingerprints with a unique `row` id, and rows that share a `key` with their group's first row and size."""
    indexed_df = hashed_df.select(
        F.monotonically_increasing_id().alias("row"),
        *DOC_KEY_COLUMNS,
        "key",
        F.sha2("text", 256).alias("text_sha256")
    )
    fingerprints_df = materialize(indexed_df, "fingerprints")
    duplicates_df = with_group_aggregates(
        fingerprints_df,
        "key",
        spread_by="row",
        having=F.col("group_size") > 1,
        first=(F.min, dedup_sort_key()),
        group_size=(F.sum, F.lit(1)),
    )
    return fingerprints_df, materialize(
        duplicates_df.select("row", "doc_id", "first", "group_size"), "copies"
    )


def _find_hash_collisions(hashed_df: DataFrame) -> DataFrame:
    """Return the keys that map to multiple distinct texts. Each task deduplicates its texts before the shuffle."""
    counts_df = hashed_df.select("key", "text").distinct().groupBy("key").count()
    return materialize(
        counts_df.filter(F.col("count") > 1).select(
            "key", F.lit(True).alias("collided")
        ),
        "collisions",
    )


def find_exact_duplicates(
    docs: DataFrame, content_hash: Callable[[Column], Column] = md5_bytes
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, `kept`, `text_sha256`, `text_key`.

    Texts are compared after `normalize_whitespace`, so null equals empty. Exactly one row per group is marked as
    kept, even on ties: the one with the smallest id, with nulls ordered last.

    Rows are first grouped by hash alone. Only texts that share a hash are then shuffled and compared byte by byte.
    If a hash collision is found, the affected rows are regrouped by their full text.
    """

    def hash_documents(df: DataFrame) -> DataFrame:
        normalized_df = select_doc_keys(
            df, normalize_whitespace(F.col("text")).alias("text")
        )
        return normalized_df.withColumn("key", content_hash(F.col("text")))

    fingerprints_df, duplicates_df = _group_duplicates(hash_documents(docs))
    collisions_df = _find_hash_collisions(
        hash_documents(join_by_id(docs, duplicates_df.select("doc_id"), "left_semi"))
    )
    if not collisions_df.isEmpty():
        exact_key = F.when(
            F.col("collided"), F.concat("key", F.col("text").cast("binary"))
        ).otherwise(F.col("key"))
        flagged_df = hash_documents(docs).join(
            broadcast_if_small(collisions_df), "key", "left"
        )
        fingerprints_df, duplicates_df = _group_duplicates(
            flagged_df.withColumn("key", exact_key)
        )

    return fingerprints_df.join(duplicates_df.drop("doc_id"), "row", "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "text_key",
    )
