"""Mitigate data skew by detecting hot keys and distributing their rows across tasks.

Hot key detection and bucket boundaries affect only partitioning, never results.
"""

import functools
import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlake.partitioning import compute_num_partitions

HOT_KEY_ROWS_SETTING = "spark.fleetlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Only the largest keys are treated as hot. Any other key holds under 1/4096 of the rows and takes the non-skewed path.
_MOST_HOT_KEYS = 4096

# Buckets are hash-partitioned, so use several per task to balance the load. The last two constants cap the sample size.
_BUCKETS_PER_TASK = 16
_SAMPLES_PER_BUCKET = 8
_MAX_BUCKETS = 2**16


class HotKeys(NamedTuple):
    """A filter `condition` that matches hot keys, and their total row count in `rows`."""

    condition: Column
    rows: int


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _null_safe_isin(key: str, values: set) -> Column:
    """Build an `isin` predicate that never evaluates to null and can be pushed down to a Parquet scan."""
    in_values = F.col(key).isin(*values - {None})
    return (
        F.col(key).isNull() | in_values
        if None in values
        else F.col(key).isNotNull() & in_values
    )


def _exceeds_hot_key_threshold(sizes: DataFrame) -> Column:
    return F.col("count") > int(
        sizes.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _build_hot_keys(
    hot_key_counts: Sequence[Row], keys: Sequence[str]
) -> HotKeys | None:
    if not hot_key_counts:
        return None
    predicates = [
        _null_safe_isin(key, {row[key] for row in hot_key_counts}) for key in keys
    ]
    return HotKeys(
        functools.reduce(operator.and_, predicates),
        sum(row["count"] for row in hot_key_counts),
    )


def find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the hot keys in `sizes`, which holds a row `count` per key, or `None` if there are none.

    For composite keys, the condition matches any combination of the hot keys' column values.
    """
    return _build_hot_keys(
        sizes.filter(_exceeds_hot_key_threshold(sizes))
        .orderBy(F.desc("count"))
        .take(_MOST_HOT_KEYS),
        keys,
    )


def profile_key_skew(df: DataFrame, keys: Sequence[str]) -> tuple[HotKeys | None, int]:
    """Return the hot keys (see `find_hot_keys`) and the total row count of all other keys, in a single pass."""
    sizes = df.groupBy(*keys).count()
    hot_key_struct = F.when(_exceeds_hot_key_threshold(sizes), F.struct(*keys)).alias(
        "_key"
    )
    rollup_rows = (
        sizes.select(hot_key_struct, "count")
        .rollup("_key")
        .agg(F.sum("count").alias("count"), (F.grouping("_key") == 1).alias("_total"))
        .filter(F.col("_total") | F.col("_key").isNotNull())
        .orderBy(F.desc("_total"), F.desc("count"))
        .select("_key.*", "count")
        .take(1 + _MOST_HOT_KEYS)
    )
    total_rows = rollup_rows[0]["count"] if rollup_rows else 0
    hot_keys = _build_hot_keys(rollup_rows[1:], keys)
    return hot_keys, total_rows - (hot_keys.rows if hot_keys else 0)


def with_range_buckets(
    df: DataFrame, row_count: int, order_by: Sequence[Column], bucket_column: str
) -> DataFrame:
    """Add a `bucket_column` that assigns rows to similarly sized range buckets and is non-decreasing in `order_by`.

    Boundaries come from a small sample, so they follow the data distribution, even within a single timestamp. They
    are collected up front to keep task retries deterministic, and each row is assigned its bucket by binary search.
    """
    sort_key = F.struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(order_by))
    )
    num_buckets = min(
        _BUCKETS_PER_TASK * compute_num_partitions(df, row_count),
        _MAX_BUCKETS,
        row_count // _SAMPLES_PER_BUCKET,
    )
    sample = df.select(sort_key.alias("position")).sample(
        num_buckets * _SAMPLES_PER_BUCKET / row_count, seed=0
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, i: i % _SAMPLES_PER_BUCKET == 0,
    )
    boundaries = df.sparkSession.createDataFrame(
        sample.agg(quantiles.alias("cuts")).toArrow()
    ).scalar()

    bucketed = df.withColumns({"_position": sort_key, bucket_column: F.lit(0)})
    for power in range(num_buckets.bit_length(), -1, -1):
        candidate = F.col(bucket_column) + 2**power
        reaches_boundary = F.try_element_at(boundaries, candidate) <= F.col("_position")
        bucketed = bucketed.withColumn(
            bucket_column,
            F.when(reaches_boundary, candidate).otherwise(F.col(bucket_column)),
        )
    return bucketed.drop("_position")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most `max_rows` rows; otherwise return it unchanged.

    Shuffling rides on a low-cardinality join key, such as vehicle type, would leave all but a few tasks idle.
    """
    return F.broadcast(df) if df.offset(max_rows).isEmpty() else df


def salted_left_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left-join `df` to a `lookup` that is unique on `join_key`, salting hot keys with a hash of `spread_by`.

    Spark's skew join optimization does not apply when the lookup comes directly from an aggregation on the join key.
    Pass a precomputed row `count` per key as `sizes` to avoid an extra scan.
    """
    hot_keys = find_hot_keys(sizes or df.groupBy(join_key).count(), [join_key])
    if hot_keys is None:
        return df.join(lookup, join_key, "left")
    num_salts = F.when(hot_keys.condition, get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [join_key, "_salt"], "left").drop("_salt")
