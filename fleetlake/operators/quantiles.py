"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module first counts the values
in narrow histogram buckets, then searches only the few buckets that contain a target rank. A task then processes one
bucket's distinct values, whose cardinality for cents, microseconds or 32-bit floats does not grow with the row count.
"""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets are evenly spaced on a logarithmic scale, each with a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def _quantile_position(fraction: float) -> Column:
    return fraction * (F.col("group_rows") - 1)


def _value_at_rank(rank: Column) -> Column:
    return F.max(F.when(F.col("first_rank") <= rank, F.col("value")))


def _interpolate_quantile(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower = _value_at_rank(F.floor(position))
    upper = _value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: Column | int = 1,
) -> DataFrame:
    """Return each group's `count` and one quantile column per entry in `fractions`.

    Values must be finite and keys non-null. A quantile `p` is interpolated linearly at position `p * (count - 1)` of
    the sorted values. Empty input returns no rows. `weight` is each row's frequency and must be a positive integer.
    """
    value = F.col(value_col).cast("double")
    bucket = (
        F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    ).cast("int")
    grouped = df.groupBy(
        *keys, F.coalesce(bucket, F.lit(0)).alias("band"), value.alias("value")
    )
    histogram = grouped.agg(F.sum(F.lit(weight)).alias("count"))

    bucket_window = Window.partitionBy(*keys).orderBy("band")
    contains_position = [
        (F.col("band_start") <= F.ceil(position))
        & (F.floor(position) < F.col("band_start") + F.col("band_rows"))
        for position in map(_quantile_position, fractions.values())
    ]
    target_buckets = (
        histogram.groupBy(*keys, "band")
        .agg(F.sum("count").alias("band_rows"))
        .withColumns(
            {
                "band_start": F.sum("band_rows").over(bucket_window)
                - F.col("band_rows"),
                "group_rows": F.sum("band_rows").over(Window.partitionBy(*keys)),
            }
        )
        .filter(functools.reduce(operator.or_, contains_position))
    )

    value_window = Window.partitionBy(*keys, "band").orderBy("value")
    return (
        histogram.join(target_buckets, [*keys, "band"])
        .withColumn(
            "first_rank",
            F.col("band_start") + F.sum("count").over(value_window) - F.col("count"),
        )
        .groupBy(*keys)
        .agg(
            F.max("group_rows").alias("count"),
            *(_interpolate_quantile(p).alias(name) for name, p in fractions.items())
        )
        .filter(F.col("count").isNotNull())
    )
