"""Select the earliest, latest or top N rows per key, reducing each input partition before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
    **extra_aggs: Column
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    aliased_aggs = [agg.alias(name) for name, agg in extra_aggs.items()]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("row"), *aliased_aggs
    )
    return aggregated.select(*keys, "row.*", *extra_aggs).select(
        *rows.columns, *extra_aggs
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, plus `extra_aggs` over all rows of the key. Supports streaming."""
    return _select_row_per_key(rows, keys, order_by, F.max, **extra_aggs)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by `order_by`."""
    return _select_row_per_key(rows, keys, order_by, F.min)


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with a 1-based rank in `place`. Empty `keys` ranks globally.

    Since `n` is a constant, Spark keeps only `n` rows per key in each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def preview(
    rows: DataFrame, order_by: Sequence[ColumnOrName], n: int = 20
) -> DataFrame:
    """Return the first `n` rows by `order_by`, independent of the table's file layout."""
    return rows.orderBy(*order_by).limit(n)
