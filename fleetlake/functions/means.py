"""Mean aggregations that ignore NaN, computed directly or from partial sums and counts that can be stored and merged.

Each function takes a mapping from output column name to source column name.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.numbers import without_nan

Measures = Mapping[str, str]


def mean_aggs(measures: Measures) -> list[Column]:
    """Return a mean aggregate for each measure. The mean is null if every value is NaN."""
    return [
        F.avg(without_nan(source_col)).alias(name)
        for name, source_col in measures.items()
    ]


def partial_mean_aggs(measures: Measures) -> list[Column]:
    """Return partial sum and count aggregates for each measure."""
    return [
        agg_func(without_nan(source_col)).alias(f"{name}_{suffix}")
        for name, source_col in measures.items()
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]


def merge_partial_aggs(measures: Measures) -> list[Column]:
    """Return aggregates that roll up partial sums and counts to a coarser grain."""
    return [
        F.sum(f"{name}_{suffix}").alias(f"{name}_{suffix}")
        for name in measures
        for suffix in ("sum", "count")
    ]


def final_mean_aggs(measures: Measures) -> list[Column]:
    """Return aggregates that compute the final means from partial sums and counts."""
    return [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in measures
    ]
