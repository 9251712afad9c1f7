"""Helpers for measuring input scans, rows per task and shuffle volume."""

from collections import Counter

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent batch or streaming DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_max_task_rows(df: DataFrame) -> int:
    """Return the largest output row count of any final-stage task. Hashes all columns so no step is optimized away."""
    partition_sizes = Counter(
        row[0]
        for row in df.select(F.spark_partition_id(), F.xxhash64(*df.columns)).collect()
    )
    return max(partition_sizes.values())


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame, which must already have been collected."""
    plans = [collected_df._jdf.queryExecution().executedPlan()]
    total = 0
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        elif plan.nodeName() == "Exchange":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total
