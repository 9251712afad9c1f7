"""Size shuffles by row count for operations that buffer a whole partition, such as sorting or deduplication.

Adaptive query execution (AQE) never exceeds the session's shuffle partition count, and coalesces partitions by
compressed size, which can be a tenth of their in-memory size. The partition count never affects results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.fleetlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def compute_num_partitions(df: DataFrame, row_count: int) -> int:
    """Return the number of partitions needed for `row_count` rows, at least the session's shuffle partition count."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / _get_rows_per_task(df)))


def spread(df: DataFrame, row_count: int, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, sized for `row_count` rows. If the rows fit in one task, AQE may coalesce the partitions."""
    if row_count <= _get_rows_per_task(df):
        return df.repartition(*keys)
    return df.repartition(compute_num_partitions(df, row_count), *keys)
