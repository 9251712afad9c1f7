"""Working storage that survives the loss of any executor: folders under `spark.checkpoint.dir`."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    return _local_folder()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner accurate size
    statistics, so that it broadcasts the table only if it really is small.
    """
    path = new_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_on_driver(summary: DataFrame) -> DataFrame:
    """Collect a small `summary` (e.g. one row per directory) to the driver so consumers do not rescan its source."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block, e.g. for one micro-batch. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
