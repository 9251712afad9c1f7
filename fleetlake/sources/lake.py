"""Read Parquet lakes and list their files.

A lake written by a streaming query has a commit log, and may contain uncommitted files left by failed attempts.
`read_lake` uses the log; `read_prefix` relies on the file listing alone.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from fleetlake.functions.times import utc_date
from fleetlake.partitioning import compute_num_partitions
from fleetlake.sources import files

# Ingestion writes valid records and malformed messages to sibling partitions, so that one commit covers both.
STORED = "stored"
QUARANTINED = "quarantined"
LAKE_PARTITION_SCHEMA = StructType(
    [StructField("outcome", StringType()), StructField("arrival_date", DateType())]
)

BATCH_BYTES_SETTING = "spark.fleetlake.batchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30

_PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from any plan."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def read_parquet_dirs(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def append_partitioned(
    df: DataFrame, path: str, partition_col: str, counts_df: DataFrame | None = None
) -> None:
    """Append to a table partitioned by `partition_col`. Small partitions get one file; large ones span many tasks.

    If the row `count` of each partition, or an upper bound, is already known, pass it as `counts_df` so that `df` is
    computed only once. The counts only affect which task writes a row, never whether it is written.
    """
    partition_hash = F.xxhash64(partition_col)
    counts = Counter()
    for key, count in (
        (counts_df or df.groupBy(partition_col).count())
        .select(partition_hash, "count")
        .collect()
    ):
        counts[key] += count
    row_ranges = pa.table(
        {
            "_folder": [*counts],
            "_rows": [*counts.values()],
            "_end": [*accumulate(counts.values())],
        }
    )
    row_ranges_df = df.sparkSession.createDataFrame(
        row_ranges, "_folder long, _rows long, _end long"
    )

    # The writer sorts each task's rows by partition, so assign consecutive row ranges and split them evenly into tasks.
    num_tasks = compute_num_partitions(df, counts.total())
    row_position = F.col("_end") - 1 - F.pmod(F.xxhash64(*df.columns), "_rows")
    task_id = (
        (F.coalesce(row_position, F.lit(0)) * num_tasks / max(counts.total(), 1))
        .cast("int")
        .alias("_task")
    )
    assigned_df = df.join(
        F.broadcast(row_ranges_df), partition_hash == F.col("_folder"), "left"
    ).select(*df.columns, task_id)
    assigned_df.repartitionById(num_tasks, "_task").drop("_task").write.mode(
        "append"
    ).partitionBy(partition_col).parquet(path)


def read_partitions(
    path: str, schema: StructType, partitions_df: DataFrame
) -> DataFrame:
    """Read selected partitions of a table written by `append_partitioned`, without listing the others.

    `partitions_df` has a single column, the partition column, containing the values to read.
    """
    spark, (partition_col,) = partitions_df.sparkSession, partitions_df.columns
    values = partitions_df.distinct().collect() if files.exists(spark, path) else []
    dirs = [
        dir_path
        for (value,) in values
        if files.exists(spark, dir_path := f"{path}/{partition_col}={value}")
    ]
    if not dirs:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*dirs)
        .select(*schema.names)
    )


def _with_partition_fields(schema: StructType) -> StructType:
    # When reading through a commit log, Spark trusts NOT NULL, but the fields of a malformed message are null.
    fields = [
        field
        for field in schema.toNullable()
        if field.name not in LAKE_PARTITION_SCHEMA.names
    ]
    return StructType([*fields, *LAKE_PARTITION_SCHEMA.fields])


def _filter_by_outcome(df: DataFrame, schema: StructType, outcome: str) -> DataFrame:
    return df.filter(F.coalesce("outcome", F.lit(STORED)) == outcome).select(
        *schema.names
    )


def read_all_outcomes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lake's committed rows, both stored and quarantined, with the `LAKE_PARTITION_SCHEMA` columns."""
    return spark.read.schema(_with_partition_fields(schema)).parquet(path)


def read_lake(
    spark: SparkSession, path: str, schema: StructType, outcome: str = STORED
) -> DataFrame:
    """Read a lake's committed rows with the given `outcome`. In a plain Parquet table, every row counts as stored."""
    return _filter_by_outcome(read_all_outcomes(spark, path, schema), schema, outcome)


def read_by_arrival_date(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_range: tuple[date, date],
    event_time: Column,
) -> DataFrame:
    """Read the committed rows that arrived within the inclusive UTC `date_range`, pruning other partitions.

    A plain Parquet table has no arrival date, so its rows are filtered by `event_time` instead.
    """
    fallback_filter = F.isnull("arrival_date") & utc_date(event_time).between(
        *date_range
    )
    df = read_all_outcomes(spark, path, schema).filter(
        F.col("arrival_date").between(*date_range) | fallback_filter
    )
    return _filter_by_outcome(df, schema, STORED)


def stream_files(
    spark: SparkSession, path: str, schema: StructType, whole_backlog: bool = False
) -> DataFrame:
    """Stream a Parquet directory or a single file. A large backlog is split into micro-batches, oldest files first.

    File age is unrelated to event time, so a query with a watermark must set `whole_backlog` to read the backlog in
    one micro-batch. Otherwise the first files could advance the watermark and make on-time rows in the rest look late.
    """
    reader = spark.readStream.schema(schema)
    if not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
    # The file source accepts a directory or a glob pattern, but not the path of a single file.
    return reader.parquet(
        files.to_glob_pattern(path) if files.is_file(spark, path) else path
    )


def stream_lake(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a lake's rows as they are committed, excluding quarantined ones."""
    return _filter_by_outcome(
        stream_files(spark, path, _with_partition_fields(schema)), schema, STORED
    )


def read_prefix(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """Recursively read every file under a prefix that has a `.parquet` extension (case-insensitive).

    Columns are matched by name, and those missing from a file are null. A missing or empty prefix returns an empty
    DataFrame. As usual in Spark, names that begin with `_` or `.` are ignored.
    """
    if not files.exists(spark, prefix):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(
        files.to_glob_pattern(prefix),
        recursiveFileLookup=True,
        pathGlobFilter=_PARQUET_GLOB,
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    # The binaryFile source does not open any files unless the `content` column is selected.
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=_PARQUET_GLOB
    )
    return reader.load(path).select("path", F.col("length").alias("bytes"))


def list_data_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List the `path` and size in `bytes` of each Parquet file under a prefix, skipping markers, checksums and logs."""
    return _list_files(spark, files.to_glob_pattern(prefix))


def find_uncommitted_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the data files in a lake that are missing from its commit log."""
    return list_data_files(spark, path).join(
        _list_files(spark, path), "path", "left_anti"
    )
