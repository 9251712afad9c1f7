"""Lake maintenance: validation, partitioning by day, compaction and file inventory."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.numbers import is_finite
from fleetlake.functions.times import day_partition_value, parse_timestamp
from fleetlake.operators.quality import with_rule_violations
from fleetlake.operators.rides import deduplicate_rides
from fleetlake.operators.skew import broadcast_if_small
from fleetlake.schemas import DRIVER, RIDE, validate_schema
from fleetlake.sources.lake import (
    QUARANTINED,
    STORED,
    list_data_files,
    read_lake,
    read_prefix,
    find_uncommitted_files,
)
from fleetlake.sources.roster import parse_roster_entries, find_malformed_rosters
from fleetlake.sources.stored import SnapshotTable
from fleetlake.workspace import materialize

DEFAULT_FILE_BYTES = 256 * 2**20


def validate_rides(
    spark: SparkSession, lake: str, tariffs: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Split a ride lake into valid rides and quarantined rides with their `broken_rules`, and return both.

    Both are written under `output` in one pass, partitioned like an ingested lake. Fails fast if the lake's files
    have a missing ride column or a type mismatch, which reading with the declared schema would hide.
    """
    validate_schema(spark.read.parquet(lake), RIDE)
    outcome = F.when(F.size("broken_rules") == 0, STORED).otherwise(QUARANTINED)
    validated = with_rule_violations(read_lake(spark, lake, RIDE), tariffs).withColumn(
        "outcome", outcome
    )
    stored = SnapshotTable(spark, output).replace(validated, partition_by=["outcome"])
    is_valid = F.col("outcome") == STORED
    return stored.filter(is_valid).select(*RIDE.names), stored.filter(~is_valid).drop(
        "outcome"
    )


def load_rosters(roster_files: DataFrame, output: str) -> DataFrame:
    """Write the flattened `roster` table and a `quarantine` of malformed files under `output`; return the roster."""
    spark = roster_files.sparkSession
    SnapshotTable(spark, f"{output}/quarantine").replace(
        find_malformed_rosters(roster_files)
    )
    entries = parse_roster_entries(roster_files).select("file_name", *DRIVER.names)
    return SnapshotTable(spark, f"{output}/roster").replace(entries)


def _with_ride_day(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", parse_timestamp("timestamp")).withColumn(
        "ride_day", day_partition_value("event_time")
    )


def _allocate_files_per_day(rides: DataFrame, total_files: float) -> DataFrame:
    """Return the row count (`rows_before`), file count (`files`) and starting index (`first_file`) per `ride_day`."""
    daily_counts = rides.groupBy("ride_day").agg(F.count("*").alias("rows_before"))
    row_fraction = F.col("rows_before") / F.sum("rows_before").over(
        Window.partitionBy()
    )
    first_file = F.sum("files").over(Window.orderBy("ride_day")) - F.col("files")
    return daily_counts.withColumn(
        "files", F.ceil(row_fraction * total_files)
    ).withColumn("first_file", first_file)


def compact_rides(
    spark: SparkSession, lake: str, output: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Deduplicate and compact a ride lake, adding a typed `event_time` and partitioning by `ride_day`.

    Files of about `file_bytes` are allocated to each day in proportion to its row count, with one task per file
    regardless of skew between days. The source lake is unchanged, and a rerun overwrites the output. Returns each
    day's row counts before and after, with a fare total and time range for reconciliation.
    """
    rides = read_lake(spark, lake, RIDE)
    lake_bytes = list_data_files(spark, lake).agg(F.sum("bytes")).first()[0] or 0
    file_allocation = materialize(
        _allocate_files_per_day(_with_ride_day(rides), lake_bytes / file_bytes),
        "ride-days",
    )
    file_count = file_allocation.agg(F.sum("files")).first()[0] or 1
    file_index = (F.col("first_file") + F.pmod(F.xxhash64("request_id"), "files")).cast(
        "int"
    )
    compacted = (
        _with_ride_day(deduplicate_rides(rides))
        .join(broadcast_if_small(file_allocation), "ride_day", "left")
        .repartitionById(file_count, file_index)
        .select(*RIDE.names, "event_time", "ride_day")
        .sortWithinPartitions("ride_day", "event_time")
    )
    stored = SnapshotTable(spark, output).replace(compacted, partition_by=["ride_day"])

    output_stats = stored.groupBy("ride_day").agg(
        F.count("*").alias("rows_after"),
        F.sum(
            F.when(is_finite("fare_euros"), F.col("fare_euros")).otherwise(0.0)
        ).alias("fare_sum"),
        F.min("event_time").alias("first_ride"),
        F.max("event_time").alias("last_ride"),
    )
    return file_allocation.select("ride_day", "rows_before").join(
        output_stats, "ride_day", "left"
    )


def write_by_day(df: DataFrame, timestamp: Column, output: str) -> str:
    """Write a lake under `output`, partitioned by UTC day (`folder_day`), and return its path.

    Rebalancing splits a large partition across several tasks and keeps a small one in a single file.
    """
    table = SnapshotTable(df.sparkSession, output)
    table.replace(
        df.withColumn("folder_day", day_partition_value(timestamp)).hint(
            "rebalance", "folder_day"
        ),
        ["folder_day"],
    )
    return table.newest()


def build_file_inventory(
    spark: SparkSession, lakes: Mapping[str, str], output: str
) -> DataFrame:
    """Write a data file inventory of lakes created by `write_by_day`; return row, file and byte counts per day."""
    day = F.regexp_extract("path", r"/folder_day=([^/]+)/[^/]+$", 1).alias("folder_day")
    listings, lake_dfs = [], []
    for name, path in lakes.items():
        lake = F.lit(name).alias("lake")
        listings.append(list_data_files(spark, path).select(lake, day, "path", "bytes"))
        lake_dfs.append(
            spark.read.schema("folder_day string")
            .parquet(path)
            .select(lake, "folder_day")
        )

    inventory = SnapshotTable(spark, output).replace(
        reduce(DataFrame.unionByName, listings)
    )
    keys = ["lake", "folder_day"]
    sizes = inventory.groupBy(*keys).agg(
        F.count("*").alias("data_files"), F.sum("bytes").alias("total_bytes")
    )
    return (
        reduce(DataFrame.unionByName, lake_dfs)
        .groupBy(*keys)
        .agg(F.count("*").alias("stored_rows"))
        .join(sizes, keys)
    )


def audit_commits(
    spark: SparkSession, lake: str, schema: StructType, key: str, output: str
) -> DataFrame:
    """Write a table of a streamed lake's uncommitted files and report their effect on row counts.

    Per value of `key`, returns the committed row count, the row count from a plain file listing, and the difference.
    """
    SnapshotTable(spark, output).replace(find_uncommitted_files(spark, lake))
    committed = (
        spark.read.schema(schema)
        .parquet(lake)
        .select(key, F.lit(True).alias("committed"))
    )
    listed = read_prefix(spark, lake, schema).select(
        key, F.lit(False).alias("committed")
    )
    return (
        committed.unionByName(listed)
        .groupBy(key)
        .agg(
            F.count_if("committed").alias("committed_rows"),
            F.count_if(~F.col("committed")).alias("listed_rows"),
        )
        .withColumn("stray_rows", F.col("listed_rows") - F.col("committed_rows"))
    )
