"""Maintenance jobs for the lakes and their derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.times import parse_timestamp
from fleetlake.operators.quality import explode_violations
from fleetlake.operators.ranking import preview
from fleetlake.schemas import DRIVER, REPORT_ORDER
from fleetlake.sources.tables import read_table, table_path
from fleetlake.workflows import housekeeping
from fleetlake.workflows.merges import DriverTable, HourlyRollup, RideTable
from fleetlake.workspace import new_folder


def ride_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the ride lake by request ID, as a deterministic sanity check."""
    return preview(read_table(spark, data_dir, "rides"), ["request_id"], 20)


def driver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 oldest rows of the driver lake, as a deterministic sanity check."""
    return preview(read_table(spark, data_dir, "driver_updates"), REPORT_ORDER, 5)


def ride_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the ride lake into valid and quarantined rides, and return each quarantined ride's rule violations."""
    lake_path = table_path(data_dir, "rides")
    tariffs = read_table(spark, data_dir, "vehicle_tariffs")
    _, quarantined = housekeeping.validate_rides(
        spark, lake_path, tariffs, output or new_folder(spark, "validated")
    )
    return explode_violations(quarantined)


def ride_lake_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load deduplicated rides from the lake, merge in new rides from the topic, and return the table."""
    table = RideTable(spark, output or new_folder(spark, "ride-table"))
    table.load(read_table(spark, data_dir, "rides"))
    table.merge(read_table(spark, data_dir, "ride_messages"))
    return table.read()


def driver_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each driver's latest report from the lake, upsert newer ones from the topic, and return the table."""
    table = DriverTable(spark, output or new_folder(spark, "driver-table"))
    table.load(read_table(spark, data_dir, "driver_updates"))
    table.merge(read_table(spark, data_dir, "driver_messages"))
    return table.read().select(*DRIVER.names, "event_time", "change")


def hourly_rollup_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an hourly rollup of the ride lake, merge in topic messages day by day, and return the rollup."""
    rollup = HourlyRollup(spark, output or new_folder(spark, "hourly-rollup"))
    rollup.load(read_table(spark, data_dir, "rides"))
    rollup.merge(read_table(spark, data_dir, "ride_messages"))
    return rollup.read()


def ride_lake_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and compact the ride lake into daily partitions, and return before/after statistics per day."""
    return housekeeping.compact_rides(
        spark, table_path(data_dir, "rides"), output or new_folder(spark, "compacted")
    )


def lake_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition both lakes by day, write a data file inventory, and return row, file and byte counts per day."""
    output = output or new_folder(spark, "daily-lakes")
    rides = read_table(spark, data_dir, "rides")
    reports = read_table(spark, data_dir, "driver_updates")
    lakes = {
        "rides": housekeeping.write_by_day(
            rides, parse_timestamp("timestamp"), f"{output}/rides"
        ),
        "drivers": housekeeping.write_by_day(
            reports, F.col("event_time"), f"{output}/drivers"
        ),
    }
    return housekeeping.build_file_inventory(spark, lakes, f"{output}/inventory")
