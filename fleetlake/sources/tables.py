"""Read the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.sources.lake import read_lake, stream_files, stream_lake

TABLE_SCHEMAS = {
    "rides": schemas.RIDE,
    "driver_updates": schemas.DRIVER_REPORT,
    "ride_messages": schemas.MESSAGE,
    "driver_messages": schemas.MESSAGE,
    "trip_requests": schemas.TRIP_REQUEST,
    "roster_files": schemas.ROSTER_FILE,
    "vehicle_tariffs": schemas.TARIFF,
    "dashboard_filters": schemas.SAVED_FILTER,
}

# These tables may be lakes written by the ingestion job, whose quarantined rows must be excluded.
_LAKE_TABLES = ("rides", "driver_updates")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    return (
        read_lake(spark, path, schema)
        if name in _LAKE_TABLES
        else spark.read.schema(schema).parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the beginning with its declared schema."""
    read_stream = stream_lake if name in _LAKE_TABLES else stream_files
    return read_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
