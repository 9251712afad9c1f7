"""SparkSession builders tuned for these jobs. Job results do not depend on these settings."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing a Python call site for every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Bidirectional transfer of large Arrow batches can stall a loopback TCP connection on some Linux kernels.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
    "spark.ui.enabled": "false",
}

CLUSTER_SETTINGS = {
    # Streaming state grows with fleet size, so store it on disk in RocksDB rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def cluster_session(
    app_name: str = "fleetlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session for `spark-submit`, which supplies the master, the resources and `spark.checkpoint.dir`."""
    config = {**COMMON_SETTINGS, **CLUSTER_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def create_local_session(
    cores: int, app_name: str = "fleetlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    config = {
        **COMMON_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        # On a local filesystem, the default manager spawns shell commands for every checkpoint file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        **(settings or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config(map=config)
        .getOrCreate()
    )
