"""Versioned Parquet tables with atomic commits, so that a job can safely be interrupted mid-write.

Every write goes to a new version directory, which is visible only once its commit marker exists. Nothing is overwritten
or deleted, so readers keep seeing the previous state until a write commits. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.sources import files
from fleetlake.sources.lake import read_parquet_dirs

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class TableVersions:
    """Manages the numbered version directories under `root`."""

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.root}/version-{version:08d}"

    def _numbers(self, suffix: str) -> list[int]:
        paths = files.glob_paths(self.spark, f"{self.root}/version-[0-9]*{suffix}")
        return [int(path.removesuffix(suffix).rpartition("-")[2]) for path in paths]

    def committed(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return self._numbers(f"/{_COMMIT_MARKER}")

    def newest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.committed()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet.")
        return self.path(versions[-1])

    def note(self) -> str:
        """Return the metadata stored in the latest commit marker."""
        return files.read_text(self.spark, f"{self.newest()}/{_COMMIT_MARKER}")

    def next_version(self) -> int:
        """Return the next version number after all existing versions, committed or not."""
        return max(self._numbers(""), default=0) + 1

    def commit(self, version: int, metadata: str = "") -> None:
        """Commit a version by writing `metadata` to its commit marker."""
        files.write_text_atomically(
            self.spark, f"{self.path(version)}/{_COMMIT_MARKER}", metadata
        )

    @contextmanager
    def new_version(self, metadata: str = "") -> Iterator[str]:
        """Yield the directory of a new version, and commit it if the block exits without an error."""
        version = self.next_version()
        yield self.path(version)
        self.commit(version, metadata)


@dataclass(frozen=True)
class SnapshotTable(TableVersions):
    """A table that is fully replaced by each write."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with `df`, and return the new snapshot read back from storage."""
        with self.new_version() as version_dir:
            df.write.partitionBy(*partition_by).parquet(version_dir)
            files.write_text_atomically(
                self.spark, f"{version_dir}/_schema.ddl", df.schema.toDDL()
            )
        return (
            self.spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot. The stored schema preserves the types of partition columns and of empty tables."""
        version_dir = self.newest()
        schema = StructType.fromDDL(
            files.read_text(self.spark, f"{version_dir}/_schema.ddl")
        )
        return self.spark.read.schema(schema).parquet(version_dir).select(*schema.names)


@dataclass(frozen=True)
class DailyTable(TableVersions):
    """A table partitioned by `day`. A write replaces some days, and its commit marker maps every day to its version."""

    schema: StructType

    def _marker(self) -> dict:
        return (
            json.loads(self.note())
            if self.committed()
            else {"days": {}, "progress": None}
        )

    def progress(self) -> object:
        """Return the job progress recorded by the latest commit, or `None` before the first commit."""
        return self._marker()["progress"]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for the given days (all by default), without the `day` column."""
        day_versions = self._marker()["days"]
        paths = [
            f"{self.path(day_versions[day])}/day={day}"
            for day in day_versions
            if days is None or day in days
        ]
        return read_parquet_dirs(self.spark, paths, self.schema)

    def replace_days(self, df: DataFrame, progress: object) -> None:
        """Replace the `day` partitions present in `df`, leaving the other partitions untouched."""
        version = self.next_version()
        df.select(*self.schema.names, "day").write.partitionBy("day").parquet(
            self.path(version)
        )
        written_days = [
            path.rpartition("=")[2]
            for path in files.glob_paths(self.spark, f"{self.path(version)}/day=*")
        ]
        day_versions = self._marker()["days"] | dict.fromkeys(written_days, version)
        self.commit(version, json.dumps({"days": day_versions, "progress": progress}))


@dataclass(frozen=True)
class InsertOnlyTable(TableVersions):
    """A keyed table of immutable rows. Each version contains only the rows that it inserted."""

    schema: StructType
    keys: Sequence[str]

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the rows inserted by the given versions, or all committed rows by default."""
        paths = map(self.path, self.committed() if versions is None else versions)
        return read_parquet_dirs(self.spark, list(paths), self.schema)

    def insert_missing(self, df: DataFrame) -> None:
        """Idempotently insert the rows of `df` whose keys are not in the table yet. Keys in `df` must be unique."""
        join_keys = list(self.keys)
        # Semi-join on the incoming keys first, so Spark can avoid shuffling the table when there are few of them.
        existing_keys_df = (
            self.read().select(*join_keys).join(df, join_keys, "left_semi")
        )
        new_rows_df = df.join(existing_keys_df, join_keys, "left_anti")
        with self.new_version() as version_dir:
            new_rows_df.select(*self.schema.names).write.parquet(version_dir)
