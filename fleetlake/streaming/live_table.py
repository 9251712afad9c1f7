"""A keyed merge-on-read table in plain Parquet, maintained by a streaming query.

Each batch appends only the changed rows, and readers select the latest row per key. Retries are idempotent: a batch
replayed after a crash appends the same rows again, and they are deduplicated on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fleetlake.operators.ranking import get_latest_per_key
from fleetlake.sources import files
from fleetlake.sources.lake import read_parquet_dirs
from fleetlake.sources.stored import SnapshotTable
from fleetlake.streaming.queries import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    start_query,
    supervise_queries,
)


class LiveTable:
    """Materialize `stream` in update mode, storing its data and checkpoint under `root`.

    Subclasses can override `changes` to transform each batch before it is written, and `read` to post-process results.
    """

    # Ordering columns for deduplication: the row with the greatest values is the current version of its key.
    newest_by: Sequence[str] = ("batch_id",)

    # With `copies_forward`, each generation starts with a snapshot of the current rows, so readers need only the latest
    # two. Otherwise each generation is compacted once, when the next one starts, and readers must scan them all.
    batches_per_generation = 500
    copies_forward = True

    def __init__(
        self,
        name: str,
        stream: DataFrame,
        keys: Sequence[str],
        root: str,
        schema: StructType | None = None,
    ):
        self.name = name
        self.stream = stream
        self.keys = keys
        self.root = root
        self.schema = schema or stream.schema
        self.spark = stream.sparkSession

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch_df

    def start(self, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
        """Start or resume the query that maintains the table."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.store)
        return start_query(writer, self.name, f"{self.root}/checkpoint", trigger)

    def run(self, trigger: str = CATCH_UP) -> DataFrame:
        """Process the available data and return the table. With an interval `trigger`, run until stopped."""
        supervise_queries(lambda: self.start(trigger))
        return self.read()

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        return self._newest(self.stored_rows()).drop("batch_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one batch's changes."""
        updates = self.changes(batch_df, batch_id).select(
            *self.schema.names, F.lit(batch_id).cast("long").alias("batch_id")
        )
        generation, batch_index = divmod(batch_id, self.batches_per_generation)
        if generation and not batch_index and self.copies_forward:
            updates = updates.unionByName(self._newest(self.stored_rows()))
        elif generation and not batch_index:
            compacted_df = self._newest(self._read([self._folder(generation - 1)]))
            self._compacted(generation - 1).replace(compacted_df)
        updates.write.mode("append").parquet(self._folder(generation))

    def _folder(self, generation: int) -> str:
        return f"{self.root}/rows/generation-{generation:08d}"

    def _compacted(self, generation: int) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.root}/compacted/generation-{generation:08d}"
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return read_parquet_dirs(
            self.spark,
            paths,
            StructType([*self.schema.fields, StructField("batch_id", LongType())]),
        )

    def stored_rows(self) -> DataFrame:
        """Return current and superseded rows, with the `batch_id` that wrote them."""
        paths = files.glob_paths(self.spark, f"{self.root}/rows/generation-*")
        if self.copies_forward:
            return self._read(paths[-2:])
        compacted_tables = {
            path: self._compacted(int(path.rpartition("-")[2])) for path in paths
        }
        return self._read(
            [
                table.newest() if table.committed() else path
                for path, table in compacted_tables.items()
            ]
        )

    def before(self, batch_id: int) -> DataFrame:
        """Return the table state before `batch_id`, excluding rows written by a failed attempt at that batch."""
        return self._newest(self.stored_rows().filter(F.col("batch_id") < batch_id))

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, self.newest_by)
