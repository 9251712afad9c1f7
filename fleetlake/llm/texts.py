"""Helpers for applying Python functions to document text in size-bounded batches within Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text, so Arrow batches are split into smaller slices.
SLICE_BYTES = 2**21
_ROW_BYTES = 1024

Tool = TypeVar("Tool")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text`."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return all Unicode characters in order, for building lookup tables indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`, excluding each slice's first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES)
            // max_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], Callable[[pa.Array], Iterable]],
    added_schema: str,
    passthrough_cols: Sequence[str] = ("doc_id",),
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row of `docs` to its `passthrough_cols` plus the columns declared in the DDL string `added_schema`.

    Each task calls `mapper_factory` once to get the function that computes the added columns from a batch of texts.
    """
    schema = StructType(
        [*docs.select(*passthrough_cols).schema, *StructType.fromDDL(added_schema)]
    )
    types = to_arrow_schema(schema).types[len(passthrough_cols) :]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in slice_batches(batches, max_bytes):
            mapper = mapper or mapper_factory()
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(mapper(batch["text"]), types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[:-1], *columns], names=schema.names)

    return docs.select(*passthrough_cols, sanitize_text().alias("text")).mapInArrow(
        map_partition, schema
    )


def cache_per_worker(df: DataFrame, factory: Callable[[], Tool]) -> Callable[[], Tool]:
    """Broadcast `factory` with the fixed-size model it references, and return a getter that caches its result.

    A Python worker retains a broadcast across tasks of the same job, so those tasks share one resource and its cached
    state. Pickling the factory here includes the library's code, so executors do not need the library installed.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_resource() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["tool"]

    return get_resource


def make_batch_mapper(
    text_fn: Callable[[str], tuple],
) -> Callable[[pa.Array], Iterable]:
    """Wrap a function that maps one text to a tuple of column values as a batch mapper for `map_texts`."""
    return lambda texts: zip(*map(text_fn, texts.to_pylist()))


def sum_over_texts(
    docs: DataFrame,
    sum_fn_factory: Callable[[], Callable[[list[str]], np.ndarray]],
    key: Column,
) -> dict[str, np.ndarray]:
    """Sum a fixed-size integer vector over texts, grouped by `key`, which must be non-null and low-cardinality.

    `sum_fn_factory` returns a function that computes the sum for a batch of texts. Tasks pre-aggregate before the
    shuffle, and the driver receives one vector per key regardless of the number of texts.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sum_fn, sums = sum_fn_factory(), {}
        for batch in slice_batches(batches):
            for name in batch["key"].unique().to_pylist():
                sums[name] = sums.get(name, 0) + sum_fn(
                    batch["text"].filter(pc.equal(batch["key"], name)).to_pylist()
                )
        for name, vector in sums.items():
            indices = np.append(np.flatnonzero(vector[:-1]), len(vector) - 1)
            yield pa.record_batch(
                {
                    "key": pa.repeat(name, len(indices)),
                    "slot": indices,
                    "amount": vector[indices],
                }
            )

    keyed_df = docs.select(
        key.cast("string").alias("key"), sanitize_text().alias("text")
    )
    partial_sums_df = keyed_df.mapInArrow(
        compute_partial_sums, "key string, slot bigint, amount bigint"
    )
    totals_pdf = (
        partial_sums_df.groupBy("key", "slot")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
        .to_pandas()
    )
    return {
        name: np.bincount(rows["slot"], rows["amount"])
        for name, rows in totals_pdf.groupby("key")
    }
