"""Skew-resistant group aggregations and document filters for tables with hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.skew import broadcast_if_small, get_shuffle_partitions
from fleetlake.workspace import materialize

# Row limit for broadcasting a narrow lookup table. Above it, the documents are shuffled by id.
MOST_BROADCAST_IDS = 1_000_000

# Join key that links a per-document result back to its document.
DOC_KEY_COLUMNS = ("doc_id", "text_key")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group `aggregates` to `rows`, keeping only the groups that satisfy `having`.

    Each aggregate pairs `F.min`, `F.max` or `F.sum` with its input column. Equivalent to a window over `key`, but
    groups are salted by `spread_by`, so the window only processes one partial aggregate per group and salt.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    partials = salted.groupBy(key, "_salt").agg(
        *(agg(col).alias(name) for name, (agg, col) in aggregates.items())
    )
    window = Window.partitionBy(key)
    totals = partials.withColumns(
        {name: agg(name).over(window) for name, (agg, _) in aggregates.items()}
    )
    return salted.join(
        totals if having is None else totals.filter(having), [key, "_salt"]
    ).drop("_salt")


def text_key() -> Column:
    """Hash the raw `text` to distinguish rows with duplicate or null ids."""
    return F.xxhash64(F.col("text").cast("string"))


def select_doc_keys(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `DOC_KEY_COLUMNS` of each row in `docs`, plus any `extra_cols`."""
    return docs.select("doc_id", text_key().alias("text_key"), *extra_cols)


def dedup_sort_key() -> Column:
    """Return a key that sorts the duplicate to keep first: by id (nulls last), `text_key`, then `row` number."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY_COLUMNS, "row")


def unused_column_prefix(*dfs: DataFrame) -> str:
    """Return a prefix for temporary column names that avoids collisions with any column in `dfs`."""
    return "_" * max(len(name) for df in dfs for name in df.columns)


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str, **extra_keys: Column
) -> DataFrame:
    """Join `docs` to a narrow, materialized `lookup_df` on `doc_id`, using null-safe equality.

    `extra_keys` adds join keys, each mapping a lookup column name to the document expression it must equal.
    """
    join_keys = {"doc_id": F.col("doc_id"), **extra_keys}
    aliases = {name: unused_column_prefix(docs, lookup_df) + name for name in join_keys}
    aliased_df = broadcast_if_small(
        lookup_df.withColumnsRenamed(aliases), MOST_BROADCAST_IDS
    )
    conditions = [
        value.eqNullSafe(F.col(aliases[name])) for name, value in join_keys.items()
    ]
    return docs.join(aliased_df, conditions, how).drop(*aliases.values())


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Filter `docs` to rows whose `DOC_KEY_COLUMNS` are marked `kept` in any row of `decisions`, with all columns.

    Rows with the same id and text are kept or dropped together. With `once`, they are deduplicated to one row.
    """
    outcomes = decisions.groupBy(*DOC_KEY_COLUMNS).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_keys = materialize(
        outcomes.filter(~F.col("kept") | (F.lit(once) & (F.col("rows") > 1))),
        "verdicts",
    )
    unflagged_docs = join_by_id(
        docs, flagged_keys.select(*DOC_KEY_COLUMNS), "left_anti", text_key=text_key()
    )
    duplicate_keys = flagged_keys.filter("kept").select(*DOC_KEY_COLUMNS)
    if not once or duplicate_keys.isEmpty():
        return unflagged_docs
    duplicate_docs = join_by_id(docs, duplicate_keys, "left_semi", text_key=text_key())
    return unflagged_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
