"""Compare Spark results with DuckDB's, and collect them in forms that are easy to assert on."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlake.sources.tables import TABLE_SCHEMAS, table_path


def load_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the tables in `data_dir` into an in-memory DuckDB database and return the connection."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create(name)
    return conn


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *(column.to_pylist() for column in _strip_timezones(table).columns),
            strict=True,
        )
    )


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    return (
        [repr(value) for value in row if not isinstance(value, float)],
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def read_run_reports(root: Path) -> list[dict]:
    """Read all run reports under `root` recursively, oldest first."""
    return [
        json.loads(path.read_text()) for path in sorted(root.glob("**/reports/*.json"))
    ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats have a tolerance for summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as a DuckDB query over `data_dir`."""
    actual = _strip_timezones(df.toArrow())
    with load_duckdb_tables(data_dir) as conn:
        expected = _strip_timezones(conn.sql(query).to_arrow_table())
    assert actual.schema == expected.schema
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))
