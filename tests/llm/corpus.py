"""Small document tables for tests. All texts, including the languages and the garbled samples, are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.comparing import assert_same_rows, rows

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pa ke".split(),
    "bb": "sch ung ber ein lich ge tz au ü ver".split(),
    "cc": "ма ло ри ст ен ко ва ду жи по".split(),
}

# Fragments that tokenizers, normalisers and word splitters handle as special cases.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 15,
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "\u3000",
        "▁",
    ),
    *(
        "a",
        "e",
        "l",
        "r",
        "the",
        "ing",
        "Hello",
        "'",
        "'s",
        "'re",
        "'ll",
        ".",
        ",",
        "!",
        "...",
        "1",
        "42",
        "#",
        "<",
    ),
    *("é", "e\u0301", "\u0301", "\u0323", "\u0338", "İ", "Σ", "ß", "\u212b"),
    *("\u2003", "한", "\u1112", "\u1161", "中文", "😀", "\u200d"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "<s>",
        "<0x0A>",
        "×",
        "ÿ",
        ".\n",
        "%",
        "?",
        '"',
    ),
]


def make_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    """Generate short texts from random edge-case fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def prose(seed: object, length: int = 120, lang: str = "aa") -> str:
    """Generate `length` words of synthetic text with punctuation and line breaks."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    )
    return (
        "".join(word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words)
        .strip()
        .capitalize()
    )


def make_document_table(texts: Sequence[str | None], **columns: Sequence) -> pa.Table:
    """Build an Arrow table of documents with ids from 0, one language and one source, unless set in `columns`."""
    count = len(texts)
    data = {
        "doc_id": range(count),
        "text": texts,
        "lang": ["aa"] * count,
        "source": ["web"] * count,
    } | columns
    types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    return pa.table(
        {name: pa.array(values, types.get(name)) for name, values in data.items()}
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a DataFrame of documents using `make_document_table`."""
    return spark.createDataFrame(make_document_table(texts, **columns))


def data_folder(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file in `data_dir` and return that directory."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        value for _, value in sorted(rows(df, "doc_id", column), key=lambda row: row[0])
    ]


def assert_documents_match_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the leading columns of `df` match the schema and rows of a DuckDB query over the documents."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        expected = conn.sql(query).to_arrow_table()
    actual = df.toArrow().select(range(expected.num_columns))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
