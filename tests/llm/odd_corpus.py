"""A synthetic corpus with nulls in every column, empty and very long texts, ties and duplicate rows."""

import pyarrow as pa

from tests.llm.corpus import make_document_table, prose

# Each row is (doc_id, text, lang, source).
EDGE_CASE_DOCUMENTS = [
    *((doc_id, prose(doc_id), "aa", "web") for doc_id in range(30)),
    (30, None, "aa", "web"),
    (31, "", "aa", "web"),
    (32, " \n\t", None, None),
    (33, prose("no language"), None, "web"),
    (34, prose("no source"), "aa", None),
    (35, prose("long", 60_000), "aa", "web"),
    (36, "ka" * 50_000, "aa", "web"),
    (37, prose(0), "aa", "web"),
    (38, prose(1) + " lomi", "aa", "web"),
    *[(39, prose("repeated row"), "aa", "web")] * 3,
    (-(2**63), prose("lowest id"), "aa", "web"),
    (2**63 - 1, prose("highest id"), "aa", "web"),
    (None, prose("no id"), "aa", "web"),
    (None, prose("no id either"), "aa", "web"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    kept keep_id class_id key row rows count group vector distance score lang_pred held_out n_words ids piece start
    length offset sequence_id cell root load tiles slice rank matches main_text n_chars _salt _doc_id first.row
""".split()


def with_clashing_columns(table: pa.Table) -> pa.Table:
    """Append a column for each name in `CONFLICTING_COLUMN_NAMES` and reverse the row order."""
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("other", table.num_rows))
    return table.take(list(reversed(range(table.num_rows))))


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables of the edge-case documents, labels for a subset of them, and one HTML page per document."""
    ids, texts, languages, sources = zip(*EDGE_CASE_DOCUMENTS)
    labels = {
        "doc_id": [0, 0, 1, 2, 36, None],
        "quality": [1, 1, 1, None, 0, 1],
        "toxic": [0, 0, None, 1, 0, 0],
    }
    return {
        "documents": make_document_table(
            texts, doc_id=ids, lang=languages, source=sources
        ),
        "labels": pa.table(labels),
        "pages": pa.table(
            {
                "page_id": ids,
                "url": sources,
                "html": [text and f"<article><p>{text}" for text in texts],
            }
        ),
    }
