"""Test the jobs against their reference SQL and on edge-case and empty tables."""

from collections import Counter

import pytest

from fleetlake.concurrency import map_concurrently
from fleetlake.llm import jobs, sql
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    assert_documents_match_sql,
    make_edge_case_texts,
    data_folder,
    make_document_table,
    prose,
)
from tests.llm.odd_corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_tables,
    with_clashing_columns,
)

PER_DOCUMENT_JOBS = [
    jobs.sentencepiece_ids,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.license_findings,
    jobs.token_counts,
    jobs.quality_verdicts,
    jobs.importance_sample,
    jobs.document_languages,
]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, sql.EXACT_DUPLICATES),
        (jobs.near_copies, sql.NEAR_DUPLICATES),
        (jobs.license_findings, sql.LICENSE_NAMES),
        (jobs.quality_verdicts, sql.TEXT_STATISTICS),
    ],
    ids=["exact", "near", "licenses", "quality"],
)
def test_job_matches_reference_sql(spark, tmp_path, sample_dir, job, statement):
    passage = prose("passage", 12)
    texts = [
        *make_edge_case_texts(200),
        *(
            None,
            "",
            "a\n\na\n \n \na\r\na",
            "x " * 8,
            "x " * 9,
            f"{passage} {prose(1)} {passage}",
            passage * 9,
        ),
        *(
            "MIT_License mit\nLICENSE (Apache-License)",
            "émit license, mit licenses, MİT License",
        ),
        "general public license",
    ]
    data_dirs = [
        sample_dir,
        data_folder(tmp_path, documents=make_document_table(texts)),
    ]
    map_concurrently(
        spark,
        lambda data_dir: assert_documents_match_sql(
            job(spark, data_dir), statement, data_dir
        ),
        data_dirs,
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    tables = make_edge_case_tables()
    transforms = [
        lambda table: table,
        with_clashing_columns,
        lambda table: table.slice(0, 0),
    ]
    return [
        data_folder(
            tmp_path_factory.mktemp("corpus"),
            **{name: transform(table) for name, table in tables.items()},
        )
        for transform in transforms
    ]


@pytest.mark.parametrize(
    "job", [*PER_DOCUMENT_JOBS, jobs.packed_sequences, jobs.page_texts]
)
def test_edge_case_results_are_complete_and_independent_of_extra_columns_and_row_order(
    spark, folders, job
):
    baseline, clashing, empty = map_concurrently(
        spark, lambda data_dir: job(spark, data_dir).toArrow(), folders
    )
    assert (
        baseline.column_names == clashing.column_names == empty.column_names
        and empty.num_rows == 0
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (baseline, clashing)
        )
    )
    ids = [
        row[baseline.column_names[0]]
        for row in baseline.to_pylist()
        if not row.get("piece")
    ]
    assert Counter(ids) == Counter(row[0] for row in EDGE_CASE_DOCUMENTS)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tmp_path):
    spark.sql("SELECT 1L AS doc_id, cast(x'61ff20c3' AS string) AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert rows(
        jobs.token_counts(spark, str(tmp_path)), "n_bytes", "fitting_chars"
    ) == [(8, 4)]
