from collections import Counter

import pytest

import corpus_pipeline
from fleetlake.concurrency import map_concurrently
from fleetlake.workspace import materialize
from tests.comparing import rows
from tests.llm.corpus import data_folder, make_document_table, documents, prose
from tests.llm.odd_corpus import make_edge_case_tables, with_clashing_columns


def count_doc_ids(docs_df):
    return Counter(doc_id for (doc_id,) in rows(docs_df, "doc_id"))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean_texts = [prose(seed) for seed in range(40)]
    # Synthetic low-quality text, and text in a script absent from the labelled documents.
    bad_texts = [prose("junk").replace(" ", "### "), prose("foreign", lang="cc")]
    bad_texts += [clean_texts[3].replace(" ", "  "), clean_texts[4] + " ka"]
    table = make_document_table(clean_texts + bad_texts, lang=["aa"] * 41 + [None] * 3)
    data_dir = data_folder(tmp_path, documents=table)
    docs_df = spark.createDataFrame(table)
    for removed_id, (name, stage) in enumerate(
        corpus_pipeline.STAGES[:-1], start=len(clean_texts)
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.columns == docs_df.columns and count_doc_ids(
            docs_df
        ) - count_doc_ids(filtered_df) == {removed_id: 1}
        docs_df = filtered_df
    assert count_doc_ids(corpus_pipeline.run(spark, data_dir)) == Counter(
        range(len(clean_texts))
    )


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        (corpus_pipeline.drop_poor_quality, [30, 31, 32, 36]),
        (corpus_pipeline.drop_unknown_languages, [30, 31, 32, 36]),
        (corpus_pipeline.drop_exact_copies, [31, 37, 39, 39]),
        (corpus_pipeline.drop_near_copies, [31, 32, 37, 38, 39, 39]),
    ],
)
def test_stage_preserves_retained_edge_case_rows_and_extra_columns(
    spark, stage, removed
):
    table = with_clashing_columns(make_edge_case_tables()["documents"])
    input_dfs = [spark.createDataFrame(table), spark.createDataFrame(table.slice(0, 0))]
    result, empty_result = map_concurrently(
        spark, lambda df: stage(spark, df, "").toArrow(), input_dfs
    )
    assert (
        result.schema == empty_result.schema == table.schema
        and empty_result.num_rows == 0
    )
    before, after = (
        Counter(tuple(row.values()) for row in tbl.to_pylist())
        for tbl in (table, result)
    )
    assert (
        after <= before
        and sorted(row[0] for row in (before - after).elements()) == removed
    )


@pytest.mark.parametrize("shared_id", [None, 99])
def test_rows_with_duplicate_or_null_ids_are_filtered_by_their_own_text(
    spark, shared_id
):
    clean_texts = [prose(seed) for seed in range(40)]
    # Synthetic low-quality text, a script absent from the labelled documents, an exact duplicate and a near-duplicate.
    bad_texts = [
        prose("junk").replace(" ", "### "),
        prose("foreign", lang="cc"),
        clean_texts[3],
        clean_texts[4] + " ka",
    ]
    docs_df = documents(
        spark,
        clean_texts + bad_texts,
        doc_id=[*range(39), *[shared_id] * 5],
        lang=["aa"] * 41 + [None] * 3,
    )
    for removed_text, (name, stage) in zip(bad_texts, corpus_pipeline.STAGES):
        filtered_df = materialize(stage(spark, docs_df, ""), name)
        assert Counter(rows(docs_df, "text")) - Counter(rows(filtered_df, "text")) == {
            (removed_text,): 1
        }
        docs_df = filtered_df


def test_deduplicates_whitespace_variants_with_same_id(spark):
    docs_df = documents(spark, ["a b", "a  b", "a\nb", "c", None, ""], doc_id=[1] * 6)
    deduplicated = rows(corpus_pipeline.drop_exact_copies(spark, docs_df, ""), "text")
    assert sorted((text or "").split() for (text,) in deduplicated) == [
        [],
        ["a", "b"],
        ["c"],
    ]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [prose(0), "12 34", None], lang=[None] * 3)
    assert count_doc_ids(
        corpus_pipeline.drop_unknown_languages(spark, docs_df, "")
    ) == {0: 1}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, data_folder(tmp_path, documents=make_document_table([]))
    ).isEmpty()


def test_cli_writes_sequences_with_token_and_doc_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "cluster_session", lambda name: spark)
    data_dir = data_folder(
        tmp_path, documents=make_document_table([prose(0), prose(1, 200), prose(0)])
    )
    corpus_pipeline.main(["--data", data_dir, "--save", f"{data_dir}/sequences"])
    ((_, token_bytes, doc_ids, offsets),) = rows(
        spark.read.parquet(f"{data_dir}/sequences")
    )
    end_offsets = [
        i + 1
        for i, token_id in enumerate(memoryview(token_bytes).cast("I"))
        if token_id == 0
    ]
    assert doc_ids == [1, 0] and [*offsets, len(token_bytes) // 4] == [0, *end_offsets]
