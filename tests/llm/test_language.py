import math
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetlake.llm.jobs import document_languages, read_corpus_table
from fleetlake.llm.language import (
    NgramVectorSpace,
    identify_languages,
    fit_language_model,
)
from tests.comparing import rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    data_folder,
    make_document_table,
    documents,
    prose,
)


def test_text_vector_is_sum_of_products_of_rotated_letter_vectors():
    space = NgramVectorSpace(dimensions=256)

    def rotate_letter_vector(character, position):
        bits = space.letter_bits(np.array([ord(character)], np.uint64))
        return np.roll(
            1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int), 64 * position
        )

    normalized = " abab é ab 中 "
    ngrams = Counter(
        normalized[start : start + 3] for start in range(len(normalized) - 2)
    )
    expected = sum(
        math.sqrt(count) * math.prod(map(rotate_letter_vector, ngram, range(3)))
        for ngram, count in ngrams.items()
    )
    (actual,) = space.bundle([space.profiler()("ABab, É\n42 ab-中!")])
    assert actual / np.linalg.norm(actual) == pytest.approx(
        expected / np.linalg.norm(expected), abs=1e-3
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir), "doc_id"
    )
    predictions = rows(
        predictions_df, "doc_id", "held_out", "lang", "lang_pred", "score"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in predictions
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                lang == predicted
                for _, held_out, lang, predicted, _ in predictions
                if held_out
            ]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    languages = list(SYLLABLES) * 20
    texts = [prose(doc_id, 15, lang) for doc_id, lang in enumerate(languages)]
    corrupted_labels = [
        "zz" if zlib.crc32(str(doc_id).encode()) % 3 == 1 else lang
        for doc_id, lang in enumerate(languages)
    ]
    baseline_result, corrupted_result = (
        sorted(
            rows(
                document_languages(
                    spark,
                    data_folder(tmp_path_factory.mktemp("corpus"), documents=table),
                )
            )
        )
        for table in (
            make_document_table(texts, lang=languages),
            make_document_table(texts, lang=corrupted_labels),
        )
    )
    assert (
        baseline_result == corrupted_result
        and [row[2] for row in baseline_result] == languages
    )


def test_language_is_undetermined_for_text_without_letters_or_empty_model(spark):
    model = fit_language_model(
        documents(
            spark, ["same", "same", "123", "other"], lang=["y", "x", "digits", None]
        )
    )
    assert model.languages == ["x", "y"]
    docs_df = documents(spark, [None, "", "4 + 4 ²", "same", "中"])
    assert collect_by_doc_id(identify_languages(docs_df, model), "lang_pred") == [
        "und",
        "und",
        "und",
        "x",
        "x",
    ]
    assert set(
        rows(
            identify_languages(docs_df, fit_language_model(docs_df.limit(0))),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
