import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlake.llm.jobs import read_corpus_table
from fleetlake.llm.resampling import HashedNgrams, resample, compute_importance_weights
from tests.comparing import rows
from tests.llm.corpus import collect_by_doc_id, documents


def create_weights_df(spark, log_weights, **overrides):
    count = len(log_weights)
    defaults = {
        "doc_id": range(count),
        "n_grams": [1] * count,
        "log_weight": log_weights,
    }
    return spark.createDataFrame(pa.table(defaults | overrides))


def test_importance_weight_is_target_to_raw_likelihood_ratio(spark):
    def count_ngrams(*texts):
        return Counter(
            ngram
            for words in map(str.split, texts)
            for ngram in [*words, *zip(words, words[1:])]
        )

    raw = ["a b a", "b b c", "c a", ""]
    target = ["a b a b a", "b b c a"]
    p, q = count_ngrams(*target), count_ngrams(*raw)
    log_ratios = {
        ngram: math.log(p[ngram] / p.total() * q.total() / q[ngram]) for ngram in q
    }
    expected = [sum(map(log_ratios.get, count_ngrams(text).elements())) for text in raw]
    weights_df = compute_importance_weights(
        documents(spark, raw), documents(spark, target), HashedNgrams(smoothing=1e-15)
    )
    assert collect_by_doc_id(weights_df, "log_weight") == pytest.approx(
        expected, abs=1e-4
    )


def test_keeps_exact_top_k_with_ties_and_empty_texts(spark):
    log_weights = [*np.random.default_rng(1).normal(0, 3, 2000), *[50.0] * 999, 99.0]
    weights_df = create_weights_df(
        spark, log_weights, doc_id=[*range(2000), *[7] * 1000], n_grams=[1] * 2999 + [0]
    )
    ranked = sorted(rows(resample(weights_df, 0.25), "rank", "key", "kept", "n_grams"))
    keys = [row[1] for row in ranked[:-1]]
    assert [row[0] for row in ranked] == list(range(1, 3001)) and keys == sorted(
        keys, reverse=True
    )
    assert [row[2] for row in ranked] == [True] * 750 + [False] * 2250 and ranked[-1][
        3
    ] == 0


def test_sampling_is_proportional_to_weight_and_varies_by_seed(spark):
    weights_df = create_weights_df(spark, [0.0, math.log(3)] * 20_000)
    sample_a, sample_b = (
        set(rows(resample(weights_df, 0.03, seed).filter("kept"), "doc_id"))
        for seed in (0, 1)
    )
    assert np.mean([doc_id % 2 for (doc_id,) in sample_a]) == pytest.approx(
        0.75, abs=0.04
    )
    assert len(sample_a & sample_b) < 0.1 * len(sample_a)


def test_weights_rank_high_quality_above_low_quality_on_held_out_documents(
    spark, large_sample_dir
):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample_dir, name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 0
    target_df = docs_df.join(
        labels_df.filter(~is_held_out & (F.col("quality") == 1)), "doc_id", "left_semi"
    )
    weights = rows(
        compute_importance_weights(docs_df, target_df).join(
            labels_df.filter(is_held_out), "doc_id"
        ),
        "quality",
        "log_weight",
    )
    high_quality, low_quality = (
        [weight for quality, weight in weights if quality == label] for label in (1, 0)
    )
    assert np.greater.outer(high_quality, low_quality).mean() >= 0.97
