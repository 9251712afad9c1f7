from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlake.llm import robust
from fleetlake.llm.jobs import quality_verdicts, read_corpus_table
from fleetlake.llm.quality import evaluate_quality
from tests.comparing import rows
from tests.llm.corpus import collect_by_doc_id, documents, prose


def test_concentration_steps_find_minimum_covariance_determinant_subset():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(0, 1, (10, 2)), rng.normal(9, 3, (5, 2))])
    estimator = robust.RobustEstimator(2, share=0.6, ridge=1e-9)
    best_subset = min(
        combinations(vectors, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimator.solve(vectors).centre == pytest.approx(
        np.mean(best_subset, axis=0)
    )


@pytest.mark.parametrize("most_broadcast", [10, 0])
def test_multi_block_estimate_matches_local_estimate(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(robust, "_MOST_BROADCAST_GROUPS", most_broadcast)
    rng = np.random.default_rng(2)
    covariance = np.array([[4.0, 3.6], [3.6, 4.0]])
    # The outliers are in range on each coordinate and are detectable only because they violate the correlation.
    vectors = np.concatenate(
        [
            rng.multivariate_normal([0, 0], covariance, 4500),
            rng.normal([3, -3], 0.4, (500, 2)),
        ]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"doc_id": range(5000), "group": [0] * 5000, "vector": list(vectors)})
    )
    estimator = robust.RobustEstimator(2, ridge=1e-6, block_rows=250)

    estimates_df = robust.estimate_groups(vectors_df.drop("doc_id"), estimator)
    actual = robust.Ellipsoid.of_row(estimates_df.first())
    expected = estimator.solve(vectors)
    assert actual.log_volume == pytest.approx(expected.log_volume, abs=0.02)
    assert actual.centre == pytest.approx([0, 0], abs=0.3)
    distances = np.array(
        collect_by_doc_id(
            robust.with_mahalanobis_distance(vectors_df, estimates_df, 2, "doc_id"),
            "distance",
        )
    )
    assert distances == pytest.approx(np.sqrt(actual.squared_distances(vectors)))
    assert distances[4500:].min() > distances[:4500].max()
    assert np.median(distances[:4500]) == pytest.approx(
        robust.chi_square_quantile(0.5, 2) ** 0.5, rel=0.12
    )


def test_quality_is_evaluated_per_source_with_corpus_fallback_for_small_groups(spark):
    def make_tabular_text(seed):
        return prose(seed).replace(" ", " | ")

    texts = [
        *map(prose, range(300)),
        *map(make_tabular_text, range(100)),
        make_tabular_text("stray"),
        make_tabular_text("alone"),
        prose("alone"),
    ]
    sources = ["web"] * 300 + ["tables"] * 100 + ["web", "tiny", None]
    assert collect_by_doc_id(
        evaluate_quality(documents(spark, texts, source=sources)), "kept"
    ) == [True] * 400 + [False, False, True]


def test_heavy_duplication_does_not_skew_quality_baseline(spark):
    texts = [*map(prose, range(60)), *[prose("spam").upper()] * 500]
    assert (
        collect_by_doc_id(evaluate_quality(documents(spark, texts)), "kept")
        == [True] * 60 + [False] * 500
    )


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    results = rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    assert np.mean([kept for quality, kept in results if quality]) >= 0.99
    assert np.mean([kept for quality, kept in results if not quality]) <= 0.05
