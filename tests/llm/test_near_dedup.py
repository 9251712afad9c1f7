import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetlake.llm import near_dedup
from fleetlake.llm.darts import compute_signature, generate_darts
from fleetlake.llm.hashing import mix64
from fleetlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.comparing import rows
from tests.llm.corpus import collect_by_doc_id, documents, prose


def elements(count):
    return mix64(np.arange(count, dtype=np.uint64))


@pytest.mark.parametrize(
    ("size", "heaviest"), [(1, 9), (5, 1000), (400, 3), (30_000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard(size, heaviest):
    rng = np.random.default_rng(size)
    weights_a, weights_b = rng.integers(size == 1, heaviest + 1, (2, size))
    signatures = [
        compute_signature(elements(size)[weights > 0], weights[weights > 0], 4000)
        for weights in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.equal(*signatures).mean() == pytest.approx(similarity, abs=0.03)


def test_signature_contains_min_rank_dart_per_coordinate():
    weights = np.array([1, 2, 3, 4, 70, 0.5])
    darts, ranks = generate_darts(elements(6), weights, most_rank=200)
    assert len(darts) == pytest.approx(200 * weights.sum(), rel=0.03)
    min_rank_darts = {
        dart % 64: dart
        for _, dart in sorted(zip(ranks.tolist(), darts.tolist()), reverse=True)
    }
    assert compute_signature(elements(6), weights, 64).tolist() == [
        min_rank_darts[i] for i in range(64)
    ]


def cluster_by_brute_force(texts, weighted=True):
    multisets = []
    for words in map(str.split, texts):
        shingles = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        log_weights = {
            shingle: len(np.base_repr(count, 4)) for shingle, count in shingles.items()
        }
        multisets.append(Counter(log_weights if weighted else set(shingles)))
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = (multisets[i] & multisets[j]).total()
        if 5 * intersection_size >= 4 * (
            multisets[i].total() + multisets[j].total() - intersection_size
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def near_duplicate_texts():
    """Return shuffled texts covering several near-duplicate patterns.

    Includes many variants of one text on both sides of the similarity threshold, a chain of successive edits,
    pairs that share boilerplate, and exact duplicates.
    """
    rng = random.Random(5)
    chain = [prose("chain", 100)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boilerplate = [f"{prose('footer', 90)} {prose(i // 2, 20)} {i}" for i in range(80)]
    repetitive = ["a b c d e f " * repeats for repeats in (2, 3, 9, 20, 22, 70)]
    texts = (
        [
            apply_random_edits(prose("family"), rng.randint(1, 4), rng)
            for _ in range(120)
        ]
        + chain
        + boilerplate
        + repetitive
    )
    texts += [prose("family")] * 30 + ["one two", "one  two", "two one"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_docs=6),
        SimilarityConfig(weighted=False, block_docs=25),
    ],
)
def test_clusters_match_brute_force_regardless_of_block_size(spark, similarity):
    texts = near_duplicate_texts()
    cluster_ids = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts), similarity), "class_id"
    )
    assert cluster_ids == cluster_by_brute_force(texts, similarity.weighted)


def test_large_near_duplicate_and_templated_groups_need_few_comparisons(
    spark, monkeypatch
):
    original_compare = near_dedup._compare
    row_counts = []

    def compare_spy(members, similarity):
        row_counts.append(members.count())
        return original_compare(members, similarity)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    monkeypatch.setattr(near_dedup, "MOST_BROADCAST_IDS", 0)
    near_duplicates = [f"{prose('original')} {i}" for i in range(1000)]
    templated = [f"{prose('template', 90)} {prose(seed, 14)}" for seed in range(1000)]
    clusters_df = find_near_duplicates(
        documents(spark, near_duplicates + templated), SimilarityConfig(block_docs=20)
    )
    assert collect_by_doc_id(clusters_df, "class_id") == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert row_counts[0] < 4 * 2000 and row_counts[1] < 2 * 2000


def test_shared_filler_does_not_make_distinct_texts_duplicates(spark):
    docs_df = documents(spark, [prose(seed) + " of the" * 5000 for seed in range(2)])
    assert collect_by_doc_id(find_near_duplicates(docs_df), "kept") == [True, True]


def test_clusters_by_text_regardless_of_id_and_keeps_one_row_per_cluster(spark):
    expected = [
        (1, prose("a"), 1, True),
        (5, prose("a") + " ka", 1, False),
        (5, prose("b"), 5, True),
        (5, prose("b"), 5, False),
        (7, prose("b") + " ka", 5, False),
        (None, prose("b") + " lo", 5, False),
        (None, prose("c"), None, True),
        (None, prose("c") + " ka", None, False),
        (None, prose("d"), None, True),
    ]
    docs_df = documents(
        spark, [row[1] for row in expected], doc_id=[row[0] for row in expected]
    )
    actual = rows(find_near_duplicates(docs_df), "doc_id", "class_id", "kept")
    assert Counter(actual) == Counter(
        (doc_id, *result) for doc_id, _, *result in expected
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs_df = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 80),
            make_text("b", 100),
            make_text("b", 79),
        ],
    )
    assert collect_by_doc_id(find_near_duplicates(docs_df), "kept") == [
        True,
        False,
        True,
        True,
    ]
