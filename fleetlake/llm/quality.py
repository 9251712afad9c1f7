"""Document quality filters: two fixed thresholds, followed by outlier detection per language and source."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import robust
from fleetlake.llm.groups import DOC_KEY_COLUMNS, select_doc_keys
from fleetlake.llm.hashing import window_hashes, word_hashes
from fleetlake.llm.texts import (
    all_characters,
    code_points,
    map_texts,
    make_batch_mapper,
)
from fleetlake.workspace import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_upper",
    "n_word_pairs",
)

_OTHER, _SPACE, _SYMBOL, _LETTER, _UPPER = range(5)


def _count_repeated_words(words: np.ndarray) -> int:
    """Count the words covered by a repeated n-gram of length `REPEAT_WINDOW`."""
    ngram_hashes = window_hashes(words, REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _build_text_counter() -> Callable[[str], tuple[int, ...]]:
    """Build a function that computes the `COUNT_COLUMNS` values for a text."""
    chars = all_characters()
    char_classes = np.where(
        np.char.isalpha(chars),
        np.where(np.char.isupper(chars), _UPPER, _LETTER),
        _OTHER,
    )
    char_classes[code_points(" \t\n\v\f\r")], char_classes[code_points(SYMBOLS)] = (
        _SPACE,
        _SYMBOL,
    )

    def compute_counts(text: str) -> tuple[int, ...]:
        words = word_hashes(text)
        class_counts = np.bincount(
            char_classes[code_points(text)], minlength=_UPPER + 1
        ).tolist()
        lines = [line for line in text.encode().split(b"\n") if line.strip()]
        bigrams = np.sort(window_hashes(words, 2))
        return (
            len(words),
            len(text) - class_counts[_SPACE],
            class_counts[_SYMBOL],
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
            class_counts[_LETTER] + class_counts[_UPPER],
            class_counts[_UPPER],
            len(bigrams) - np.count_nonzero(bigrams[1:] == bigrams[:-1]),
        )

    return compute_counts


def _quality_features() -> list[Column]:
    """Return the quality features, each scaled by the minimum standard deviation allowed for any group.

    Proportions use the variance-stabilizing arcsine transform. The minimums prevent a feature that is almost always
    zero, such as duplicate lines, from rejecting a document over a single harmless occurrence.
    """

    def arcsine_ratio(numerator: Column, denominator: Column) -> Column:
        return F.asin(F.sqrt(numerator / F.greatest(denominator, F.lit(1))))

    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_bigrams = F.greatest(F.col("n_words") - 1, F.lit(0))
    return [
        F.log((n_chars + 1) / (n_words + 1)) / 0.08,
        arcsine_ratio(F.col("n_symbols"), n_chars) / 0.04,
        arcsine_ratio(F.col("n_letters"), n_chars) / 0.10,
        arcsine_ratio(F.col("n_upper"), n_chars) / 0.08,
        arcsine_ratio(F.col("n_dup_lines"), n_words) / 0.08,
        arcsine_ratio(F.col("n_repeat_words"), n_words) / 0.25,
        arcsine_ratio(n_bigrams - F.col("n_word_pairs"), n_bigrams) / 0.12,
    ]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: at least `least_words` words, with at most `most_repeat_percent` in repeated n-grams.

    Documents that pass are still rejected if their tail probability is below `outlier_chance` under a normal
    distribution fitted to their `group_by` group. The fit uses the most central fraction `share` of the group.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    group_by: tuple[str, ...] = ("lang", "source")
    outlier_chance: float = 1e-4
    share: float = 0.6


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `COUNT_COLUMNS`, `base_failed`, `kept` and the robust `distance` for each row.

    `base_failed` flags documents that fail the fixed thresholds. Words are split on ASCII whitespace, so null or empty
    text has no words and fails. A null language or source is treated as a regular group key. Each group is fitted on
    the deduplicated feature vectors of all its documents that pass the thresholds; the smaller the group, the more it
    is shrunk towards the corpus-wide fit. `distance` is null if no document in the group passes the thresholds.
    """
    group_key = F.xxhash64(
        F.to_json(F.array(*(F.col(name).cast("string") for name in rules.group_by)))
    )
    counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    keyed_df = select_doc_keys(docs, "text", group_key.alias("group"))
    raw_counts_df = map_texts(
        keyed_df,
        lambda: make_batch_mapper(_build_text_counter()),
        counts_schema,
        [*DOC_KEY_COLUMNS, "group"],
    )
    counts_df = materialize(
        raw_counts_df.withColumn("row", F.monotonically_increasing_id()), "counts"
    )

    features = _quality_features()
    too_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.least_words) | too_repetitive
    features_df = counts_df.withColumns(
        {"base_failed": base_failed, "vector": F.array(*features)}
    )
    valid_df = (
        features_df.filter(~F.col("base_failed")).select("group", "vector").distinct()
    )
    vectors_df = materialize(
        valid_df.withColumn("corpus", F.lit(0).cast("bigint")), "vectors"
    )

    estimator = robust.RobustEstimator(len(features), rules.share)
    corpus_fit = robust.estimate_groups(
        vectors_df.select(F.col("corpus").alias("group"), "vector"), estimator
    ).first()
    prior = robust.Ellipsoid.of_row(corpus_fit) if corpus_fit else None
    estimates_df = robust.estimate_groups(
        vectors_df.drop("corpus"), replace(estimator, prior=prior)
    )

    max_distance = math.sqrt(
        robust.chi_square_quantile(1 - rules.outlier_chance, len(features))
    )
    passes_filters = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    scored_df = robust.with_mahalanobis_distance(
        features_df, estimates_df, len(features), spread_by="row"
    )
    return scored_df.select(
        *DOC_KEY_COLUMNS,
        *COUNT_COLUMNS,
        "base_failed",
        passes_filters.alias("kept"),
        "distance",
    )
