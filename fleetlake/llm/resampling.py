"""Select documents similar to a target corpus by importance resampling (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).

The target and raw corpora are each modeled as a distribution over hashed unigrams and bigrams. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.hashing import window_hashes, word_hashes
from fleetlake.llm.texts import map_texts, make_batch_mapper, sum_over_texts
from fleetlake.operators.skew import with_range_buckets
from fleetlake.workspace import materialize


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of length 1 to `longest`, hashed into `slots` buckets.

    Each bucket's ratio is smoothed towards 1 by adding `smoothing` to its observed and expected target counts.
    """

    slots: int = 2**18
    longest: int = 2
    smoothing: float = 20.0

    def of(self, text: str) -> np.ndarray:
        """Return the hash bucket of each n-gram in `text`."""
        words = word_hashes(text)
        ngram_hashes = np.concatenate(
            [window_hashes(words, n) for n in range(1, self.longest + 1)]
        )
        return (ngram_hashes % self.slots).view(np.int64)

    def counts(self, docs: DataFrame) -> np.ndarray:
        """Count the n-grams in each hash bucket across all documents."""

        def count_ngrams(texts: list[str]) -> np.ndarray:
            return np.bincount(
                np.concatenate([*map(self.of, texts)]), minlength=self.slots
            )

        return sum_over_texts(docs, lambda: count_ngrams, F.lit("all")).get(
            "all", np.zeros(self.slots)
        )

    def log_ratios(
        self, target_counts: np.ndarray, raw_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of target probability to raw probability for each hash bucket."""
        raw_probs = raw_counts / max(raw_counts.sum(), 1)
        ratios = (target_counts + self.smoothing) / (
            raw_probs * target_counts.sum() + self.smoothing
        )
        return np.log(ratios / (raw_probs @ ratios or 1))


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, ngrams: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return `doc_id`, `n_grams` and the `log_weight` relative to `target` for each row of `docs`.

    Both models are fitted on their full input. Null or empty text has no n-grams and a `log_weight` of 0. If the
    target is empty, every `log_weight` is 0.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        ngrams.log_ratios(ngrams.counts(target), ngrams.counts(docs))
    )

    def score_text(text: str) -> tuple[int, float]:
        buckets = ngrams.of(text)
        return len(buckets), round(float(log_ratios.value[buckets].sum()), 6)

    return map_texts(
        docs, lambda: make_batch_mapper(score_text), "n_grams bigint, log_weight double"
    )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from only `doc_id` and `seed`, so task retries are deterministic."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def resample(weights_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed `key`, a 1-based `rank` and a `kept` flag to the output of `compute_importance_weights`.

    Keeps exactly `fraction` of the rows, after rounding. Texts without n-grams rank last, ties are broken by ID, and
    duplicate rows get consecutive ranks. Ranks are computed per range bucket, so no single task processes all rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1.")
    sampling_key = (F.col("log_weight") + _gumbel_noise(seed)).alias("key")
    keyed_df = materialize(
        weights_df.select("doc_id", "n_grams", "log_weight", sampling_key), "importance"
    )
    row_count = keyed_df.count()

    sort_keys = [F.col("n_grams") == 0, -F.col("key"), F.col("doc_id")]
    # Materialize so the optimizer does not inline the entire binary search expression into the join key.
    bucketed_df = materialize(
        with_range_buckets(keyed_df, max(row_count, 1), sort_keys, "slice"),
        "importance-slices",
    )
    # There are at most 2^17 buckets, regardless of the row count.
    rank_offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets_df = F.broadcast(
        bucketed_df.groupBy("slice")
        .count()
        .select("slice", rank_offset.alias("earlier"))
    )
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy("slice").orderBy(*sort_keys)
    )
    ranked_df = bucketed_df.join(offsets_df, "slice").select(
        *keyed_df.columns, rank.alias("rank")
    )
    return ranked_df.withColumn("kept", F.col("rank") <= round(fraction * row_count))
