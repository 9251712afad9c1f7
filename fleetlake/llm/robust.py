"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fixed-size subset of a group's vectors with the smallest covariance
determinant, which makes it robust to outliers. Following Rousseeuw and Van Driessen's FAST-MCD (1999), it is computed
by concentration steps (C-steps): select the vectors closest to the current estimate and refit on them.

Each group is hash-partitioned into blocks that are fitted independently. The best fit initializes C-steps over the
full group. In each step, blocks aggregate moments into narrow distance bins, so no task has to collect a whole group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.skew import salted_left_join
from fleetlake.workspace import materialize

_ESTIMATE_SCHEMA = "group bigint, centre array<double>, whitening array<double>, log_volume double, settled boolean"
_MOST_BROADCAST_GROUPS = 20_000
_RINGS_PER_DOUBLING = 8

# A group has converged once a C-step reduces its log determinant by less than this.
_MIN_IMPROVEMENT = 0.001


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation of a chi-square quantile with `dof` degrees of freedom."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def _chi_square_cdf(value: float, dof: int) -> float:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, math.sqrt(variance)).cdf((value / dof) ** (1 / 3))


class Ellipsoid(NamedTuple):
    """A fitted estimate: the mean, the whitening matrix and the log determinant of the covariance."""

    centre: np.ndarray
    whitening: np.ndarray
    log_volume: float

    @classmethod
    def of_row(cls, row) -> "Ellipsoid":
        centre = np.array(row["centre"])
        return cls(
            centre, np.reshape(row["whitening"], (len(centre), -1)), row["log_volume"]
        )

    def squared_distances(self, vectors: np.ndarray) -> np.ndarray:
        return (((vectors - self.centre) @ self.whitening.T) ** 2).sum(axis=1)

    def as_table(self, group: int, settled: bool) -> pa.Table:
        params = {
            "centre": self.centre,
            "whitening": self.whitening.ravel(),
            "log_volume": self.log_volume,
        }
        return pa.Table.from_pylist([{"group": group, **params, "settled": settled}])


def _moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums as one matrix that is additive over disjoint sets."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return augmented.T @ augmented


@dataclass(frozen=True)
class RobustEstimator:
    """MCD estimator for vectors of length `dimensions`, with support fraction `share`.

    `ridge` is added to every variance to keep the covariance invertible when most vectors have the same value in some
    coordinate. A `prior` contributes `prior_rows` pseudo-observations that are always in the support, so a group's
    estimate moves smoothly from the prior to its own data as the group grows.
    """

    dimensions: int
    share: float = 0.6
    ridge: float = 1.0
    prior: Ellipsoid | None = None
    prior_rows: int = 16
    block_rows: int = 512

    def _consistency(self) -> float:
        """Return the consistency factor: a normal distribution's covariance relative to that of its central `share`."""
        return self.share / _chi_square_cdf(
            chi_square_quantile(self.share, self.dimensions), self.dimensions + 2
        )

    def _prior_moments(self) -> np.ndarray:
        if self.prior is None:
            return np.zeros((self.dimensions + 1,) * 2)
        covariance = np.linalg.inv(self.prior.whitening.T @ self.prior.whitening)
        moments = _moments(self.prior.centre[None])
        moments[1:, 1:] += (
            covariance - self.ridge * np.eye(self.dimensions)
        ) / self._consistency()
        return self.prior_rows * moments

    def shares_kept(self, counts: np.ndarray) -> np.ndarray:
        """Given bin counts ordered by distance, return the fraction of each bin that is in the support."""
        support_size = (
            self.share * counts.sum() - (1 - self.share) * self._prior_moments()[0, 0]
        )
        return np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)

    def ellipsoid(self, support_moments: np.ndarray) -> Ellipsoid:
        """Compute an estimate from the moments of the vectors in the support."""
        moments = support_moments + self._prior_moments()
        centre = moments[0, 1:] / moments[0, 0]
        products = moments[1:, 1:] / moments[0, 0]
        covariance = self._consistency() * (
            products - np.outer(centre, centre)
        ) + self.ridge * np.eye(self.dimensions)
        cholesky_factor = np.linalg.cholesky(covariance)
        return Ellipsoid(
            centre,
            np.linalg.inv(cholesky_factor),
            2 * float(np.log(cholesky_factor.diagonal()).sum()),
        )

    def solve(self, vectors: np.ndarray) -> Ellipsoid:
        """Run C-steps in memory, starting from the median and from the prior if set, and return the best fit."""

        def run_c_step(current: Ellipsoid) -> Ellipsoid:
            nearest = np.argsort(current.squared_distances(vectors), kind="stable")
            return self.ellipsoid(
                _moments(vectors[nearest[self.shares_kept(np.ones(len(vectors))) > 0]])
            )

        def run_to_convergence(current: Ellipsoid) -> Ellipsoid:
            while (updated := run_c_step(current)).log_volume < current.log_volume:
                current = updated
            return current

        starts = [
            Ellipsoid(np.median(vectors, axis=0), np.eye(self.dimensions), 0.0),
            *filter(None, [self.prior]),
        ]
        return min(
            (run_to_convergence(run_c_step(start)) for start in starts),
            key=lambda fit: fit.log_volume,
        )


def _join_on_group(rows: DataFrame, lookup_df: DataFrame, spread_by: str) -> DataFrame:
    """Left-join a materialized lookup with one row per group, broadcasting it if small or else salting skewed keys."""
    if lookup_df.count() <= _MOST_BROADCAST_GROUPS:
        return rows.join(F.broadcast(lookup_df), "group", "left")
    return salted_left_join(rows, lookup_df, "group", spread_by)


def _fit_blocks(rows: DataFrame, estimator: RobustEstimator) -> DataFrame:
    """Hash-partition each group's vectors into blocks of bounded size and fit each block independently."""

    def fit_block(block: pa.Table) -> pa.Table:
        vectors = np.unique(np.stack(block["vector"].to_numpy()), axis=0)
        estimate = estimator.solve(vectors).as_table(
            block["group"][0].as_py(), block["blocks"][0].as_py() == 1
        )
        return estimate.append_column("block", block["block"][:1]).append_column(
            "vectors", [[vectors.tobytes()]]
        )

    block_counts_df = rows.groupBy("group").agg(
        F.ceil(F.count("*") / estimator.block_rows).alias("blocks")
    )
    joined_df = _join_on_group(
        rows, materialize(block_counts_df, "group-sizes"), spread_by="vector"
    )
    blocks_df = joined_df.withColumn(
        "block", F.pmod(F.xxhash64("vector"), F.col("blocks"))
    )
    return blocks_df.groupBy("group", "block").applyInArrow(
        fit_block, f"{_ESTIMATE_SCHEMA}, block bigint, vectors binary"
    )


def _run_concentration_step(
    blocks_df: DataFrame, estimates_df: DataFrame, estimator: RobustEstimator
) -> DataFrame:
    """Run one distributed C-step over all vectors of the groups in `estimates_df`."""
    moment_cols = [f"moment_{i}" for i in range((estimator.dimensions + 1) ** 2)]

    def compute_bin_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.frombuffer(block["vectors"]).reshape(-1, estimator.dimensions)
            distances = Ellipsoid.of_row(block).squared_distances(vectors)
            bins, bin_ids = np.unique(
                np.floor(np.log2(distances + 0.01) * _RINGS_PER_DOUBLING),
                return_inverse=True,
            )
            moments = np.array(
                [_moments(vectors[bin_ids == i]).ravel() for i in range(len(bins))]
            )
            keys = {
                name: pa.repeat(block[name], len(bins))
                for name in ("group", "log_volume")
            }
            yield pa.record_batch(
                {**keys, "ring": bins, **dict(zip(moment_cols, moments.T))}
            )

    def refit_group(bins: pa.Table) -> pa.Table:
        moments = np.column_stack(bins.sort_by("ring").select(moment_cols).columns)
        support_moments = estimator.shares_kept(moments[:, 0]) @ moments
        updated = estimator.ellipsoid(
            support_moments.reshape(estimator.dimensions + 1, -1)
        )
        improvement = bins["log_volume"][0].as_py() - updated.log_volume
        return updated.as_table(
            bins["group"][0].as_py(), settled=improvement < _MIN_IMPROVEMENT
        )

    active_df = _join_on_group(
        blocks_df.select("group", "block", "vectors"), estimates_df, "block"
    ).filter("centre IS NOT NULL")
    schema = ", ".join(
        [
            "group bigint",
            *(f"{name} double" for name in ("log_volume", "ring", *moment_cols)),
        ]
    )
    by_bin = active_df.mapInArrow(compute_bin_moments, schema).groupBy(
        "group", "log_volume", "ring"
    )
    return (
        by_bin.agg(*(F.sum(name).alias(name) for name in moment_cols))
        .groupBy("group")
        .applyInArrow(refit_group, _ESTIMATE_SCHEMA)
    )


def estimate_groups(rows: DataFrame, estimator: RobustEstimator) -> DataFrame:
    """Fit each group's `centre` and `whitening` from materialized, distinct rows of integer `group` and `vector`."""
    blocks_df = materialize(_fit_blocks(rows, estimator), "vector-blocks")
    best_df = blocks_df.groupBy("group").agg(
        F.min(F.struct("log_volume", "centre", "whitening", "settled")).alias("best")
    )
    # The best block's determinant is biased low, so it is not a valid baseline for the first full-group C-step.
    log_volume = F.when(F.col("settled"), F.col("log_volume")).otherwise(math.inf)
    estimates_df = materialize(
        best_df.select("group", "best.*").withColumn("log_volume", log_volume),
        "estimates",
    )
    while not (unconverged_df := estimates_df.filter(~F.col("settled"))).isEmpty():
        updated_df = _run_concentration_step(blocks_df, unconverged_df, estimator)
        estimates_df = materialize(
            estimates_df.filter("settled").unionByName(updated_df), "estimates"
        )
    return estimates_df.drop("settled")


def with_mahalanobis_distance(
    rows: DataFrame, estimates_df: DataFrame, dimensions: int, spread_by: str
) -> DataFrame:
    """Add the Mahalanobis `distance` of each `vector` within its `group`, or null if the group has no estimate."""
    terms = [
        [f"whitening[{i * dimensions + j}] * deviation[{j}]" for j in range(i + 1)]
        for i in range(dimensions)
    ]
    distance = F.sqrt(F.expr(" + ".join(f"pow({' + '.join(row)}, 2)" for row in terms)))
    deviation = F.zip_with("vector", "centre", lambda value, centre: value - centre)
    joined_df = _join_on_group(rows, estimates_df, spread_by).withColumn(
        "deviation", deviation
    )
    return joined_df.select(*rows.columns, distance.alias("distance"))
