"""DartMinHash signatures of weighted sets, after Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

Each element has a weight-rank plane of points ("darts") drawn from a unit-rate Poisson process. Darts are derived from
hashes, so they are consistent across sets. A dart hits a set if it lies below the set's weight for that element. Each
dart maps to one bucket of the signature, which keeps the minimum-rank hit. The probability that two sets match in a
bucket equals their weighted Jaccard similarity.

Only low-rank darts are generated, so a signature of length k costs about k ln k darts plus one cell per
element, whereas classic MinHash costs k hashes per element.
"""

import math

import numpy as np

from fleetlake.llm.hashing import GOLDEN_GAMMA, mix64

# The Poisson(1) CDF scaled to uint64. A cell's dart count is the index of the first threshold at or above its hash.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)
_REGION_BITS = 6


def enumerate_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index `i` `counts[i]` times. Return the indices and each repeat's zero-based offset in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def generate_darts(
    elements: np.ndarray, weights: np.ndarray, most_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and rank of every dart that hits the set with a rank below `most_rank`.

    Region v of an element spans the weights from 2^v - 1 to 2^(v+1) - 1. It is split along the rank axis into unit-area
    cells, so an element's overhead is only logarithmic in its weight.
    """
    elem_idx, region = enumerate_repeats(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    width = np.ldexp(1.0, region)
    region_idx, rank_idx = enumerate_repeats(
        np.ceil(most_rank * width).astype(np.int64)
    )
    cells = mix64(
        elements[elem_idx[region_idx]]
        + ((rank_idx << _REGION_BITS) + region[region_idx]).view(np.uint64)
        * GOLDEN_GAMMA
    )

    cell_idx, dart_idx = enumerate_repeats(
        np.searchsorted(_POISSON_CDF_THRESHOLDS, cells)
    )
    darts = mix64(cells[cell_idx] + dart_idx.view(np.uint64) * GOLDEN_GAMMA)
    region_idx = region_idx[cell_idx]
    width = width[region_idx]
    ranks = (rank_idx[cell_idx] + (darts >> 32) / 2.0**32) / width
    dart_weights = width * (1 + (darts & 0xFFFFFFFF) / 2.0**32) - 1
    is_hit = (ranks < most_rank) & (dart_weights < weights[elem_idx[region_idx]])
    return mix64(darts[is_hit]), ranks[is_hit]


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the minimum-rank dart in each bucket, for a non-empty set of hashes with positive `weights`."""
    most_rank = num_buckets * (math.log(num_buckets) + 2) / weights.sum()
    while True:
        darts, ranks = generate_darts(elements, weights, most_rank)
        buckets = (darts % num_buckets).view(np.int64)
        min_ranks = np.full(num_buckets, np.inf)
        np.minimum.at(min_ranks, buckets, ranks)
        if np.isfinite(min_ranks).all():
            is_min_rank = ranks == min_ranks[buckets]
            signature = np.empty(num_buckets, np.uint64)
            signature[buckets[is_min_rank]] = darts[is_min_rank]
            return signature
        most_rank *= 2
