"""Near-duplicate detection using DartMinHash signatures, LSH banding, exact comparison and connected components.

Candidate pairs are never materialized, and bucket sizes are not capped:

1. Documents with identical shingles are linked up front, and only one representative is processed further.
2. Buckets with the same minimum document id (the pivot) are merged into a *cell*. Documents that share a bucket
   therefore share a cell, and each text is shuffled once per cell instead of once per band or per pair.
3. Each cell is hash-partitioned into bounded blocks that all include the pivot. A task compares a block exactly and
   emits at most one edge per document. This resolves all single-block cells and all large cells of true duplicates.
4. The remaining cells are large and span several clusters, typically because their documents share boilerplate.
   These are regrouped by their rarest shingles, which loses no similar pair (prefix filtering; Xiao et al., 2008).
   The blocks of each new cell are compared pairwise, skipping pairs that cannot produce a new edge.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.darts import enumerate_repeats, compute_signature
from fleetlake.llm.groups import (
    DOC_KEY_COLUMNS,
    MOST_BROADCAST_IDS,
    join_by_id,
    dedup_sort_key,
    select_doc_keys,
    with_group_aggregates,
)
from fleetlake.llm.hashing import GOLDEN_GAMMA, window_hashes, word_hashes
from fleetlake.llm.texts import (
    map_texts,
    make_batch_mapper,
    sum_over_texts,
    sanitize_text,
)
from fleetlake.operators.graphs import connected_components, find_component_roots
from fleetlake.operators.skew import broadcast_if_small, salted_left_join
from fleetlake.workspace import materialize

_FREQUENCY_BUCKETS = 2**20
_MATRIX_COLUMNS = 4096
_EPSILON = 1e-9

# Bit flags for cell members. Two members that share a flag need not be compared within that cell.
_IN_PIVOTS_CLASS, _NOT_EARLY = 1, 2
_KINDS = range((_IN_PIVOTS_CLASS | _NOT_EARLY) + 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are compared by the weighted Jaccard similarity of their `shingle_words`-word shingles. A shorter text is a
    single shingle. Each shingle has weight 1, plus floor(log4(count)) if `weighted`. With raw counts, any two texts
    that repeat the same filler often enough would match.

    A pair with similarity s shares no bucket with probability (1 - s^band_rows)^bands: by default 3e-6 at 0.8 and
    4e-13 at 0.9. Blocks are limited to roughly `block_docs` documents or `block_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = True
    bands: int = 32
    band_rows: int = 5
    block_docs: int = 512
    block_shingles: int = 2**19

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the text's distinct shingles and their weights."""
        words = word_hashes(text)
        if len(words) < self.shingle_words:
            words = np.pad(words, (0, self.shingle_words - len(words)))
        hashes, counts = np.unique(
            window_hashes(words, self.shingle_words), return_counts=True
        )
        return hashes, 1 + self.weighted * (np.log2(counts).astype(np.int64) // 2)

    def occurrences(self, text: str) -> np.ndarray:
        """Return one hash per unit of shingle weight, reducing weighted Jaccard similarity to plain set Jaccard."""
        hashes, weights = self.shingles(text)
        shingle_idx, repeat_idx = enumerate_repeats(weights)
        return hashes[shingle_idx] + repeat_idx.view(np.uint64) * GOLDEN_GAMMA

    def sketch(self, text: str) -> tuple[bytes, int, np.ndarray]:
        """Return a 128-bit hash of the text's shingles, its load for block sizing, and its LSH bucket in each band."""
        hashes, weights = self.shingles(text)
        signature = compute_signature(
            hashes, weights, self.bands * self.band_rows
        ).reshape(self.bands, -1)
        load = min(
            max(weights.sum(), self.block_shingles // self.block_docs),
            self.block_shingles // 2,
        )
        return (
            xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes()),
            load,
            signature.sum(axis=1).view(np.int64),
        )


def _pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes from the incidence matrix of shared elements. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    adjacent_equal = np.diff(elements[order]) == 0
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_prev | equals_next
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    for first_column in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _compare(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges connecting the similar texts in each (`cell`, `tile`) group, at most one per text and tile."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = [
            similarity.occurrences(text) for text in tile["text"].to_pylist()
        ]
        sizes = np.array([len(s) for s in shingle_sets])
        overlaps = _pairwise_intersection_sizes(shingle_sets)
        is_similar = (
            overlaps
            >= similarity.threshold * (sizes[:, None] + sizes - overlaps) - _EPSILON
        )
        roots = find_component_roots(
            *np.nonzero(np.triu(is_similar, 1)), len(shingle_sets)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(shingle_sets)))
        doc_ids = tile["doc_id"].to_numpy()
        return pa.table({"node": doc_ids[non_roots], "root": doc_ids[roots[non_roots]]})

    tiles = members.select("cell", "tile", "doc_id", "text")
    return tiles.groupBy("cell", "tile").applyInArrow(
        find_spanning_edges, "node bigint, root bigint"
    )


def _block_count(load_col: str, similarity: SimilarityConfig) -> Column:
    return F.ceil(F.col(load_col) / similarity.block_shingles)


def _block_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id"), count)


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Link each document to the minimum `doc_id` with identical shingles, excluding self-loops."""
    grouped = with_group_aggregates(
        sketches.select("doc_id", "content"),
        "content",
        spread_by="doc_id",
        having=F.col("root") != F.col("last"),
        root=(F.min, "doc_id"),
        last=(F.max, "doc_id"),
    )
    return materialize(
        grouped.filter(F.col("doc_id") != F.col("root")).select("doc_id", "root"),
        "twins",
    )


def _build_band_cells(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build cells from LSH buckets: one row per `cell`, member and block (`tile`), with the block count in `blocks`."""
    doc_buckets = sketches.select(
        "doc_id", "load", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("count")
    )
    shared_buckets = materialize(
        bucket_sizes.filter(F.col("count") > 1), "shared-buckets"
    )
    if shared_buckets.count() <= MOST_BROADCAST_IDS:
        candidates = doc_buckets.join(F.broadcast(shared_buckets), "bucket")
    else:
        candidates = salted_left_join(
            doc_buckets,
            shared_buckets,
            "bucket",
            spread_by="doc_id",
            sizes=shared_buckets,
        ).filter(F.isnotnull("cell"))
    members = with_group_aggregates(
        candidates.select("cell", "doc_id", "load").distinct(),
        "cell",
        "doc_id",
        total=(F.sum, "load"),
    )
    num_blocks = _block_count("total", similarity)
    is_pivot = F.col("doc_id") == F.col("cell")
    tiles = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_block_id(num_blocks))
    )
    assignments = members.select(
        "doc_id",
        "cell",
        "load",
        num_blocks.alias("blocks"),
        F.explode(tiles).alias("tile"),
    )
    return materialize(assignments, "cells")


def _find_unresolved_docs(
    multi_block_cells: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return documents in cells that still span multiple clusters, each with its cluster's `root` and `class_size`."""
    labeled = multi_block_cells.join(
        clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    unresolved_cells = with_group_aggregates(
        labeled.select(
            "cell", "doc_id", "load", F.coalesce("root", "doc_id").alias("root")
        ),
        "cell",
        spread_by="doc_id",
        having=F.col("lowest") != F.col("highest"),
        lowest=(F.min, "root"),
        highest=(F.max, "root"),
    )
    unresolved_docs = unresolved_cells.select("doc_id", "load", "root").distinct()
    return materialize(
        with_group_aggregates(
            unresolved_docs, "root", "doc_id", class_size=(F.sum, F.lit(1))
        ),
        "unsettled",
    )


def _rarest_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's prefix of rarest shingles, one per row, sized so that similar texts always share one.

    For the shorter text of a pair, a shared shingle falls within the `early` part, about half of the prefix. This
    holds for any global shingle ordering, so approximate frequencies from a fixed number of hash buckets suffice.
    """

    def to_frequency_buckets(shingles: np.ndarray) -> np.ndarray:
        return (shingles % _FREQUENCY_BUCKETS).view(np.int64)

    def count_shingles(texts: list[str]) -> np.ndarray:
        return np.bincount(
            to_frequency_buckets(np.concatenate([*map(similarity.occurrences, texts)])),
            minlength=_FREQUENCY_BUCKETS,
        )

    frequencies = docs.sparkSession.sparkContext.broadcast(
        sum_over_texts(docs, lambda: count_shingles, F.lit("all"))["all"]
    )

    def compute_prefix(text: str) -> tuple[np.ndarray, int]:
        shingles = similarity.occurrences(text)
        threshold = similarity.threshold
        min_overlaps = (
            len(shingles) * fraction
            for fraction in (threshold, 2 * threshold / (1 + threshold))
        )
        prefix_length, early_length = (
            len(shingles) - math.ceil(overlap - _EPSILON) + 1
            for overlap in min_overlaps
        )
        order = np.lexsort(
            (shingles, frequencies.value[to_frequency_buckets(shingles)])
        )
        return shingles[order[:prefix_length]].view(np.int64), early_length

    passthrough_cols = ["doc_id", "load", "root", "class_size"]
    prefixes = materialize(
        map_texts(
            docs,
            lambda: make_batch_mapper(compute_prefix),
            "rarest array<bigint>, early int",
            passthrough_cols,
        ),
        "rarest",
    )
    exploded = prefixes.select(
        *passthrough_cols, "early", F.posexplode("rarest").alias("place", "shingle")
    )
    return exploded.select(
        *passthrough_cols, "shingle", (F.col("place") < F.col("early")).alias("early")
    )


def _build_rare_shingle_cells(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells from rare shingles: one row per `cell`, member and block pair (`tile`) it is compared in.

    Members of a block have the same flags. The pivot comes from the largest cluster, so in a cell of true duplicates,
    or of pages that share little beyond a template, each block is only compared once with the few remaining members.
    """
    candidates = with_group_aggregates(
        _rarest_shingles(docs, similarity),
        "shingle",
        spread_by="doc_id",
        having=F.col("ever_early") & (F.col("lowest") != F.col("highest")),
        pivot=(F.max, F.struct("class_size", "root", "doc_id")),
        ever_early=(F.max, "early"),
        lowest=(F.min, "root"),
        highest=(F.max, "root"),
    )
    flags = _IN_PIVOTS_CLASS * (F.col("root") == F.col("pivot.root")).cast("int")
    flags += _NOT_EARLY * (~F.col("early")).cast("int")
    flagged = candidates.groupBy(
        F.col("pivot.doc_id").alias("cell"), "doc_id", "load"
    ).agg(F.bit_and(flags).alias("kind"))
    load_aggs = {
        f"load_{kind}": (F.sum, F.col("load") * (F.col("kind") == kind).cast("int"))
        for kind in _KINDS
    }
    members = with_group_aggregates(flagged, "cell", "doc_id", **load_aggs)

    # Block ids are consecutive within a cell, ordered by kind.
    block_counts = [_block_count(load_col, similarity) for load_col in load_aggs]
    block_offsets = list(accumulate(block_counts, initial=F.lit(0)))
    block_id = F.get(F.array(*block_offsets), "kind") + _block_id(
        F.get(F.array(*block_counts), "kind")
    )

    def get_candidate_blocks(kind: int) -> Column:
        should_compare = (F.col("kind").bitwiseAND(kind) == 0) & (
            block_counts[kind] > 0
        )
        return F.when(
            should_compare, F.sequence(block_offsets[kind], block_offsets[kind + 1] - 1)
        ).otherwise(F.array())

    block_pairs = members.withColumn("own", block_id).withColumn(
        "other", F.explode(F.concat(*map(get_candidate_blocks, _KINDS)))
    )
    tile = F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")
    return materialize(
        block_pairs.select("doc_id", "cell", tile.alias("tile")), "cells"
    )


def _cluster_documents(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster documents with unique ids, mapping each non-root `node` to its `root`, the cluster's minimum id."""
    exact_matches = _link_identical_shingle_sets(sketches)
    representatives = sketches.join(
        broadcast_if_small(exact_matches.select("doc_id"), MOST_BROADCAST_IDS),
        "doc_id",
        "left_anti",
    )
    cells = _build_band_cells(representatives, similarity)
    edges = _compare(join_by_id(texts, cells, "inner"), similarity)
    clusters = connected_components(edges.union(exact_matches))

    multi_block_cells = cells.filter(F.col("blocks") > 1)
    if (
        multi_block_cells.isEmpty()
        or (
            unresolved_docs := _find_unresolved_docs(multi_block_cells, clusters)
        ).isEmpty()
    ):
        return clusters
    unresolved_texts = materialize(
        join_by_id(texts, unresolved_docs, "inner"), "unsettled-texts"
    )
    cells = _build_rare_shingle_cells(unresolved_texts, similarity)
    return connected_components(
        clusters.union(_compare(unresolved_texts.join(cells, "doc_id"), similarity))
    )


def _cluster_with_surrogate_ids(
    texts: DataFrame,
    sketches: DataFrame,
    ambiguous_ids: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute each row's `class_id` and `kept`, using a hash of id and text as a surrogate key for `ambiguous_ids`."""
    surrogate_id = F.xxhash64(*DOC_KEY_COLUMNS)

    def with_surrogate_ids(df: DataFrame) -> DataFrame:
        rekeyed = join_by_id(df, ambiguous_ids, "left_semi").withColumn(
            "doc_id", surrogate_id
        )
        return join_by_id(df, ambiguous_ids, "left_anti").union(rekeyed.distinct())

    clusters = _cluster_documents(
        with_surrogate_ids(texts), with_surrogate_ids(sketches), similarity
    )
    node = (
        F.when(F.isnull("count"), F.col("doc_id")).otherwise(surrogate_id).alias("node")
    )
    nodes = join_by_id(sketches, ambiguous_ids, "left").select(*DOC_KEY_COLUMNS, node)
    indexed_nodes = materialize(
        nodes.withColumn("row", F.monotonically_increasing_id()), "nodes"
    )
    labeled = salted_left_join(
        indexed_nodes, clusters, "node", spread_by="row"
    ).withColumn("root", F.coalesce("root", "node"))
    clustered = with_group_aggregates(
        labeled, "root", spread_by="row", first=(F.min, dedup_sort_key())
    )
    return clustered.withColumns(
        {"class_id": F.col("first.doc_id"), "kept": F.col("first.row") == F.col("row")}
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer `doc_id`, cluster id (`class_id`), `kept` and `text_key`.

    A cluster is a connected component of the similarity graph. Exactly one row per cluster is kept and supplies the
    `class_id`: the one with the smallest id, nulls last. Texts without words, including nulls, form one cluster.
    Matching uses only the text, so rows with duplicate or null ids are compared like any others.
    """
    texts = select_doc_keys(docs, sanitize_text().alias("text")).withColumn(
        "doc_id", F.col("doc_id").cast("bigint")
    )
    sketch_schema = "content binary, load int, buckets array<bigint>"
    sketches = materialize(
        map_texts(
            texts,
            lambda: make_batch_mapper(similarity.sketch),
            sketch_schema,
            DOC_KEY_COLUMNS,
        ),
        "sketches",
    )

    ambiguous_ids = (
        sketches.groupBy("doc_id")
        .count()
        .filter((F.col("count") > 1) | F.isnull("doc_id"))
    )
    if ambiguous_ids.isEmpty():
        clusters = _cluster_documents(texts, sketches, similarity).withColumnRenamed(
            "node", "doc_id"
        )
        result_cols = {
            "class_id": F.coalesce("root", "doc_id"),
            "kept": F.isnull("root"),
        }
        clustered = sketches.join(clusters, "doc_id", "left").withColumns(result_cols)
    else:
        clustered = _cluster_with_surrogate_ids(
            texts, sketches, materialize(ambiguous_ids, "unclear-ids"), similarity
        )
    return clustered.select("doc_id", "class_id", "kept", "text_key")
