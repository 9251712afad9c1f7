"""Iterative graph computations: connected components and PageRank."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.skew import salted_left_join
from fleetlake.workspace import materialize

_EDGES_PER_TASK = 250_000
_BATCHES_PER_COMBINE = 32
_ITERATIONS_PER_PASS = 4


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, using in-memory union-find on the `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _combine_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine edges map-side, reducing each chunk of batches to one edge from each non-root node to its local root."""
    while chunk := list(islice(batches, _BATCHES_PER_COMBINE)):
        endpoints = [
            column.combine_chunks() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
        roots = find_component_roots(
            *(pc.index_in(node_ids, nodes).to_numpy() for node_ids in endpoints),
            len(nodes),
        )
        non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {
                "node": nodes.take(non_root_indices),
                "root": nodes.take(roots[non_root_indices]),
            }
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_left_join(edges, min_neighbours, "root", spread_by="node")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(src.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter(F.col("has_root") & (F.col("links") > 1)).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the minimum node in its connected component.

    Roots themselves are omitted. Alternating the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), converges in a few passes even on long paths. Adjacency lists are
    never collected into a single row.
    """
    edges = materialize(
        edge_list.toDF("node", "root").filter(F.col("node") != F.col("root")), "links"
    )
    # Large partitions let the map-side combine resolve most edges, which saves entire passes.
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    while True:
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(
                _combine_edge_batches, edges.schema
            ),
            "components",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _propagate_weights(
    weights: DataFrame, edges: DataFrame, damping: float, teleport_mass: float
) -> DataFrame:
    """Run one PageRank iteration: propagate each node's `weight` along its edges and add `teleport_mass`."""
    new_weight = teleport_mass + damping * F.sum(F.col("weight") * F.col("share"))
    return (
        edges.join(weights, "node")
        .groupBy(F.col("target").alias("node"))
        .agg(new_weight.alias("weight"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-8
) -> DataFrame:
    """Return `nodes` with the PageRank of each `node` as `rank`, to within a relative `tolerance`.

    With probability `damping`, the random walk follows an edge from its `node` to a `target`, weighted by `share`.
    Otherwise, and always from a dangling node, it teleports to a random node.

    The weights stay distributed. Each pass runs several iterations in one plan and materializes the result to truncate
    the lineage. Only a few aggregates are collected to the driver, to set the teleport mass and check convergence.
    """
    is_self_loop = F.col("node") == F.col("target")
    probabilities = edges.groupBy("node").agg(
        (damping * F.sum("share")).alias("follows"),
        (damping * F.sum(F.when(is_self_loop, F.col("share")))).alias("stays"),
    )
    nodes_with_probs = nodes.join(probabilities, "node", "left").fillna(
        0.0, ["follows", "stays"]
    )
    ranks = materialize(nodes_with_probs.withColumn("weight", F.lit(1.0)), "ranks")

    # Weights exclude inflow from self-loops, which are solved in closed form. That saves most iterations.
    # Zero-share self-loops are added only so that nodes without incoming edges are not dropped.
    out_edges = (
        edges.filter(~is_self_loop)
        .join(ranks, "node")
        .select("node", "target", F.col("share") / (1 - F.col("stays")))
    )
    self_loops = ranks.select("node", "node", F.lit(0.0))
    transitions = materialize(
        out_edges.union(self_loops).toDF("node", "target", "share"), "moves"
    )
    raw_rank = F.col("weight") / (1 - F.col("stays"))
    teleport_expr = F.avg(raw_rank * (1 - F.col("follows")))

    # A pass scales the error by about this contraction factor or less, so its delta bounds the remaining error.
    contraction = damping**_ITERATIONS_PER_PASS
    delta = F.lit(1.0)
    while True:
        total, teleport_mass, max_delta = ranks.agg(
            F.sum(raw_rank), teleport_expr, F.max(delta)
        ).first()
        if not total or max_delta * contraction / (1 - contraction) <= tolerance:
            return ranks.select(*nodes.columns, (raw_rank / (total or 1)).alias("rank"))
        weights = ranks.select("node", "weight")
        for _ in range(_ITERATIONS_PER_PASS):
            weights = _propagate_weights(weights, transitions, damping, teleport_mass)
        previous_ranks = ranks.select(
            *nodes_with_probs.columns, F.col("weight").alias("earlier")
        )
        ranks = materialize(previous_ranks.join(weights, "node"), "ranks")
        delta = F.abs(1 - F.col("earlier") / F.col("weight"))
