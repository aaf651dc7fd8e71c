"""Connected components of an edge list, computed with Spark joins and aggregations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelmill.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (smallest reachable node) for each node with an edge.

    ``edges`` has two integer columns. Duplicates are allowed; self-loops and edges with a null
    endpoint are ignored. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every node points to a single root. Even a long chain converges in a logarithmic number of
    steps in practice, and no step collects an adjacency list: minima are pre-aggregated, and the
    joins can split skewed keys.
    """
    directed_edges = materialize(_orient_edges(edges), "links")
    while True:
        root_self_loops = directed_edges.select(F.col("root").alias("node"), "root")
        edges_by_node = directed_edges.unionByName(root_self_loops).groupBy("node")
        nodes = materialize(
            edges_by_node.agg(F.min("root").alias("low"), F.max("root").alias("high")),
            "nodes",
        )
        if nodes.filter(F.col("low") != F.col("high")).isEmpty():
            return nodes.select("node", F.col("low").alias("component_id"))
        directed_edges = materialize(
            _small_star(_large_star(directed_edges, nodes)), "links"
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node of an in-memory graph.

    A task emits these instead of its edges, which reduces a clique to one output row per node.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller endpoint (``root``)."""
    valid_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its root points to."""
    min_roots = nodes.select(F.col("node").alias("root"), "low")
    return edges.join(min_roots, "root").select("node", F.col("low").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("low"))
    src = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root"))
    return _orient_edges(edges.join(min_roots, "node").select(src, "low")).distinct()
