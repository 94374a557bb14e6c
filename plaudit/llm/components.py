"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The steps never increase the edge count and converge in about log n iterations regardless of graph diameter. Both are
salted to avoid skew on the root of a very large component.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import materialize, with_group_minimum


def label_components(nodes: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Label each row of ``nodes``, unique by ``node``, with its connected component given ``(node, other)`` edges.

    Adds ``root``, the component's minimum node, and ``component_id``, its minimum non-null ``id_column`` value.
    """
    directed_edges = checkpoint(_orient_edges(edges, "node", "other"))
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    nodes_with_root = (
        nodes.join(directed_edges, "node", "left")
        .withColumn("root", coalesce("parent", "node"))
        .drop("parent")
    )
    return with_group_minimum(
        checkpoint(nodes_with_root),
        "component_id",
        id_column,
        key="root",
        spread_by="node",
    )


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each zero-indexed node, given the edges held in memory by one task."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _orient_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Direct each edge from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    directed_edges = edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("parent"),
    )
    return directed_edges.filter("node <> parent").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_minimum(
        _symmetrize_edges(edges), "lowest", "other", key="node", spread_by="other"
    )
    return _orient_edges(
        neighbours.filter("other > node").withColumn("lowest", least("lowest", "node")),
        "other",
        "lowest",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_minimum(
        edges, "lowest", "parent", key="node", spread_by="parent"
    )
    return _orient_edges(
        neighbours.selectExpr("if(parent = lowest, node, parent) AS moved", "lowest"),
        "moved",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has no other neighbours."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return node_stats.filter("degree > 1 AND lowest < node").count() == 0
