"""Merge large near-duplicate components and count their links exactly, without materializing every pair.

A component's core is the set of vectors within half the threshold angle of its centre. By the triangle inequality, all
core vectors link to each other, so a dense component of any size costs one pass. Only the remaining (fringe) vectors
are compared with the component, block by block, and each task emits only counts.

The same inequality prunes vectors that are too far from another component's centre to link to any of its members. The
rest are also compared with that component block by block, and each task emits at most one link per component pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    nanvl,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
    zip_with,
)

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import look_up, get_shuffle_partitions, materialize
from plaudit.llm.vectors import (
    pairwise_cosine_similarity,
    replicate_to_block_pairs,
    to_padded_matrix,
)

BLOCK_ROWS = 1024
ROUNDING_MARGIN = 1e-9
# arccos loses half of the significant digits when the cosine is near 1.
ANGLE_MARGIN = 1e-6


def link_dense_components(
    members: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one ``(node, other, cosine)`` link for each pair of linked components.

    ``members`` must be materialized and have the columns ``(node, root, embedding)``.
    """
    deduplicated = checkpoint(
        members.groupBy("root", "embedding").agg(F.min("node").alias("node"))
    )
    centres = checkpoint(_component_centres(deduplicated))
    extent_aggs = F.max(_angle("embedding", "centre")).alias("radius"), ceil(
        count("*") / block_rows
    ).alias("blocks")
    extents = (
        look_up(deduplicated, centres, "root", spread_by="node")
        .groupBy("root")
        .agg(*extent_aggs)
    )
    bounding_balls = materialize(extents.join(centres, "root"))
    candidates = materialize(
        _assign_candidate_components(
            deduplicated, bounding_balls, threshold, block_rows
        )
    )
    if not candidates.count():
        return candidates.selectExpr("node", "node AS other", "double(NULL) AS cosine")

    block_counts = candidates.groupBy("host").agg(
        ceil(count("*") / block_rows).alias("guest_blocks")
    )
    block_counts = checkpoint(
        block_counts.join(bounding_balls.selectExpr("root AS host", "blocks"), "host")
    )
    sides = (candidates, deduplicated.withColumn("host", col("root")))
    sides_with_counts = (
        look_up(side, block_counts, "host", spread_by="node").filter("guest_blocks > 0")
        for side in sides
    )
    block_pairs = replicate_to_block_pairs(
        *sides_with_counts, col("guest_blocks"), col("blocks"), "node"
    )

    def find_best_links(block_pair: pa.Table) -> pa.Table:
        nodes, roots, is_left = (
            block_pair[name].to_numpy() for name in ("node", "root", "is_left")
        )
        vectors = to_padded_matrix(block_pair["embedding"])
        similarities = pairwise_cosine_similarity(vectors[is_left], vectors[~is_left])
        max_similarity = similarities.max(axis=1, initial=-np.inf)
        linked = np.argsort(-max_similarity)[
            : np.count_nonzero(max_similarity >= threshold)
        ]
        left = linked[np.unique(roots[is_left][linked], return_index=True)[1]]
        right = np.array([similarities[row].argmax() for row in left], np.int64)
        left_rows = np.flatnonzero(is_left)[left]
        right_rows = np.flatnonzero(~is_left)[right]
        columns = [
            roots[left_rows],
            roots[right_rows],
            nodes[left_rows],
            nodes[right_rows],
            max_similarity[left],
        ]
        return pa.table(columns, ["root", "host", "node", "other", "cosine"])

    grouped = block_pairs.repartition(
        get_shuffle_partitions(members.sparkSession), "host", "cell"
    ).groupBy("host", "cell")
    block_links = grouped.applyInArrow(
        find_best_links, "root long, host long, node long, other long, cosine double"
    )
    links = block_links.groupBy("root", "host").agg(
        F.max(struct("cosine", "node", "other")).alias("link")
    )
    return links.select("link.node", "link.other", "link.cosine")


def count_intra_component_links(
    members: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return partial counts ``(node, n)`` that sum to each node's number of links within its component.

    ``members`` must be materialized and have the columns ``(node, root, embedding)``.
    """
    centres = _component_centres(members)
    norm_product = sqrt(_dot("embedding", "embedding") * _dot("centre", "centre"))
    centre_similarity = nanvl(
        try_divide(_dot("embedding", "centre"), norm_product), lit(0.0)
    )
    is_core = coalesce(
        centre_similarity >= math.sqrt((1 + threshold) / 2) + ROUNDING_MARGIN,
        lit(False),
    ).alias("is_core")
    flagged = checkpoint(
        look_up(members, centres, "root", spread_by="node").select(
            *members.columns, is_core
        )
    )

    sizes = flagged.groupBy("root").agg(
        count_if("is_core").alias("n_core"),
        ceil(count_if(~col("is_core")) / block_rows).alias("fringe_blocks"),
        ceil(count("*") / block_rows).alias("blocks"),
    )
    with_sizes = checkpoint(look_up(flagged, sizes, "root", spread_by="node"))
    core_counts = with_sizes.filter("is_core").selectExpr("node", "n_core - 1 AS n")
    fringe = with_sizes.filter("NOT is_core")
    candidates = with_sizes.filter("fringe_blocks > 0")
    block_pairs = replicate_to_block_pairs(
        fringe, candidates, col("fringe_blocks"), col("blocks"), "node"
    )

    def count_links(block_pair: pa.Table) -> pa.Table:
        nodes, is_left, in_core = (
            block_pair[name].to_numpy() for name in ("node", "is_left", "is_core")
        )
        vectors = to_padded_matrix(block_pair["embedding"])
        is_link = (
            pairwise_cosine_similarity(vectors[is_left], vectors[~is_left]) >= threshold
        ) & (nodes[is_left, None] != nodes[~is_left])
        counts = np.zeros(len(nodes), np.int64)
        counts[is_left], counts[~is_left] = (
            is_link.sum(axis=1),
            is_link.sum(axis=0) * in_core[~is_left],
        )
        return pa.table({"node": nodes[counts > 0], "n": counts[counts > 0]})

    partitioned = block_pairs.repartition(
        get_shuffle_partitions(members.sparkSession), "root", "cell"
    )
    return core_counts.unionByName(
        partitioned.groupBy("root", "cell").applyInArrow(
            count_links, "node long, n long"
        )
    )


def _component_centres(members: DataFrame) -> DataFrame:
    sums = (
        members.select("root", posexplode("embedding"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
    )
    return sums.groupBy("root").agg(
        sort_array(collect_list(struct("pos", "total"))).total.alias("centre")
    )


def _assign_candidate_components(
    members: DataFrame, bounding_balls: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return one row per member and candidate component, whose root is given as ``host``.

    A candidate has a smaller root than the member and a bounding ball ``(centre, radius)`` close enough for a link.
    """
    max_link_angle = math.acos(max(threshold, -1.0)) + ANGLE_MARGIN

    def find_candidates(block_pair: pa.Table) -> pa.Table:
        roots, radii, is_left = (
            block_pair[name].to_numpy() for name in ("root", "radius", "is_left")
        )
        vectors = to_padded_matrix(block_pair["embedding"])
        is_near = (
            _pairwise_angles(vectors[is_left], vectors[~is_left])
            <= radii[~is_left] + max_link_angle
        )
        member_idx, component_idx = np.nonzero(
            is_near & (roots[is_left, None] > roots[~is_left])
        )
        candidates = block_pair.select(["node", "root", "embedding"]).take(
            np.flatnonzero(is_left)[member_idx]
        )
        return candidates.append_column(
            "host", pa.array(roots[~is_left][component_idx])
        )

    points = members.selectExpr(
        "node", "root", "cast(embedding AS array<double>) AS embedding", "0D AS radius"
    )
    sides = points, bounding_balls.selectExpr(
        "root AS node", "root", "centre AS embedding", "radius"
    )
    n_blocks = (lit(max(1, math.ceil(side.count() / block_rows))) for side in sides)
    partitioned = replicate_to_block_pairs(*sides, *n_blocks, "node").repartition(
        get_shuffle_partitions(members.sparkSession), "cell"
    )
    return partitioned.groupBy("cell").applyInArrow(
        find_candidates, "node long, root long, embedding array<double>, host long"
    )


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise angles. A zero or overflowed centre yields pi, so its bounding ball covers all directions."""
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            np.arccos(np.clip(pairwise_cosine_similarity(left, right), -1, 1)),
            nan=math.pi,
        )


def _angle(left: str, right: str) -> Column:
    @arrow_udf("double")
    def angle(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        left_matrix = to_padded_matrix(
            left_vectors, to_padded_matrix(right_vectors).shape[1]
        )
        return pa.array(
            _pairwise_angles(
                left_matrix[:, None],
                to_padded_matrix(right_vectors, left_matrix.shape[1])[:, None],
            ).ravel()
        )

    return angle(left, right)


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: zeroifnull(x.cast("double") * y))
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
