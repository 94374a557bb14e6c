"""Find near-duplicate vectors with NN-descent (Dong et al., 2011).

Each vector keeps a short list of its nearest neighbours so far. Random projection trees initialize the lists, and each
pass then compares a vector's neighbours with each other (a local join). A list containing only links, pairs that meet
the similarity threshold, is saturated and doubles in size. Passes continue until few new links are found and a
brute-force audit shows sufficient recall.

List size is capped so that a large duplicate cluster is never expanded into all its pairs. A node is dense if it
saturates a maximum-size list or lists a link to a node that does. All links among dense nodes, listed or not, merge
components and are counted exactly in :mod:`plaudit.llm.crowds`.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exists,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from plaudit.cluster import checkpoint
from plaudit.functions.batches import from_matrix
from plaudit.llm.components import label_components
from plaudit.llm.crowds import count_intra_component_links, link_dense_components
from plaudit.llm.scaling import sample_by_hash, get_shuffle_partitions, materialize
from plaudit.llm.vectors import pairwise_cosine_similarity, is_finite, to_padded_matrix

log = logging.getLogger(__name__)

EDGE_SCHEMA = "node long, other long, cosine double"
TREE_DEPTH = 62
AUDIT_TILE_ROWS = 1024


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. The recall audit compares a hash-based sample of ``audit_size`` vectors with all others."""

    threshold: float = 0.9
    list_size: int = 8
    max_list_size: int = 64
    n_trees: int = 8
    leaf_size: int = 512
    audit_size: int = 2000
    min_recall: float = 0.98
    max_gain: float = 0.01
    max_passes: int = 20


class NearDuplicateResult(NamedTuple):
    """Duplicate groups, their ``(node, other, cosine)`` links, and the audited recall (1 if the audit found no links)."""

    groups: DataFrame
    links: DataFrame
    recall: float


def find_near_duplicates(
    vectors: DataFrame, settings: NNDescentConfig = NNDescentConfig()
) -> NearDuplicateResult:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity meets the threshold.

    ``groups`` has one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id) and
    ``node``, the row's id in ``links``. Vectors that are null, empty or zero, or contain a null or non-finite element,
    are never linked. Shorter vectors are zero-padded. The threshold is inclusive, and duplicate rows link like any
    other identical vectors. A group with only null ids has a null ``component_id``. Other columns are ignored, and
    empty input returns no rows. A warning is logged if recall stays below ``min_recall``.
    """
    embedding = col("embedding")
    is_valid = is_finite(embedding) & exists(embedding, lambda x: x != 0)
    cleaned = vectors.select("vec_id", when(is_valid, embedding).alias("embedding"))
    rows = checkpoint(cleaned.withColumn("node", monotonically_increasing_id()))
    nodes = rows.filter(embedding.isNotNull()).select("node", "embedding")
    audit_sample = nodes.sparkSession.sparkContext.broadcast(
        sample_by_hash(nodes, "node", settings.audit_size).toArrow()
    )
    ground_truth = checkpoint(
        _count_audited_links(nodes, audit_sample, settings).selectExpr(
            "node", "n AS n_true"
        )
    )
    links = _run_nn_descent(nodes, audit_sample, ground_truth, settings).filter(
        col("cosine") >= settings.threshold
    )

    components = checkpoint(
        label_components(rows.select("node", "vec_id"), links, "vec_id")
    )
    edges = links.select("node", "other", "cosine")
    counts = links.filter("rank = 1").select("node", "n_links")
    dense_nodes = _find_dense_nodes(nodes, links, settings)
    if dense_nodes.count():
        component_links = checkpoint(
            link_dense_components(
                _with_roots(dense_nodes, components), settings.threshold
            )
        )
        edges = edges.unionByName(component_links)
        components = _merge_components(components, component_links)
        dense_counts = count_intra_component_links(
            _with_roots(dense_nodes, components), settings.threshold
        )
        counts = _link_counts(links, dense_nodes, dense_counts)
    with_counts = components.join(counts, "node", "left")
    groups = checkpoint(
        with_counts.select(
            "vec_id", zeroifnull("n_links").alias("n_links"), "component_id", "node"
        )
    )
    recall = _recall(ground_truth, groups)
    level = logging.INFO if recall >= settings.min_recall else logging.WARNING
    log.log(level, "Audited recall of near-duplicate vectors: %.4f", recall)
    return NearDuplicateResult(groups, edges, recall)


def _run_nn_descent(
    nodes: DataFrame,
    audit_sample: Broadcast,
    ground_truth: DataFrame,
    settings: NNDescentConfig,
) -> DataFrame:
    """Return the final neighbour lists, one row per entry. Each pass also builds new trees while recall is too low."""
    n_leaves = math.ceil(nodes.count() * settings.n_trees / settings.leaf_size)
    n_partitions = max(1, min(n_leaves, get_shuffle_partitions(nodes.sparkSession)))
    graph = _select_top_neighbours(
        _compare_within_leaves(nodes, n_partitions, 0, settings), settings
    )
    n_links, recall = _measure_progress(
        nodes, graph, audit_sample, ground_truth, settings
    )
    for iteration in range(1, settings.max_passes + 1):
        candidates = graph.select("node", "other", "cosine").unionByName(
            _local_join_neighbours(nodes, graph, iteration, settings)
        )
        if recall < settings.min_recall:
            candidates = candidates.unionByName(
                _compare_within_leaves(nodes, n_partitions, iteration, settings)
            )
        graph = _select_top_neighbours(candidates, settings)
        prev_n_links = n_links
        n_links, recall = _measure_progress(
            nodes, graph, audit_sample, ground_truth, settings
        )
        log.info("Pass %d: %d listed links, recall %.4f", iteration, n_links, recall)
        if (
            recall >= settings.min_recall
            and n_links - prev_n_links <= settings.max_gain * n_links
        ):
            break
    return graph


def _select_top_neighbours(
    candidates: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Keep each node's top candidates, doubling its list size until it exceeds ``n_links`` or reaches the cap.

    Links are ordered by hash rather than similarity, so links within a dense cluster do not evict those to a nearby one.
    """
    node_window = Window.partitionBy("node")
    tiebreaker = xxhash64(col("node").bitwiseXOR(col("other")))
    rank = row_number().over(
        node_window.orderBy(least("cosine", lit(settings.threshold)).desc(), tiebreaker)
    )
    n_links = count_if(col("cosine") >= settings.threshold).over(node_window)
    doublings = greatest(ceil(log2((col("n_links") + 1) / settings.list_size)), lit(0))
    capacity = least(
        settings.list_size * F.pow(2, doublings), lit(settings.max_list_size)
    )
    deduplicated = (
        candidates.repartition("node")
        .groupBy("node", "other")
        .agg(F.max("cosine").alias("cosine"))
    )
    ranked = deduplicated.withColumns({"rank": rank, "n_links": n_links})
    return materialize(
        ranked.filter(col("rank") <= capacity).withColumn(
            "is_last", col("rank") == capacity
        )
    )


def _compare_within_leaves(
    nodes: DataFrame, n_partitions: int, seed: int, settings: NNDescentConfig
) -> DataFrame:
    """Sort vectors by their path in each tree and compare them within contiguous chunks, which bounds the leaf size."""

    @arrow_udf("array<long>")
    def compute_tree_paths(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], settings.n_trees, TREE_DEPTH)
        )
        sign_bits = (
            matrix @ hyperplanes[:, tree] > 0 for tree in range(settings.n_trees)
        )
        return from_matrix(
            np.column_stack([bits @ (1 << np.arange(TREE_DEPTH)) for bits in sign_bits])
        )

    def generate_leaf_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node_ids = batch["node"].to_numpy()
            vectors = to_padded_matrix(batch["embedding"])
            for leaf in np.array_split(
                np.arange(len(batch)), math.ceil(len(batch) / settings.leaf_size)
            ):
                yield _generate_candidates(
                    node_ids[None, leaf],
                    vectors[None, leaf],
                    np.full((1, len(leaf)), -np.inf),
                    settings,
                )

    with_paths = nodes.select(
        "*", posexplode(compute_tree_paths("embedding")).alias("tree", "path")
    )
    sort_keys = ["tree", "path", xxhash64("node", "tree", lit(seed))]
    return (
        with_paths.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(generate_leaf_candidates, EDGE_SCHEMA)
    )


def _local_join_neighbours(
    nodes: DataFrame, graph: DataFrame, seed: int, settings: NNDescentConfig
) -> DataFrame:
    """Compare each node's forward and reverse neighbours pairwise, resampling up to ``list_size`` of each per pass."""
    sampled_edges = graph.select("node", "other")
    for endpoint in ("node", "other"):
        sample_rank = row_number().over(
            Window.partitionBy(endpoint).orderBy(xxhash64("node", "other", lit(seed)))
        )
        sampled_edges = sampled_edges.withColumn("turn", sample_rank).filter(
            col("turn") <= settings.list_size
        )
    neighbourhoods = sampled_edges.selectExpr(
        "stack(2, node, other, other, node) AS (pivot, node)"
    )
    # A candidate must beat the last entry of a full list, and a saturated node needs no more candidates.
    min_similarity = (
        when(col("cosine") < settings.threshold, col("cosine"))
        .otherwise(math.inf)
        .alias("floor")
    )
    members = nodes.join(
        graph.filter("is_last").select("node", min_similarity), "node", "left"
    ).fillna({"floor": -math.inf})
    partitioned = neighbourhoods.join(members, "node").repartition(
        get_shuffle_partitions(nodes.sparkSession), "pivot"
    )
    return partitioned.sortWithinPartitions("pivot").mapInArrow(
        partial(_compare_neighbourhoods, settings), EDGE_SCHEMA
    )


def _compare_neighbourhoods(
    settings: NNDescentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate candidates within each neighbourhood, processing neighbourhoods of equal size together.

    In the rare case that a neighbourhood spans two batches, each part is processed separately.
    """
    for batch in batches:
        node_ids = batch["node"].to_numpy()
        min_similarities = batch["floor"].to_numpy()
        vectors = to_padded_matrix(batch["embedding"])
        _, starts, sizes = np.unique(
            batch["pivot"].to_numpy(), return_index=True, return_counts=True
        )
        for size in np.unique(sizes):
            row_idx = starts[sizes == size, None] + np.arange(size)
            yield _generate_candidates(
                node_ids[row_idx], vectors[row_idx], min_similarities[row_idx], settings
            )


def _generate_candidates(
    node_ids: np.ndarray,
    vectors: np.ndarray,
    min_similarities: np.ndarray,
    settings: NNDescentConfig,
) -> pa.RecordBatch:
    """Return each node's links and top few other candidates within equal-sized groups, with links in both directions."""
    similarities = pairwise_cosine_similarity(vectors, vectors)
    is_link = similarities >= settings.threshold
    is_eligible = (similarities > min_similarities[:, :, None]) & (
        node_ids[:, :, None] != node_ids[:, None, :]
    )
    tiebreakers = np.random.default_rng(node_ids[0, 0]).random(similarities.shape[1:])
    scores = np.where(
        is_eligible, np.where(is_link, 2.0, similarities) + 1e-9 * tiebreakers, -np.inf
    )
    group_size = node_ids.shape[1]
    n_candidates = np.clip(
        (is_link & is_eligible).sum(-1, keepdims=True),
        settings.list_size // 2,
        settings.max_list_size,
    )
    is_selected = is_eligible & (
        scores
        >= np.take_along_axis(
            np.sort(scores), group_size - np.clip(n_candidates, 1, group_size), -1
        )
    )
    group, src, dst = np.nonzero(is_selected | (is_selected & is_link).swapaxes(1, 2))
    columns = [
        node_ids[group, src],
        node_ids[group, dst],
        similarities[group, src, dst],
    ]
    return pa.record_batch(columns, ["node", "other", "cosine"])


def _count_audited_links(
    nodes: DataFrame, audit_sample: Broadcast, settings: NNDescentConfig
) -> DataFrame:
    """Return ``(node, n)``, the exact number of links among ``nodes`` for each audited node in it, in a single pass."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = audit_sample.value
        counts = np.zeros(len(audit_sample.value), np.int64)
        for batch in batches:
            vectors = to_padded_matrix(
                batch["embedding"], to_padded_matrix(queries["embedding"]).shape[1]
            )
            query_vectors = to_padded_matrix(queries["embedding"], vectors.shape[1])
            for start in range(0, len(vectors), AUDIT_TILE_ROWS):
                counts += (
                    pairwise_cosine_similarity(
                        query_vectors, vectors[start : start + AUDIT_TILE_ROWS]
                    )
                    >= settings.threshold
                ).sum(axis=1)
        yield pa.record_batch(
            {"node": queries["node"].to_numpy()[counts > 0], "n": counts[counts > 0]}
        )

    link_counts = (
        nodes.mapInArrow(count_links, "node long, n long")
        .groupBy("node")
        .agg((F.sum("n") - 1).alias("n"))
    )
    return link_counts.filter("n > 0")


def _recall(ground_truth: DataFrame, link_counts: DataFrame) -> float:
    """Return the lower of the micro-averaged (per link) and macro-averaged (per vector) recall on the audit sample."""
    n_audited, n_true = ground_truth.agg(count("*"), F.sum("n_true")).first()
    if not n_audited:
        return 1.0
    sums = (
        link_counts.join(broadcast(ground_truth), "node")
        .selectExpr("sum(n_links / n_true)", "sum(n_links)")
        .first()
    )
    return min((sums[0] or 0) / n_audited, (sums[1] or 0) / n_true)


def _measure_progress(
    nodes: DataFrame,
    graph: DataFrame,
    audit_sample: Broadcast,
    ground_truth: DataFrame,
    settings: NNDescentConfig,
) -> tuple[int, float]:
    """Return the number of links in the neighbour lists and the recall if the search stopped now."""
    links = graph.filter(col("cosine") >= settings.threshold)
    counts = links.filter("rank = 1")
    dense_nodes = _find_dense_nodes(nodes, links, settings)
    if dense_nodes.count():
        counts = _link_counts(
            links,
            dense_nodes,
            _count_audited_links(dense_nodes, audit_sample, settings),
        )
    return links.count(), _recall(ground_truth, counts)


def _find_dense_nodes(
    nodes: DataFrame, links: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Return the nodes whose links fill a maximum-size neighbour list, plus those that list a link to one of them."""
    saturated = (
        links.filter("rank = 1")
        .filter(col("n_links") >= settings.max_list_size)
        .select("node")
    )
    unsaturated = links.filter(col("n_links") < settings.max_list_size)
    adjacent = unsaturated.join(
        saturated.selectExpr("node AS other"), "other", "left_semi"
    ).select("node")
    return checkpoint(nodes.join(saturated.unionByName(adjacent), "node", "left_semi"))


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return checkpoint(
        nodes.join(components, "node").select("node", "root", "embedding")
    )


def _merge_components(components: DataFrame, component_links: DataFrame) -> DataFrame:
    """Merge the components connected by ``component_links``."""
    if not component_links.count():
        return components
    edges = components.selectExpr("node", "root AS other").unionByName(
        component_links.select("node", "other")
    )
    return checkpoint(
        label_components(components.select("node", "vec_id"), edges, "vec_id")
    )


def _link_counts(
    links: DataFrame, dense_nodes: DataFrame, dense_counts: DataFrame
) -> DataFrame:
    """Return the total link count for each node.

    A sparse node's neighbour list holds all its links. A dense node's total is its incoming links from sparse nodes
    plus its ``n`` in ``dense_counts``.
    """
    sparse_links = links.join(dense_nodes, "node", "left_anti")
    incoming_counts = sparse_links.groupBy(col("other").alias("node")).agg(
        count("*").alias("n")
    )
    partial_counts = incoming_counts.unionByName(dense_counts).join(
        dense_nodes, "node", "left_semi"
    )
    sparse_counts = sparse_links.filter("rank = 1").select("node", "n_links")
    return sparse_counts.unionByName(
        partial_counts.groupBy("node").agg(F.sum("n").alias("n_links"))
    )
