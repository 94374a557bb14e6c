"""Tests for near-duplicate vector detection against brute-force pairwise comparison."""

import logging
import math
from collections import Counter

import numpy as np
import pytest

from plaudit.llm import crowds, nn_descent, queries
from plaudit.llm.nn_descent import NNDescentConfig
from tests.llm.brute_force import find_min_reachable_ids

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def make_cluster(
    rng, size: int, noise: float, centre: np.ndarray | None = None
) -> np.ndarray:
    centre = rng.normal(size=32) if centre is None else centre
    return centre / np.linalg.norm(centre) + rng.normal(
        0, noise / math.sqrt(32), (size, 32)
    )


def turned(degrees: float, towards: int = 1) -> np.ndarray:
    """Return the first basis vector rotated by ``degrees`` in the direction of axis ``towards``."""
    return (
        math.cos(math.radians(degrees)) * np.eye(32)[0]
        + math.sin(math.radians(degrees)) * np.eye(32)[towards]
    )


def assert_matches_brute_force(
    result: nn_descent.NearDuplicateResult, vectors: np.ndarray
) -> None:
    groups = sorted(result.groups.collect())
    adjacency = exact_adjacency_matrix(vectors)
    components = find_min_reachable_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    totals = len({row.component_id for row in groups}), sum(
        row.n_links for row in groups
    )
    assert totals == (len(set(components)), adjacency.sum())
    assert [row.n_links for row in groups] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in groups] == components


def test_finds_all_links_for_pairs_saturated_lists_and_dense_clusters(frame):
    rng = np.random.default_rng(1)
    dense_cluster = make_cluster(rng, 300, 0.1)
    pairs = [make_cluster(rng, 2, 0.25) for _ in range(100)]
    adjacent_cluster = make_cluster(
        rng, 100, 0.0, centre=dense_cluster[0] + rng.normal(0, 0.03, 32)
    )
    saturating_cluster = make_cluster(rng, 40, 0.15)
    unrelated = rng.normal(size=(900, 32))
    vectors = rng.permutation(
        np.vstack(
            [dense_cluster, adjacent_cluster, saturating_cluster, *pairs, unrelated]
        )
    )
    result = nn_descent.find_near_duplicates(
        frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    groups = sorted(result.groups.collect())
    adjacency = exact_adjacency_matrix(vectors)
    assert [row.n_links for row in groups] == adjacency.sum(
        axis=1
    ).tolist() and result.recall == 1
    assert [row.component_id for row in groups] == find_min_reachable_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    assert (
        max(Counter(row.node for row in result.links.collect()).values())
        == NNDescentConfig.max_list_size
    )


def test_descent_iterates_until_target_recall_is_reached(frame):
    rng = np.random.default_rng(2)
    vectors = np.vstack([make_cluster(rng, 25, 0.3) for _ in range(24)])
    vectors_df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    adjacency = exact_adjacency_matrix(vectors)
    weak_init = {"n_trees": 1, "leaf_size": 12}
    assert (
        nn_descent.find_near_duplicates(
            vectors_df, NNDescentConfig(**weak_init, max_passes=0)
        ).recall
        < 0.5
    )

    result = nn_descent.find_near_duplicates(vectors_df, NNDescentConfig(**weak_init))
    vec_id_by_node = {row.node: row.vec_id for row in result.groups.collect()}
    links = [
        (vec_id_by_node[row.node], vec_id_by_node[row.other])
        for row in result.links.collect()
    ]
    assert (
        all(adjacency[link] for link in links)
        and 0.98 <= result.recall <= len(links) / adjacency.sum()
    )


def test_link_counts_are_exact_for_dense_components_with_outliers(frame):
    rng = np.random.default_rng(3)
    vectors = np.vstack([make_cluster(rng, 150, 0.23), make_cluster(rng, 70, 0.33)])
    roots = np.repeat([0, 150], [150, 70])
    members_df = frame(
        zip(range(220), roots.tolist(), vectors.tolist()),
        "node long, root long, embedding array<double>",
    )
    counts = dict(
        crowds.count_intra_component_links(members_df, 0.9, block_rows=30)
        .groupBy("node")
        .sum("n")
        .collect()
    )
    assert [counts.get(node, 0) for node in range(220)] == exact_adjacency_matrix(
        vectors
    ).sum(axis=1).tolist()


def test_single_link_merges_two_dense_clusters(frame):
    rng = np.random.default_rng(4)
    clusters = [
        make_cluster(rng, 500, 0.01, centre=turned(degrees)) for degrees in (0, 45, 90)
    ]
    vectors = rng.permutation(np.vstack([*clusters, *map(turned, (10, 35, 55, 80))]))
    assert_matches_brute_force(
        nn_descent.find_near_duplicates(
            frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
        ),
        vectors,
    )


def test_emits_one_link_per_adjacent_pair_of_dense_components(frame):
    rng = np.random.default_rng(5)
    clusters = [
        make_cluster(rng, 20, 0.1, centre=turned(degrees))
        for degrees in (0, 26, 52, 83, 150)
    ]
    zero_centroid_pair = np.array([turned(170), -turned(170)])
    vectors = np.vstack([*clusters, zero_centroid_pair])
    roots = np.arange(102) // 20
    members_df = frame(
        zip(range(102), roots.tolist(), vectors.tolist()),
        "node long, root long, embedding array<double>",
    )
    links = crowds.link_dense_components(members_df, 0.9, block_rows=4).collect()
    adjacency = exact_adjacency_matrix(vectors)
    expected = {
        (roots[a], roots[b]) for a, b in np.argwhere(adjacency) if roots[a] < roots[b]
    }
    assert sorted(
        tuple(sorted(roots[[link.node, link.other]])) for link in links
    ) == sorted(expected)
    assert len(links) == 4 and all(adjacency[link.node, link.other] for link in links)


def test_links_exact_duplicate_groups_that_share_no_leaf(frame):
    rng = np.random.default_rng(6)
    pair = np.array([turned(0), turned(math.degrees(math.acos(0.92)))])
    originals = np.vstack(
        [pair @ np.linalg.qr(rng.normal(size=(32, 32))).Q for _ in range(8)]
    )
    vectors = rng.permutation(
        np.vstack([np.repeat(originals, 150, axis=0), rng.normal(size=(1000, 32))])
    )
    vectors_df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_matches_brute_force(
        nn_descent.find_near_duplicates(
            vectors_df, NNDescentConfig(n_trees=2, leaf_size=80)
        ),
        vectors,
    )


def test_per_pass_recall_counts_all_missing_links_of_dense_component(frame, caplog):
    peripheral = [
        turned(degrees, axis) for degrees in (-23, 23) for axis in range(1, 32)
    ]
    vectors = np.vstack(
        [
            [turned(0)] * 300,
            peripheral,
            np.random.default_rng(7).normal(size=(1500, 32)),
        ]
    )
    vectors_df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    with caplog.at_level(logging.INFO, nn_descent.log.name):
        result = nn_descent.find_near_duplicates(
            vectors_df,
            NNDescentConfig(list_size=2, n_trees=1, leaf_size=80, max_passes=1),
        )
    [logged_recall] = [
        record.args[-1] for record in caplog.records if record.msg.startswith("Pass")
    ]
    assert logged_recall == pytest.approx(result.recall) and result.recall < 1


def test_embedding_groups_handles_edge_case_rows(spark, frame, tmp_path):
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [0.0, 0.0],
                [0.0, 0.0],
                [1.0, None],
                [math.nan],
                [math.inf],
                [math.inf],
            ]
        )
    )
    threshold_rows = [(10, [3.0, 1.0, 0.0]), (11, [3.0, 0.0, 1.0])]
    other_rows = [
        (20, [-1e200]),
        (21, [-1e-200, 0.0]),
        (30, [0.0, 1.0]),
        (30, [0.0, 1.0]),
        (None, [0.0, -1.0]),
    ]
    vectors_df = frame(
        invalid_rows + threshold_rows + other_rows,
        VECTORS_SCHEMA,
        clashing="node other cosine n_links kept",
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert Counter(
        map(tuple, queries.embedding_groups(spark, str(tmp_path)).collect())
    ) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(8), None]]
        + [(10, 1, 10, True), (11, 1, 10, False), (20, 1, 20, True), (21, 1, 20, False)]
        + [(30, 1, 30, True)] * 2
    )


def test_empty_input_returns_no_groups(frame):
    assert (
        nn_descent.find_near_duplicates(frame([], VECTORS_SCHEMA)).groups.count() == 0
    )
