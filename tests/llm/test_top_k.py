"""Tests for pruned top-k search against brute-force pairwise scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from plaudit.llm import queries, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(query_rows, candidates, k: int) -> Counter:
    expected = Counter()
    for query_id, query in query_rows:
        other_rows = [row for row in candidates if row[0] != query_id]
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in other_rows
        ]
        expected.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


@pytest.mark.parametrize("k, block_rows", [(5, 37), (400, 1000)])
def test_search_with_ties_matches_brute_force_across_block_sizes(frame, k, block_rows):
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-1, 2, (300, 7)).astype(float).tolist()
        )
    )
    rows += [rows[3], (400, []), (401, [1.0] * 20)]
    invalid_rows = [
        (500, None),
        (501, [1.0, None]),
        (502, [math.nan]),
        (503, [math.inf]),
        (None, [9.0]),
    ]
    candidates_df = frame(
        rows + invalid_rows, VECTORS_SCHEMA, clashing="cell row_no score rank"
    )
    result_df = top_k.search_top_k(
        frame(rows[-90:] + invalid_rows, VECTORS_SCHEMA), candidates_df, k, block_rows
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[-90:], rows, k
    )


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(2).normal(size=(50, 37))
    statistics = [
        top_k.segment_statistics(vectors, size) for size in top_k.SEGMENT_LENGTHS
    ]
    bounds = [matrix @ matrix.T for matrix in [*statistics, vectors]]
    assert all(
        (coarse >= fine - 1e-12).all() for coarse, fine in zip(bounds, bounds[1:])
    )


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(3)
    vectors = np.floor(
        8
        * (
            rng.normal(size=(40, 64))[rng.integers(40, size=8000)]
            + rng.normal(0, 0.2, (8000, 64))
        )
    )
    query_indices, neighbours, scores, n_scored = top_k.search_block_pair(
        vectors[:30], np.full(30, -1), vectors, np.arange(8000), 10
    )
    dot_products = vectors[:30] @ vectors.T
    assert (
        neighbours.reshape(30, 10) == np.argsort(-dot_products, kind="stable")[:, :10]
    ).all()
    assert (
        scores == dot_products[query_indices, neighbours]
    ).all() and n_scored < 0.1 * dot_products.size


def test_quantised_neighbours_matches_brute_force_for_every_twentieth_id(
    spark, samples
):
    embeddings = queries.read(spark, str(samples / "sf0.001"), "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    result_df = queries.quantised_neighbours(spark, str(samples / "sf0.001"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert Counter(map(tuple, result_df.collect())) == brute_force_top_k(
        [r for r in rows if r[0] % 20 == 0], rows, 20
    )


def test_empty_input_or_only_self_match_returns_no_rows(frame):
    one_row_df = frame([(1, [1.0])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert [
        top_k.search_top_k(*inputs, 3).count()
        for inputs in (
            (one_row_df, empty_df),
            (empty_df, one_row_df),
            (one_row_df, one_row_df),
        )
    ] == [0, 0, 0]
