"""Exact top-k search with pruning based on multi-resolution segment statistics.

If two vectors are split into segments of m components, their squared distance is at least m times the sum of squared
differences of the segment means and standard deviations (Hwang et al., 2012). These statistics preserve each vector's
norm, so the lower bound on distance gives an upper bound on the inner product. This bound is compared with the query's
current k-th best score at increasingly fine resolutions, and only candidates that pass every level are scored exactly.

Queries and candidates are processed in block pairs, so neither side has to fit in a single task.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import get_shuffle_partitions
from plaudit.llm.vectors import replicate_to_block_pairs, is_finite, to_padded_matrix

BLOCK_ROWS = 20_000
SEGMENT_LENGTHS = (16, 4, 2)
QUERY_BATCH_SIZE = 256
FIRST_TILE_ROWS = 128
MAX_TILE_ROWS = 4096
# Relax bounds by this fraction of the product of the vector norms, so rounding errors cannot prune a true result.
ROUNDING_MARGIN = 1e-9


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, or all of them if there are fewer.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. The output has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score`` (a double, so exact for integers below 2**53). Ties go to the smaller id, and
    candidates with the query's own id are excluded. Rows with a null id, or a null or non-finite vector or component,
    are dropped. Shorter vectors are zero-padded. Rows are not deduplicated. If either input is empty, so is the output.
    """
    spark = queries.sparkSession
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_left = max(1, math.ceil(queries.count() / block_rows))
    n_right = max(
        math.ceil(spark.sparkContext.defaultParallelism / n_left),
        math.ceil(candidates.count() / block_rows),
    )
    replicated_df = replicate_to_block_pairs(
        queries, candidates, lit(n_left), lit(n_right).cast("long"), "row_no"
    )

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_left", "descending"), ("vec_id", "ascending")])
        split = pc.sum(cell["is_left"]).as_py()
        vectors = to_padded_matrix(cell["embedding"])
        ids = cell["vec_id"].to_numpy()
        query_idx, hit_idx, scores, _ = search_block_pair(
            vectors[:split], ids[:split], vectors[split:], ids[split:], k
        )
        columns = [
            cell["row_no"].take(query_idx),
            ids[query_idx],
            ids[split + hit_idx],
            scores,
        ]
        return pa.table(columns, ["row_no", "query_id", "vec_id", "score"])

    n_tasks = min(n_left * n_right, get_shuffle_partitions(spark))
    partitioned_df = replicated_df.withColumn(
        "task", (col("cell") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    hits = partitioned_df.groupBy("task", "cell").applyInArrow(
        search, "row_no long, query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def search_block_pair(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Find the top ``k`` candidates per query within one block pair, breaking ties by the lower candidate index.

    Returns the query indices, candidate indices and scores of the results, and the number of pairs scored exactly.
    """
    levels = [
        (segment_statistics(queries, size), segment_statistics(candidates, size))
        for size in SEGMENT_LENGTHS
    ]
    top_scores = np.full((len(queries), k), -np.inf)
    top_idx = np.zeros((len(queries), k), np.int64)
    n_scored = 0
    for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + QUERY_BATCH_SIZE)
        start = 0
        while start < len(candidates):
            # Start with small tiles, since nothing can be pruned until the first scores are known.
            tile = np.arange(
                start,
                min(
                    len(candidates),
                    start + min(max(start, FIRST_TILE_ROWS), MAX_TILE_ROWS),
                ),
            )
            start += len(tile)
            pair_mask = query_ids[batch, None] != candidate_ids[tile]
            for query_stats, candidate_stats in levels:
                pair_mask &= (
                    query_stats[batch] @ candidate_stats[tile].T
                    > top_scores[batch, -1:]
                )
                candidate_mask = pair_mask.any(axis=0)
                tile = tile[candidate_mask]
                pair_mask = pair_mask.compress(candidate_mask, axis=1)
            n_scored += int(pair_mask.sum())
            for query_idx in np.flatnonzero(pair_mask.any(axis=1)):
                candidate_idx = tile[pair_mask[query_idx]]
                row = batch_start + query_idx
                scores = candidates.take(candidate_idx, axis=0) @ queries[row]
                is_better = scores > top_scores[row, -1]
                merged = np.append(top_scores[row], scores[is_better])
                order = np.argsort(-merged, kind="stable")[:k]
                top_scores[row], top_idx[row] = (
                    merged[order],
                    np.append(top_idx[row], candidate_idx[is_better])[order],
                )
    has_result = top_scores > -np.inf
    return (
        np.nonzero(has_result)[0],
        top_idx[has_result],
        top_scores[has_result],
        n_scored,
    )


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Compute scaled segment means and standard deviations, whose inner products upper-bound those of the vectors."""
    n_segments = math.ceil(vectors.shape[1] / size)
    segments = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % size)]).reshape(
        len(vectors), n_segments, size
    )
    margin = math.sqrt(ROUNDING_MARGIN) * np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack(
        [
            math.sqrt(size) * segments.mean(axis=2),
            math.sqrt(size) * segments.std(axis=2),
            margin,
        ]
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite(col("embedding")))
    typed_df = valid_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return checkpoint(typed_df.withColumn("row_no", monotonically_increasing_id()))
