"""Vector column utilities: validation, block-pair replication, NumPy conversion and cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def replicate_to_block_pairs(
    left: DataFrame, right: DataFrame, n_left: Column, n_right: Column, row_key: str
) -> DataFrame:
    """Hash the sides into ``n_left`` and ``n_right`` blocks, replicating each block once per block of the other side.

    Adds ``is_left`` and ``cell``, the id of the block pair.
    """

    def replicate(df: DataFrame, is_left: bool) -> DataFrame:
        n_blocks, n_other_blocks = (n_left, n_right) if is_left else (n_right, n_left)
        block = pmod(xxhash64(row_key), n_blocks)
        other_block = col("cell")
        replicated = df.withColumn(
            "cell", explode(sequence(lit(0), n_other_blocks - 1))
        )
        pair_id = (
            block * n_right + other_block if is_left else other_block * n_right + block
        )
        return replicated.withColumn("cell", pair_id).withColumn(
            "is_left", lit(is_left)
        )

    return replicate(left, True).unionByName(replicate(right, False))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert non-null vectors to rows of a float64 matrix, zero-padding shorter vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosine similarity for all left/right row pairs. Rows must be non-zero. Supports batched matrices."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    sq_norm_products = (
        np.square(left).sum(-1)[..., :, None] * np.square(right).sum(-1)[..., None, :]
    )
    return (left @ right.swapaxes(-1, -2)) / np.sqrt(
        sq_norm_products, out=sq_norm_products
    )


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which avoids overflow when squaring without losing precision."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(-1, keepdims=True))[1])
