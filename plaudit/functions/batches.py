"""Executor-side conversions between Arrow batches and NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordBatch(NamedTuple):
    """Words from a batch of texts, dictionary-encoded so that each distinct word is looked up only once."""

    distinct: list[str]
    codes: np.ndarray
    rows: np.ndarray


def tokenize_batch(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII spaces, recording each word's index in ``distinct`` and its source row index."""
    token_lists = pc.split_pattern(texts, " ")
    is_word = pc.not_equal(token_lists.flatten(), "")
    encoded = token_lists.flatten().filter(is_word).dictionary_encode()
    row_indices = token_lists.value_parent_indices().filter(is_word)
    return WordBatch(
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        row_indices.to_numpy(),
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_lists(values: np.ndarray, offsets: pa.Array) -> pa.Array:
    """Pack each numeric list into one binary value, which Spark copies in bulk rather than element by element."""
    byte_offsets = pa.py_buffer(offsets.to_numpy().astype(np.int64) * values.itemsize)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return packed.cast(pa.binary())


def unpack_lists(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the packed lists and the length of each list."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize
