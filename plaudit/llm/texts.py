"""Vectorized word tokenization of Arrow text batches, operating directly on their UTF-8 bytes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 * 1024 * 1024
SPACE = ord(" ")


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([code]) for code in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


# Translation tables that lower-case A-Z and replace word separators with spaces.
WHITE_SPACE_SPLIT_TABLE = _build_translation_table(bytes.isspace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


class TokenizedTexts(NamedTuple):
    """Words indexed consecutively across a batch of texts. Text ``i`` has words ``[firsts[i], firsts[i + 1])``."""

    folded: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def spelled(self) -> pa.Array:
        """Return each word as a byte string."""
        return to_byte_strings(
            self.folded[self.folded != SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def texts_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.firsts, word_idx, side="right") - 1

    def character_spans(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based, end-exclusive character offsets of each word range within its text."""
        continuation_idx = np.flatnonzero((self.folded & 0xC0) == 0x80)
        text_start, start, end = (
            offsets - np.searchsorted(continuation_idx, offsets)
            for offsets in (
                self.text_starts[self.texts_of(first_word)],
                self.starts[first_word],
                self.ends[last_word],
            )
        )
        return start - text_start, end - text_start


def tokenize_texts(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split texts into words using one of the translation tables above. Null texts produce no words."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
    )
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(normalised != SPACE, prepend=False)).reshape(-1, 2).T
    )
    return TokenizedTexts(
        normalised, offsets, starts, ends, np.searchsorted(starts, offsets)
    )


def iter_slices(texts: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of whole rows, each about ``target_size`` bytes (or ids, for encoded texts)."""
    length_func = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_func(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // target_size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    target_size: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``func`` to each slice and concatenate the results. ``func`` must return one value per text."""
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in iter_slices(texts, target_size)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and zero-based position in that group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def to_struct_array(**fields) -> pa.Array:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_text(text_idx: np.ndarray, n_texts: int, items: pa.Array) -> pa.Array:
    """Group items into one list per text. The items must be sorted by text index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(n_texts + 1)).astype(np.int32), items
    )
