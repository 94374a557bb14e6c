"""Batch tokenization with a word-level cache, so that a worker only tokenizes a word on a cache miss."""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plaudit.llm.texts import to_byte_strings, flatten_bytes

# The cache is scanned once per slice, so larger slices are faster but use more memory.
ENCODING_SLICE_BYTES = 3 * 1024 * 1024
MAX_CACHE_BYTES = 64 * 1024 * 1024
WORDS_PER_CALL = 2000
ID_LIST_TYPE = pa.list_(pa.int32())


class WordCache:
    """Encodes texts from cached per-word token ids, clearing the cache when it exceeds ``MAX_CACHE_BYTES``.

    ``can_split`` receives the previous, current and next bytes, and returns whether the text can be split just before
    the current byte without changing its token ids.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        can_split: Callable[..., np.ndarray],
    ):
        self._encode_words = encode_words
        self._may_cut = can_split
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. A null text gives an empty list."""
        pa.default_memory_pool().release_unused()  # The allocator retains the old buffers after the cache grows.
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = self._may_cut(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_byte_strings(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        decoded = misses.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = (
            decoded[start : start + WORDS_PER_CALL].tolist()
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode_words(batch), ID_LIST_TYPE)
                    for batch in batches
                ),
            ]
        )
        self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], ID_LIST_TYPE
        )


def cached_tokenizer(definition: str) -> WordCache:
    """Build a cached tokenizer from ``tokenizers`` JSON. Caches whole texts unless it is plain byte-level BPE."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark allocates one core per task.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    is_plain = _is_plain_byte_level(json.loads(definition))
    return WordCache(
        encode_words, _byte_level_boundaries if is_plain else lambda *_: False
    )


def _byte_level_boundaries(
    before: np.ndarray, byte: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Mark where the byte-level pre-tokenizer always splits: before a word's leading space or trailing delimiter."""
    # In UTF-8, non-ASCII whitespace starts with byte C2 or E1 to E3.
    word_follows = (
        (after > ord(" ")) & (after < 0xE1) & (after != 0xC2) & (after != ord("<"))
    ) | (after > 0xE3)
    word_precedes = (before >= ord("a")) & (before <= ord("z"))
    is_delimiter = (byte == ord(".")) | (byte == ord(",")) | (byte == ord("\n"))
    return ((byte == ord(" ")) & word_follows) | (is_delimiter & word_precedes)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(map(_is_split_safe, definition.get("added_tokens", [])))
    )


def _is_split_safe(added_token: dict) -> bool:
    """Check that word splitting cannot break up an added token or change what it matches."""
    content = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return (
        content.startswith("<")
        and not set(content) & set(" .,\n")
        and not is_context_sensitive
    )
