"""SentencePiece encoding as the shortest path through weighted transducers, and decoding as their inverse.

The model is compiled into a deterministic normaliser and a cyclic piece trie with a byte-fallback arc. Composing them
with a text yields a lattice, which is searched on the fly in the tropical semiring: weights are summed along each
path, and the minimum-weight path is selected.

The weight of a unigram piece is its negative log-probability. BPE scores are merge ranks, so summing them would not
reproduce BPE merging. However, a sequence is a valid BPE tokenization if and only if every adjacent pair is (Berglund
and van der Merwe, 2023). A BPE state therefore tracks the previous piece, and an arc has weight zero if its piece can
follow that one and infinite weight otherwise. The only finite-weight path yields the same ids as the original model.

User-defined pieces, such as chat markers, bypass normalisation. In a unigram model their arcs have the lowest weights.
In a BPE model they are never merged, so they are matched first and only the text between them is searched.
"""

import math
import re
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from plaudit.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from plaudit.llm.scaling import WorkerSingleton
from plaudit.llm.texts import (
    sizes_to_offsets,
    to_byte_strings,
    flatten_bytes,
    map_slices,
    to_struct_array,
)
from plaudit.llm.word_cache import ENCODING_SLICE_BYTES, WordCache

MAX_CACHED_PAIRS = 200_000
# Score added to a user-defined unigram piece for each byte after the first.
USER_BYTE_SCORE = 0.1


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece token ids of the full ``text``.

    Null and empty texts produce an empty list. Ties between paths are broken in favour of the longer final piece.
    Rows are encoded independently, so duplicate rows get identical ids. An existing ``ids`` column is overwritten and
    all other columns are preserved. Empty input produces empty output.
    """
    encoder = _compile_per_worker(docs, Encoder, model_file)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return map_slices(encoder.get().encode, texts, ENCODING_SLICE_BYTES)

    return docs.withColumn("ids", encode(make_valid_utf8("text")))


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``: the normalised original, with literal space marks as spaces.

    Null and empty lists decode to an empty string. Control pieces are dropped, null or out-of-range ids map to the
    unknown piece, and each invalid UTF-8 byte becomes U+FFFD. An existing ``decoded`` column is overwritten and all
    other columns are preserved.
    """
    decoder = _compile_per_worker(encoded_df, Decoder, model_file)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return map_slices(decoder.get().decode, ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one pass; chaining them encodes each text twice."""
    encoder, decoder = (
        _compile_per_worker(docs, codec_cls, model_file)
        for codec_cls in (Encoder, Decoder)
    )

    @arrow_udf("ids array<int>, text string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = map_slices(encoder.get().encode, texts, ENCODING_SLICE_BYTES)
        return to_struct_array(ids=ids, text=map_slices(decoder.get().decode, ids))

    round_trip_df = docs.withColumn("decoded", round_trip(make_valid_utf8("text")))
    return round_trip_df.withColumn("ids", col("decoded.ids")).withColumn(
        "decoded", col("decoded.text")
    )


class Encoder:
    """Compiled encoder. Splits texts at boundaries no piece can span and searches each distinct segment once."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._scores = {
            piece: score
            for piece, score, piece_type in model.pieces
            if piece_type == NORMAL
        }
        self._byte_ids = {
            int(piece[3:5], 16): piece_id
            for piece, piece_id in model.ids_of(BYTE).items()
        }
        [self._unknown_id] = model.ids_of(UNKNOWN).values()
        self._fallback_weight = 0.0 if model.is_bpe else 10 - min(self._scores.values())
        self._may_follow = (
            lru_cache(MAX_CACHED_PAIRS)(self._survives_merging)
            if model.is_bpe
            else lambda *_: True
        )
        self._user_ids = model.ids_of(USER_DEFINED)
        self._user_piece = re.compile(_longest_match_pattern(self._user_ids))
        self._protected = re.compile(
            _longest_match_pattern(
                piece.replace(" ", SPACE_MARK) for piece in self._user_ids
            ).encode()
        )
        scores = self._scores | {
            piece: USER_BYTE_SCORE * (len(piece.encode()) - 1)
            for piece in self._user_ids
        }
        # Each trie state maps characters to child states, and None to its (piece, output, weight) arc back to the root.
        self._start: dict = {}
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece, piece_id in (model.ids_of(NORMAL) | self._user_ids).items():
            state = self._start
            for character in piece:
                state = state.setdefault(character, {})
            state[None] = (piece, (piece_id,), 0.0 if model.is_bpe else -scores[piece])
            for byte_pair in zip(piece.encode(), piece.encode()[1:]):
                can_split[byte_pair] = False
        search = (
            self._path_through_user_pieces
            if model.is_bpe and self._user_ids
            else self.shortest_path
        )
        self._cache = WordCache(
            lambda segments: list(map(search, segments)),
            lambda prev_byte, byte, _: can_split.ravel()[
                (prev_byte.astype(np.uint16) << 8) | byte
            ],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Without byte fallback, consecutive unknown characters collapse to one id."""
        encoded = self._cache.encode(
            pa.array(
                (self.normalise(text or "") for text in texts.to_pylist()), pa.string()
            )
        )
        if self._byte_ids:
            return encoded
        is_unknown = encoded.values.to_numpy() == self._unknown_id
        offsets = encoded.offsets.to_numpy()
        keep_mask = ~(np.append(is_unknown, False) & np.append(False, is_unknown))
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets], encoded.values.filter(keep_mask[:-1])
        )

    def normalise(self, text: str) -> str:
        """Apply the model's character map and whitespace rules to the text."""
        character_map = self._model.character_map
        mapped = (
            _map_characters(character_map, self._protected, text)
            if character_map
            else text
        )
        if self._model.squeezes_spaces:
            mapped = re.sub(" +", " ", mapped).lstrip(" ")
        normalised = (" " if text and self._model.adds_prefix else "") + mapped.replace(
            SPACE_MARK, " "
        )
        return normalised.rstrip(" ") if self._model.squeezes_spaces else normalised

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids along the minimum-weight path for a normalised text."""
        distances = [0.0] + [math.inf] * len(text)
        best_arcs = [("", (), 0.0)] * (len(text) + 1)
        for start, character in enumerate(text):
            distance = distances[start]
            prev_piece = best_arcs[start][0]
            state = self._start.get(character, {})
            arc = state.get(None) or self._fallback_arc(character)
            end = start + 1
            while True:
                if (
                    arc
                    and distance + arc[2] < distances[end]
                    and self._may_follow(prev_piece, arc[0])
                ):
                    distances[end], best_arcs[end] = distance + arc[2], arc
                if not (state := state.get(text[end : end + 1])):
                    break
                arc, end = state.get(None), end + 1
        reversed_ids, end = [], len(text)
        while end:
            piece, output_ids, _ = best_arcs[end]
            reversed_ids += output_ids[::-1]
            end -= len(piece)
        return reversed_ids[::-1]

    def _path_through_user_pieces(self, text: str) -> list[int]:
        first, *rest = self._user_piece.split(text)
        ids = self.shortest_path(first)
        for piece, next_segment in zip(rest[::2], rest[1::2]):
            ids += [self._user_ids[piece], *self.shortest_path(next_segment)]
        return ids

    def _fallback_arc(self, character: str) -> tuple:
        output_ids = (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )
        return character, output_ids, self._fallback_weight

    def _survives_merging(self, left: str, right: str) -> bool:
        """Check whether BPE merging (highest score first, then leftmost) of ``left + right`` yields these pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx] += symbols.pop(best_idx + 1)
        return symbols == ([left, right] if left else [right])


class Decoder:
    """Inverse transducer. It has two states because the prefix space is stripped only from a text's first piece.

    For models that collapse whitespace, it stays in the initial state until it emits non-empty output.
    """

    def __init__(self, model: PieceModel):
        def to_surface_form(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return model.unknown_surface if piece_type == UNKNOWN else piece.encode()

        prefix = " " if model.adds_prefix or model.squeezes_spaces else ""
        regular_forms = [
            to_surface_form(piece, piece_type) for piece, _, piece_type in model.pieces
        ]
        first_forms = [
            to_surface_form(piece.removeprefix(prefix), piece_type)
            for piece, _, piece_type in model.pieces
        ]
        self._surfaces = pa.array(regular_forms + first_forms, pa.large_binary())
        self._stays_first = np.array(
            [model.squeezes_spaces and not form for form in first_forms]
        )
        self._is_control = np.array(
            [piece_type == CONTROL for _, _, piece_type in model.pieces]
        )
        [self._unknown_id] = model.ids_of(UNKNOWN).values()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        n_pieces = len(self._is_control)
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._unknown_id)
        control_idx = np.flatnonzero(self._is_control[ids])
        offsets = sizes_to_offsets(encoded.value_lengths().fill_null(0))
        ids = np.delete(ids, control_idx)
        offsets = offsets - np.searchsorted(control_idx, offsets)
        starts, ends = offsets[:-1], offsets[1:]
        while (has_tokens := starts < ends).any():
            starts = starts[has_tokens]
            ends = ends[has_tokens]
            in_initial_state = self._stays_first[ids[starts]]
            ids[starts] += n_pieces
            starts = starts[in_initial_state] + 1
            ends = ends[in_initial_state]
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        return pa.array(
            map(
                _decode_utf8, to_byte_strings(data, piece_offsets[offsets]).to_pylist()
            ),
            pa.string(),
        )


def _compile_per_worker(
    df: DataFrame, codec_cls: type, model_file: str
) -> WorkerSingleton:
    model_bytes = Path(model_file).read_bytes()
    PieceModel.parse(
        model_bytes
    )  # Fail fast on an unsupported model, before any task starts.
    return WorkerSingleton(
        df.sparkSession,
        lambda payload: codec_cls(PieceModel.parse(payload)),
        model_bytes,
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _longest_match_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that captures the longest matching piece, or never matches if ``pieces`` is empty."""
    alternatives = "|".join(map(re.escape, sorted(pieces, key=len, reverse=True)))
    return f"({alternatives})" if alternatives else "(?!)"


def _map_characters(
    character_map: bytes, protected_pattern: re.Pattern[bytes], text: str
) -> str:
    """Apply longest-match replacements to the text, leaving matches of ``protected_pattern`` unchanged.

    ``character_map`` holds a byte-level double-array trie followed by the replacement strings.
    """
    trie_end = 4 + int.from_bytes(character_map[:4], "little")
    units = memoryview(character_map)[4:trie_end].cast("I")
    data = text.encode()
    output = bytearray()
    start = 0

    def get_child_base(state: int) -> int:
        return state ^ (units[state] >> 10 << (8 if units[state] & 0x200 else 0))

    while start < len(data):
        if protected_match := protected_pattern.match(data, start):
            output += protected_match[0]
            start = protected_match.end()
            continue
        state, replacement, next_start = 0, data[start : start + 1], start + 1
        for pos in range(start, len(data)):
            state = get_child_base(state) ^ data[pos]
            if units[state] & 0x800000FF != data[pos]:
                break
            if units[state] & 0x100:
                offset = trie_end + (units[get_child_base(state)] & 0x7FFFFFFF)
                replacement = character_map[offset : character_map.index(0, offset)]
                next_start = pos + 1
        output += replacement
        start = next_start
    return output.decode()
