"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Constants defined by the SentencePiece model format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2
SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Model options and ``(text, score, type)`` pieces indexed by id, with space markers replaced by spaces."""

    pieces: list[tuple[str, float, int]]
    is_bpe: bool
    unknown_surface: bytes
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` if it has unused pieces or lacks leading space markers."""
        fields = list(_fields(model_bytes))
        pieces = [
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normaliser_spec = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model_type = trainer_spec.get(3, UNIGRAM)
        whitespace_as_suffix = trainer_spec.get(24)
        escapes_whitespace = normaliser_spec.get(5, True)
        unsupported_types = {piece_type for _, _, piece_type in pieces} - {
            NORMAL,
            UNKNOWN,
            CONTROL,
            USER_DEFINED,
            BYTE,
        }
        if (
            model_type not in (UNIGRAM, BPE)
            or unsupported_types
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise ValueError(
                "Only unigram and BPE models with no unused pieces and leading space marks are supported."
            )
        return cls(
            pieces,
            is_bpe=model_type == BPE,
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normaliser_spec.get(2, b""),
            adds_prefix=bool(normaliser_spec.get(3, True)),
            squeezes_spaces=bool(normaliser_spec.get(4, True)),
        )

    def ids_of(self, target_type: int) -> dict[str, int]:
        """Return a text-to-id mapping for pieces of the given type."""
        return {
            text: piece_id
            for piece_id, (text, _, piece_type) in enumerate(self.pieces)
            if piece_type == target_type
        }


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    [score] = struct.unpack("<f", fields.get(2, bytes(4)))
    return fields[1].decode().replace(SPACE_MARK, " "), score, fields.get(3, NORMAL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start + 1
    while message[end - 1] >= 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:end])
        ),
        end,
    )
