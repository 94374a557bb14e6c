"""Tests for shortest-path encoding against the SentencePiece library, and for encode/decode round trips."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from plaudit.llm import piece_transducer, queries
from plaudit.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from plaudit.llm.piece_transducer import Decoder, Encoder
from tests.llm.odd_texts import EDGE_CASE_TEXTS, random_texts

DOCS_SCHEMA = "doc_id long, text string"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_texts(2000),
    "a▁b ▁",
    " " * 70 + "x",
    "ﬁne ① ｔｈｅ e\u0301 ¨",
]


def encode_protobuf_field(field_number: int, value: bytes) -> bytes:
    return bytes([8 * field_number + 2, len(value)]) + value


def build_synthetic_model(
    algorithm: int, byte_fallback: bool, extra_kind: int = CONTROL, user_pieces=()
) -> bytes:
    """Build a serialized model with synthetic pieces and scores, using SentencePiece's Unicode normaliser."""
    rng = random.Random(algorithm)
    tokens = [
        *"▁abetsn.",
        "▁t",
        "th",
        "he",
        "the",
        "▁the",
        "ab",
        "be",
        "abe",
        "in",
        "ing",
        "'s",
        "▁a",
        "..",
        "日a",
    ]
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", extra_kind),
        *((token, NORMAL) for token in tokens),
    ]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256) if byte_fallback]
    pieces += [(token, USER_DEFINED) for token in user_pieces]
    entries = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, name.encode())
            + b"\x15"
            + struct.pack("<f", -rng.randrange(8, 99) / 8)
            + bytes([24, kind]),
        )
        for name, kind in pieces
    )
    trainer_spec = encode_protobuf_field(
        2, bytes([24, algorithm, 0x98, 0x02, byte_fallback])
    )
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return b"".join(entries) + trainer_spec + normaliser.serialized_model_proto()


def assert_matches_sentencepiece(model_proto: bytes, texts: list) -> None:
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel.parse(model_proto)
    encoded = Encoder(model).encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == reference.encode(
        [text or "" for text in texts], num_threads=1
    )
    assert Decoder(model).decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


def test_public_model_matches_sentencepiece(tokenizer_dir, sample_texts):
    assert_matches_sentencepiece(
        (tokenizer_dir / queries.PIECE_MODEL).read_bytes(),
        [*TEXTS, *sample_texts.values()],
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_synthetic_models_match_sentencepiece(algorithm, byte_fallback):
    assert_matches_sentencepiece(build_synthetic_model(algorithm, byte_fallback), TEXTS)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("byte_fallback", [True, False])
def test_user_defined_pieces_match_sentencepiece(algorithm, byte_fallback):
    # Synthetic user-defined symbols: some overlap each other or normal pieces, and some the normaliser would rewrite.
    symbols = ("<turn>", "<turn>>", "><", "hes", "ﬁ", "\n", "\n\n", "▁<end>", "①②")
    rng = random.Random(3)
    fragments = [*symbols, *"<>①② abethns.", "<end>", "the", "ing"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    model_proto = build_synthetic_model(algorithm, byte_fallback, user_pieces=symbols)
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel.parse(model_proto)
    encoded = Encoder(model).encode(pa.array(texts))
    assert Decoder(model).decode(encoded).to_pylist() == list(
        map(reference.decode, encoded.to_pylist())
    )
    # A user-defined symbol's score is inexact, so rounding in SentencePiece may break a later unigram tie differently.
    mismatches = [
        pair
        for pair in zip(encoded.to_pylist(), reference.encode(texts, num_threads=1))
        if pair[0] != pair[1]
    ]
    assert len(mismatches) <= (algorithm == UNIGRAM)
    assert all(
        sum(map(reference.get_score, actual)) == sum(map(reference.get_score, expected))
        for actual, expected in mismatches
    )


def test_parse_rejects_unused_pieces():
    with pytest.raises(ValueError, match="unused pieces"):
        PieceModel.parse(build_synthetic_model(BPE, True, extra_kind=5))


def test_decoding_arbitrary_ids_matches_sentencepiece(tokenizer_dir):
    model_proto = (tokenizer_dir / queries.PIECE_MODEL).read_bytes()
    rng = random.Random(1)
    reference = SentencePieceProcessor(model_proto=model_proto)
    decoder = Decoder(PieceModel.parse(model_proto))
    byte_and_space_ids = [0, 35, 229, 153, 132, 198, 259, 264, 28705, 500]
    id_lists = [
        [1, *rng.choices(byte_and_space_ids, k=rng.randrange(8)), 2] for _ in range(500)
    ]
    assert decoder.decode(pa.array(id_lists)).to_pylist() == list(
        map(reference.decode, id_lists)
    )
    edge_case_id_lists = pa.array([None, [], [None], [-5], [10**6]])
    assert decoder.decode(edge_case_id_lists).to_pylist() == [
        "",
        "",
        *[reference.decode([0])] * 3,
    ]


def test_encoded_documents_round_trips_edge_case_rows(
    spark, frame, tokenizer_dir, tmp_path
):
    texts = EDGE_CASE_TEXTS * 2
    frame(enumerate(texts), DOCS_SCHEMA, clashing="ids decoded n_ids").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL)
    )
    actual = sorted(queries.encoded_documents(spark, str(tmp_path)).collect())
    assert [row.ids for row in actual] == [
        reference.encode(text or "") for text in texts
    ]
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in actual)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_separate_encode_and_decode_match_single_pass(frame, tokenizer_dir, texts):
    docs_df = frame(enumerate(texts), DOCS_SCHEMA, clashing="ids decoded")
    model_file = tokenizer_dir / queries.PIECE_MODEL
    two_pass_rows = piece_transducer.decode_pieces(
        piece_transducer.encode_pieces(docs_df, model_file), model_file
    ).collect()
    assert sorted(two_pass_rows) == sorted(
        piece_transducer.encode_and_decode(docs_df, model_file).collect()
    )
    assert [row.decoded for row in sorted(two_pass_rows)] == [
        text or "" for text in texts
    ]
