"""Tests for tokenization, chunking and packing against the tokenizer library and a sequential reference packer."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plaudit.llm import packing, queries, word_cache
from tests.llm.odd_texts import EDGE_CASE_TEXTS, random_texts


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_pack(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def collect_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence is contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return sorted(end_offsets.values())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("cache_bytes", [0, 10**8])
def test_cached_word_encoding_matches_tokenizer(
    tokenizer_dir, monkeypatch, file, cache_bytes
):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", cache_bytes)
    tokenizer_json = (tokenizer_dir / file).read_text(encoding="utf-8")
    cache = word_cache.cached_tokenizer(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (
        EDGE_CASE_TEXTS,
        random_texts(3000),
        [],
        [None],
        ["a"],
        random_texts(3000, seed=2),
    ):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert cache.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("seed", range(40))
def test_plan_matches_reference_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 12, 30, 100])
    lengths = rng.choices(
        [rng.randint(1, capacity) for _ in range(rng.randint(1, 25))],
        k=rng.randint(1, 300),
    )
    loads, packed_counts = Counter(), Counter()
    for run in packing.plan_runs(Counter(lengths), capacity):
        assert run.first_rank == packed_counts[run.length]
        packed_counts[run.length] += run.n_pieces
        for index in range(run.n_pieces):
            loads[run.first_sequence + index // run.per_sequence] += run.length
    assert packed_counts == Counter(lengths) and sorted(
        loads.values()
    ) == reference_pack(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            packing.plan_runs(
                {length: 10**12 // length for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packed_sequences_round_trip_edge_case_documents(frame, tokenizer_dir, ids_of):
    boundary_texts = ["a" + " a" * (n_ids - 2) for n_ids in (63, 64, 65, 128)]
    rows = [*enumerate(EDGE_CASE_TEXTS + boundary_texts), (4, "one"), (None, "no id")]
    docs_df = frame(rows, "doc_id long, text string", clashing="piece length offset")
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs_df, tokenizer_dir / queries.PACKING_TOKENIZER, 64),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = ids_of(text)
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected.update(
            (doc_id, i, start, tuple(ids[start:end]))
            for i, (start, end) in enumerate(zip(bounds, bounds[1:]))
        )
    actual = Counter()
    for row in pieces:
        ids = np.frombuffer(sequences[row.sequence_id].token_ids, "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
    assert actual == expected
    assert collect_sequence_lengths(pieces, 64) == reference_pack(
        [row.length for row in pieces], 64
    )


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(frame):
    pieces_df = frame(
        [(5,), (5,), (4,), (1,)],
        "length long",
        clashing="row block rank arrival offset n_pieces",
    )
    packed_rows = packing.pack_pieces(pieces_df, 10).collect()
    assert collect_sequence_lengths(packed_rows, 10) == [5, 10] and {
        (row.row, row.rank) for row in packed_rows
    } == {("extra", "extra")}
    with pytest.raises(ValueError, match="from 1 to 4"):
        packing.pack_pieces(pieces_df, 4)


def test_empty_input_returns_no_pieces(frame):
    assert (
        packing.pack_pieces(
            queries.checksummed_pieces(frame([], "doc_id long, text string"))
        ).count()
        == 0
    )


def test_packed_pieces_reports_checksum_per_piece(spark, samples, sample_texts, ids_of):
    packed_rows = queries.packed_pieces(spark, str(samples / "sf0.001")).collect()
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_texts.items()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_by_doc[row.doc_id][row.start : row.start + row.length])
        for row in packed_rows
    )
    loads = collect_sequence_lengths(packed_rows, 2048)
    assert (
        sum(loads) == sum(map(len, ids_by_doc.values()))
        and len(loads) <= sum(loads) / 2048 + 2
    )
