"""Pack tokenized documents into training sequences using large-item matching and best-fit bin packing.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from a length histogram. The
sizes of the histogram and the plan depend only on the capacity, and the packing is as tight as on a single machine.
Each piece is then assigned a slot based on its rank among pieces of the same length.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from plaudit.cluster import create_summary_df
from plaudit.llm.scaling import WorkerSingleton, materialize
from plaudit.llm.texts import (
    sizes_to_offsets,
    to_byte_strings,
    positions_in_groups,
    iter_slices,
)
from plaudit.llm.word_cache import ENCODING_SLICE_BYTES, cached_tokenizer
from plaudit.operators.ordering import with_exclusive_running_sum

CAPACITY = 2048
TOKEN_TYPE = np.dtype("<u4")


class PackingRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, distributed evenly across consecutive sequences."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize ``(doc_id, text)``, append ``eos_id`` and split documents that exceed the capacity, short piece first.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start`` (the token offset in the document), ``length`` and
    ``token_ids``, encoded as little-endian 32-bit integers. A null or empty text yields one piece containing only
    ``eos_id``. Each row is a separate document, even with a null or duplicate id. Other columns are ignored, and empty
    input returns no rows.
    """
    tokenizer = WorkerSingleton(
        docs.sparkSession,
        cached_tokenizer,
        Path(tokenizer_file).read_text(encoding="utf-8"),
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODING_SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    tokenizer.get().encode(batch["text"][row_slice]),
                    capacity,
                    eos_id,
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, filling it contiguously from 0.

    Other columns are preserved, but existing columns with those names are overwritten. Pieces of equal length are
    assigned in input order. Each ``length`` must be from 1 to the capacity, as produced by :func:`chunk_documents`.
    """
    rows = materialize(
        pieces.select(
            struct("*").alias("row"),
            "length",
            spark_partition_id().alias("block"),
            monotonically_increasing_id().alias("arrival"),
        )
    )
    length_counts = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    plan = create_summary_df(
        pieces.sparkSession,
        plan_runs(length_counts, capacity),
        ", ".join(f"{f} long" for f in PackingRun._fields),
    )
    ranked = with_exclusive_running_sum(
        rows, "rank", lit(1), order=["arrival"], groups=["length"]
    )
    index_in_run = col("rank") - col("first_rank")
    assigned = ranked.join(broadcast(plan), "length").filter(
        (index_in_run >= 0) & (index_in_run < col("n_pieces"))
    )
    return assigned.select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        (
            col("first_offset") + index_in_run % col("per_sequence") * col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``token_ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_runs(length_counts: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Build a packing plan from the number of pieces of each length."""
    plan = _PackingPlan(length_counts, capacity)
    plan.match_large(
        sorted(length for length in length_counts if 3 * length > capacity)
    )
    for length in sorted(
        (length for length in length_counts if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.runs


class _PackingPlan:
    """Bin-packing state. Sequences with the same layout are tracked together as a range of sequence ids."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.runs: list[PackingRun] = []
        self._counts = length_counts
        self._left = dict(length_counts)
        self._capacity = capacity
        self._n_sequences = 0
        self._gaps: list[tuple[int, int, int]] = []

    def match_large(self, pending_lengths: list[int]) -> None:
        """Pair large pieces, longest first, each with the longest one that still fits. A sequence holds at most two."""
        while pending_lengths:
            length = pending_lengths.pop()
            if 2 * length <= self._capacity and self._left[length] > 1:
                sequences = self._open(self._left[length] // 2)
                self._shelve(
                    sequences, self._place(length, sequences, self._capacity, each=2)
                )
            while self._left[length]:
                n_fitting = bisect_right(pending_lengths, self._capacity - length)
                pair = (
                    [length, pending_lengths[n_fitting - 1]] if n_fitting else [length]
                )
                sequences = self._open(
                    min(self._left[piece_length] for piece_length in pair)
                )
                gap = self._capacity
                for piece_length in pair:
                    gap = self._place(piece_length, sequences, gap)
                self._shelve(sequences, gap)
                if n_fitting and not self._left[pair[1]]:
                    del pending_lengths[n_fitting - 1]

    def fit_small(self, length: int) -> None:
        """Place each piece in the smallest gap that holds it (best fit), opening a new sequence if there is none."""
        while n_remaining := self._left[length]:
            best_fit_idx = bisect_left(self._gaps, (length,))
            gap, *span = (
                self._gaps.pop(best_fit_idx)
                if best_fit_idx < len(self._gaps)
                else [self._capacity]
            )
            per_sequence = min(gap // length, n_remaining)
            sequences = (
                range(*span) if span else self._open(n_remaining // per_sequence)
            )
            filled = sequences[: n_remaining // per_sequence]
            unused = sequences[n_remaining // per_sequence :]
            self._shelve(filled, self._place(length, filled, gap, per_sequence))
            self._shelve(unused, gap)

    def _open(self, n_sequences: int) -> range:
        self._n_sequences += n_sequences
        return range(self._n_sequences - n_sequences, self._n_sequences)

    def _place(self, length: int, sequences: range, gap: int, each: int = 1) -> int:
        """Place ``each`` pieces in every sequence and return the remaining free space per sequence."""
        first_rank = self._counts[length] - self._left[length]
        n_pieces = each * len(sequences)
        self.runs.append(
            PackingRun(
                length,
                first_rank,
                n_pieces,
                sequences.start,
                each,
                self._capacity - gap,
            )
        )
        self._left[length] -= n_pieces
        return gap - each * length

    def _shelve(self, sequences: range, gap: int) -> None:
        if sequences and gap:
            insort(self._gaps, (gap, sequences.start, sequences.stop))


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], eos_id).astype(
        TOKEN_TYPE
    )
    n_full, remainder = np.divmod(np.diff(offsets), capacity)
    doc_idx, piece_idx = positions_in_groups(n_full + 1)
    first_length = remainder[doc_idx] + 1
    length = np.where(piece_idx == 0, first_length, capacity)
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": piece_idx.astype(np.int32),
        "start": first_length + piece_idx * capacity - length,
        "length": length,
        "token_ids": to_byte_strings(
            tokens, sizes_to_offsets(length) * TOKEN_TYPE.itemsize
        ).cast(pa.binary()),
    }
    return pa.record_batch(columns)
