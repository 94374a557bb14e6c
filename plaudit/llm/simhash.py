"""Near-duplicate document detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius share a
variant. Each distinct fingerprint therefore emits its entire half-radius ball (2,081 variants for a distance of 4),
and equal variants are grouped. The shuffle key is a variant's low bits, called its cell. A fingerprint's variants in
one cell are shuffled as a single row and expanded afterwards, which makes the shuffle up to 56 times smaller. Skewed
cells, such as those of a large near-duplicate group, are split on additional bits until they are small enough.
"""

import math
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    isnull,
    lit,
    min_by,
    shiftleft,
    struct,
)
from xxhash import xxh64_intdigest

from plaudit.cluster import broadcast_if_small, checkpoint
from plaudit.llm.components import label_components, find_local_roots
from plaudit.llm.scaling import look_up, row_key, get_shuffle_partitions
from plaudit.llm.texts import (
    WHITE_SPACE_SPLIT_TABLE,
    SPACE,
    sizes_to_offsets,
    tokenize_texts,
    map_slices,
    positions_in_groups,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64
CELL_STEP_BITS = 8
MAX_CELL_VARIANTS = 4_000_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words`` words forms a
    single shingle, and a null or blank text has fingerprint zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_compute_fingerprints, width=shingle_words), texts)

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    ``component_id`` is the minimum id in the row's connected component, or null if all of its ids are null. Null and
    blank texts have fingerprint zero and are matched like any other text. Rows with duplicate or null ids are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each near-duplicate group, preserving all columns."""
    min_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("key")
    keys_to_keep = (
        _assign_groups(docs, shingle_words, max_distance).groupBy("root").agg(min_key)
    )
    unique_docs = docs.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return unique_docs.join(keys_to_keep, "key", "left_semi").select("row.*")


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_variants: int = MAX_CELL_VARIANTS,
) -> DataFrame:
    """Return ``(node, other)`` edges between the fingerprints in ``node``, which must be distinct and materialized.

    The result has the same connected components as the set of all pairs within ``max_distance``, with far fewer edges.
    """
    radius = math.ceil(max_distance / 2)
    n_cells = max(
        1, 2 * nodes.count() * _hamming_ball_size(BITS, radius) / max_cell_variants
    )
    bits = min(BITS, max(CELL_STEP_BITS, math.ceil(math.log2(n_cells))))
    partitioned_df = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    df = _replicate_to_cells(
        partitioned_df.select("node", lit(0).cast("long").alias("cell")),
        0,
        bits,
        radius,
    )
    edge_dfs = []
    while bits < BITS:
        ball_sizes = lit(
            [
                _hamming_ball_size(BITS - bits, radius - flips)
                for flips in range(radius + 1)
            ]
        )
        cell_sizes = df.groupBy("cell").agg(
            F.sum(ball_sizes[_cell_hamming_distance(bits)]).alias("n_variants")
        )
        hot_cells = checkpoint(
            cell_sizes.filter(col("n_variants") > max_cell_variants).select("cell")
        )
        if hot_cells.isEmpty():
            break
        hot_cells = broadcast_if_small(hot_cells)
        edge_dfs.append(
            _link_collisions(
                df.join(hot_cells, "cell", "left_anti"), bits, max_distance
            )
        )
        next_bits = min(BITS, bits + CELL_STEP_BITS)
        df, bits = (
            _replicate_to_cells(
                checkpoint(df.join(hot_cells, "cell", "left_semi")),
                bits,
                next_bits,
                radius,
            ),
            next_bits,
        )
    return reduce(
        DataFrame.unionByName, edge_dfs, _link_collisions(df, bits, max_distance)
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    fingerprints = checkpoint(
        docs.select(row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    nodes = checkpoint(
        fingerprints.groupBy("node").agg(F.min("key.doc_id").alias("first_id"))
    )
    components = label_components(
        nodes, link_fingerprints(nodes, max_distance), "first_id"
    )
    return look_up(fingerprints, components, "node", spread_by="key").withColumnRenamed(
        "node", "fingerprint"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = tokenize_texts(texts, WHITE_SPACE_SPLIT_TABLE)
    keep_mask = words.folded != SPACE
    keep_mask[words.ends] = True
    normalised = words.folded[keep_mask].tobytes()
    starts = sizes_to_offsets(words.ends - words.starts + 1)
    n_words = np.diff(words.firsts)
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    text_idx, shingle_idx = positions_in_groups(n_shingles)
    word_idx = words.firsts[text_idx] + shingle_idx
    spans = zip(
        memoryview(starts[word_idx]),
        memoryview(starts[word_idx + np.minimum(n_words, width)[text_idx]] - 1),
    )
    shingles = (normalised[start:end] for start, end in spans)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(word_idx)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, flips) for flips in range(radius + 1))


def _flip_masks(bit_positions: range, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bit positions."""
    subsets = (
        subset
        for flips in range(radius + 1)
        for subset in combinations(bit_positions, flips)
    )
    return np.array([sum(1 << pos for pos in subset) for subset in subsets], np.uint64)


def _cell_hamming_distance(bits: int) -> Column:
    """Return the Hamming distance between a row's cell and its fingerprint over the lowest ``bits`` bits."""
    return (
        bit_count(shiftleft(col("cell").bitwiseXOR(col("node")), BITS - bits))
        if bits
        else lit(0)
    )


def _replicate_to_cells(
    df: DataFrame, bits: int, next_bits: int, radius: int
) -> DataFrame:
    """Replicate each row to every cell of width ``next_bits`` that contains variants of its fingerprint."""
    masks = [
        _flip_masks(range(bits, next_bits), radius - flips).view(np.int64)
        for flips in range(radius + 1)
    ]
    added_bits_mask = int(np.uint64((1 << next_bits) - (1 << bits)).view(np.int64))
    base_cell = col("cell").bitwiseOR(col("node").bitwiseAND(added_bits_mask))
    exploded_df = df.withColumn(
        "mask", explode(array(*map(lit, masks))[_cell_hamming_distance(bits)])
    )
    return exploded_df.select("node", base_cell.bitwiseXOR(col("mask")).alias("cell"))


def _link_collisions(df: DataFrame, bits: int, max_distance: int) -> DataFrame:
    """Expand each cell's variants, verify the distinct colliding pairs and return their spanning forest."""
    radius = math.ceil(max_distance / 2)
    masks = [
        _flip_masks(range(bits, BITS), radius - flips) for flips in range(radius + 1)
    ]
    high_bits_mask = ~np.uint64((1 << bits) - 1)

    def link_cell(cell: pa.Table) -> pa.Table:
        fingerprints = np.sort(cell["node"].to_numpy()).view(np.uint64)
        bases = (fingerprints & high_bits_mask) | np.int64(
            cell["cell"][0].as_py()
        ).view(np.uint64)
        by_distance = [
            np.flatnonzero(np.bitwise_count(fingerprints ^ bases) == flips)
            for flips in range(radius + 1)
        ]
        variants = np.concatenate(
            [(bases[idx, None] ^ mask).ravel() for idx, mask in zip(by_distance, masks)]
        )
        src_idx = np.concatenate(
            [
                np.repeat(idx.astype(np.int32), len(mask))
                for idx, mask in zip(by_distance, masks)
            ]
        )
        left, right = _colliding_pairs(fingerprints, variants, src_idx)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = fingerprints[
            find_local_roots(len(fingerprints), left[is_match], right[is_match])
        ]
        is_linked = roots != fingerprints
        return pa.table(
            {
                "node": fingerprints[is_linked].view(np.int64),
                "other": roots[is_linked].view(np.int64),
            }
        )

    return df.groupBy("cell").applyInArrow(link_cell, "node long, other long")


def _colliding_pairs(
    hashes: np.ndarray, variants: np.ndarray, src_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each source fingerprint of a variant with the source closest to that variant.

    This preserves connectivity: at the variant midway between a matching pair, the closest source matches both.
    """
    duplicate_idx = _find_duplicate_candidates(variants)
    variants = variants[duplicate_idx]
    src_idx = src_idx[duplicate_idx].astype(np.int64)
    order = np.lexsort((np.bitwise_count(variants ^ hashes[src_idx]), variants))
    variants = variants[order]
    src_idx = src_idx[order]
    return np.divmod(
        np.unique(src_idx * len(hashes) + src_idx[np.searchsorted(variants, variants)]),
        len(hashes),
    )


def _find_duplicate_candidates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values, possibly with a few false positives.

    Sorting hashes with the index packed into their low bits is faster than an argsort.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values * np.uint64(0x9E3779B97F4A7C15)
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    equals_next = (packed[1:] ^ packed[:-1]) <= index_mask
    return (
        packed[np.append(equals_next, False) | np.append(False, equals_next)]
        & index_mask
    )
