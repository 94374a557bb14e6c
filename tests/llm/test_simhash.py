"""Tests for SimHash fingerprints, ball hashing and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from plaudit.llm import components, queries, simhash
from tests.llm.brute_force import find_min_reachable_ids
from tests.llm.odd_texts import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id long, text string"


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, n_set in enumerate(bit_counts) if 2 * n_set > len(shingles)
    )


def test_simhash_groups_matches_brute_force_on_edge_case_rows(
    spark, frame, sample_texts, tmp_path
):
    rows = [
        *sample_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (1004, "one"),
        (1005, "same id"),
        (None, "no id"),
    ]
    rows += [
        (2000, "an even count of shingles ties"),
        (2001, "five words make two shingles"),
    ]
    frame(rows, DOCS_SCHEMA, clashing="node key root salt fingerprint").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_min_reachable_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    actual = queries.simhash_groups(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        zip(ids, (f"{value:016x}" for value in fingerprints), groups)
    )


@pytest.mark.parametrize(
    "distance, cell_limit",
    [(4, 4_000_000), (4, 150_000), (3, 4_000_000), (1, 100), (0, 100)],
)
def test_fingerprint_links_match_brute_force_components(frame, distance, cell_limit):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    for _ in range(150):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    dense_cluster = [fingerprints[0] ^ (rng.getrandbits(9) << 6) for _ in range(200)]
    fingerprints = np.unique(np.array(fingerprints + dense_cluster, np.uint64))
    signed = fingerprints.view(np.int64).tolist()
    links_df = simhash.link_fingerprints(
        frame(zip(signed), "node long"), distance, cell_limit
    )
    pairs = set(map(frozenset, links_df.collect()))
    assert find_min_reachable_ids(
        signed, lambda a, b: {signed[a], signed[b]} in pairs
    ) == find_min_reachable_ids(
        signed,
        lambda a, b: int(fingerprints[a] ^ fingerprints[b]).bit_count() <= distance,
    )


def test_labels_components_of_long_chain_and_star_graph(frame):
    chain = [*range(1000, 5000), *random.Random(5).sample(range(5000, 6000), 1000)]
    links = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 600)),
        (7, 7),
        (999, 200),
    ]
    nodes_df = frame(
        [(node, -node) for node in [7, 999, *chain, *range(200, 600)]],
        "node long, id long",
    )
    labelled_df = components.label_components(
        nodes_df, frame(links, "node long, other long"), "id"
    )
    assert Counter((row.root, row.component_id) for row in labelled_df.collect()) == {
        (7, -7): 1,
        (1000, -5999): 5000,
        (200, -999): 401,
    }


def test_deduplication_keeps_one_row_per_group(frame):
    rows = [
        (5, "A b c"),
        (3, "a  B c"),
        (3, "a  B c"),
        (3, "other words"),
        (None, "a b c"),
        (None, "alone"),
    ]
    docs_df = frame([*rows, (9, None), (8, " ")], DOCS_SCHEMA, clashing="key row")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[3], rows[5], (8, " ")]
    )


def test_empty_input_returns_no_groups(frame):
    assert simhash.find_near_duplicate_groups(frame([], DOCS_SCHEMA)).count() == 0
