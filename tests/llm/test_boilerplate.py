"""Tests for cross-site boilerplate removal against an exact-count reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from plaudit.llm import boilerplate, queries
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_remove_boilerplate(rows, min_sites: int) -> Counter:
    sites_by_line = defaultdict(set)
    expected = Counter()
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(boilerplate.LINE_TRIM_CHARS)].add(source)
    sites_by_line[""] = set()
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained = [
            line
            for line in lines
            if len(sites_by_line[line.strip(boilerplate.LINE_TRIM_CHARS)]) < min_sites
        ]
        expected[
            doc_id, text and "\n".join(retained), len(lines), len(lines) - len(retained)
        ] += 1
    return expected


def collect_results(cleaned) -> Counter:
    return Counter(
        map(tuple, cleaned.select("doc_id", "text", "n_lines", "n_removed").collect())
    )


def test_removes_lines_by_distinct_site_count_not_frequency(frame, either_join):
    rows = [
        (1, "menu\nfirst\n\nmenu", "a"),
        (2, " menu\r\nsecond\n", "b"),
        (3, "menu", None),
        (3, "own id\nmenu", None),
        (None, "menu\n\nMenu", "a"),
        *[(4, "slogan\nslogan", site) for site in "aaaabbbb"],
        *((doc_id, text, "c") for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10)),
    ]
    docs = frame(
        rows, DOCS_SCHEMA, clashing="key row site line term unwanted kept n_lines"
    )
    cleaned = boilerplate.remove_boilerplate(docs, min_sites=3)
    assert collect_results(cleaned) == reference_remove_boilerplate(rows, 3)
    assert {
        (1, "first\n", 4, 2),
        (3, "", 1, 1),
        (4, "slogan\nslogan", 2, 0),
        (10, None, 0, 0),
    } <= set(collect_results(cleaned))
    assert cleaned.first()["kept"] == "extra"


@pytest.mark.parametrize("n_sites", [3, 9], ids=["counted", "estimated"])
def test_keep_first_retains_duplicate_lines_in_first_document(frame, n_sites):
    rows = [
        (doc_id or None, "headline\nstory", str(doc_id)) for doc_id in range(n_sites)
    ]
    cleaned = boilerplate.remove_boilerplate(
        frame(rows, DOCS_SCHEMA), min_sites=3, keep_first=True
    )
    assert {row.doc_id: row.text for row in cleaned.collect() if row.text} == {
        1: "headline\nstory"
    }


def test_long_documents_retain_only_unique_lines(frame):
    shared_text = "\n".join(map(str, range(100_000)))
    rows = [
        (site, f"first {site}\n{shared_text}\nlast {site}", str(site))
        for site in range(2)
    ]
    assert collect_results(
        boilerplate.remove_boilerplate(frame(rows, DOCS_SCHEMA), min_sites=2)
    ) == reference_remove_boilerplate(rows, 2)


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_lines_near_threshold_are_counted_exactly(frame, sketch_bits):
    rng = random.Random(2)
    lines_by_site = defaultdict(list)
    for i, n_sites in enumerate([5, 100, *range(290, 311), 299, 300, 700, 1000]):
        for site in rng.sample(range(1000), n_sites):
            lines_by_site[site].append(f"line {i}")
    rows = [
        (site, "\n".join(lines), f"site {site}")
        for site, lines in lines_by_site.items()
    ]
    cleaned = boilerplate.remove_boilerplate(
        frame(rows, DOCS_SCHEMA), min_sites=300, sketch_bits=sketch_bits
    )
    assert collect_results(cleaned) == reference_remove_boilerplate(rows, 300)


def test_query_matches_reference_without_python_udfs(spark, samples, capsys):
    rows = (
        queries.read(spark, str(samples / "sf0.01"), "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    cleaned = queries.texts_without_boilerplate(spark, str(samples / "sf0.01"))
    assert (
        collect_results(cleaned) == reference_remove_boilerplate(rows, 10)
        and cleaned.filter("n_removed > 0").count() > 100
    )
    assert "Python" not in get_physical_plan(cleaned, capsys)


def test_empty_input_returns_no_rows(frame, either_join):
    assert boilerplate.remove_boilerplate(frame([], DOCS_SCHEMA)).count() == 0
