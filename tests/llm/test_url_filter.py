"""Tests for URL rules against hand-computed cases, and for trust propagation against the exact PageRank solution."""

from collections import Counter

import numpy as np
import pytest

from plaudit.llm import queries, url_filter

PAGES_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark, frame, tmp_path, either_join):
    # Synthetic URLs.
    expected = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x": ("example.net", "", None, "block"),
        "http://m.example.com/de/1#top": (
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://m.example.com/de": ("m.example.com", "/de", None, "allow"),
        "x://É.org/fr/://other.net/": (
            "É.org",
            "/fr/://other.net/",
            "org/fr/",
            "allow",
        ),
        "http://spam-site.org/fr/": ("spam-site.org", "/fr/", "org/fr/", "allow"),
        "http://spam-site.org/es/": ("spam-site.org", "/es/", None, "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.net:80/"
        + "p" * 50_000: ("a.net:80", "/" + "p" * 50_000, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in expected] * 2
    frame(rows, PAGES_SCHEMA, clashing="host path rule verdict linked").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    verdicts = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert Counter(row[1:5] for row in verdicts) == Counter([*expected.values()] * 2)


def test_blocks_hosts_linking_to_blocked_hosts_unless_trust_outweighs_distrust(frame):
    def make_page(host: str, *targets: str) -> tuple:
        return (
            0,
            f"http://{host}/",
            "".join(f"<A class=x HREF='{target}'>link</a>" for target in targets),
        )

    pages = [
        make_page("good.test", "//paper.test/"),
        make_page("paper.test", "https://BAD.test/story"),
        make_page(
            "farm.test",
            "http://bad.test",
            "http://bad.test/again",
            "/own",
            "http://farm.test/",
        ),
        make_page("feeder.test", "http://farm.test/"),
        make_page("bad.test", "http://victim.test/"),
        make_page("victim.test", "mailto:x@bad.test", "/bad.test"),
    ]
    rules_df = frame(
        [("allow", "good.test", "/"), ("block", "bad.test", "/"), ("block", None, "/")],
        url_filter.RULE_SCHEMA,
    )
    by_host = {
        row.host: row
        for row in url_filter.classify_urls(
            frame(pages, PAGES_SCHEMA), rules_df
        ).collect()
    }
    assert {host for host, row in by_host.items() if row.verdict == "block"} == {
        "bad.test",
        "farm.test",
        "feeder.test",
    }
    assert (
        by_host["paper.test"].trust,
        by_host["paper.test"].distrust,
    ) == pytest.approx((0.85, 0.425))
    assert (
        by_host["feeder.test"].distrust == pytest.approx(0.85 * 0.425)
        and by_host["victim.test"].distrust == 0
    )


def test_propagation_solves_personalised_pagerank(frame):
    adjacency = np.random.default_rng(1).random((700, 700)) < 0.004
    adjacency[0, 1:] = adjacency[2:, 1] = True
    links_df = frame(
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = frame(
        [("0", True), ("5", True), ("1", False)], "host string, is_trust boolean"
    )
    actual = {
        int(row.host): row
        for row in url_filter.propagate_trust(links_df, seeds_df, damping=0.3).collect()
    }
    for column, matrix, seed_hosts in (
        ("trust", adjacency, [0, 5]),
        ("distrust", adjacency.T, [1]),
    ):
        transition = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(700) - 0.3 * transition.T,
            np.isin(np.arange(700), seed_hosts).astype(float),
        )
        assert [actual[host][column] for host in range(700)] == pytest.approx(
            expected, abs=5e-5
        )


def test_empty_pages_and_rules_return_no_rows(frame):
    assert (
        url_filter.classify_urls(
            frame([], PAGES_SCHEMA), frame([], url_filter.RULE_SCHEMA)
        ).count()
        == 0
    )
