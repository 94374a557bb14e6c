"""Tests for license template matching against equivalent word-level regexes, and for the built-in notices."""

import random
import re

import pytest

from plaudit.llm import licenses, queries
from tests.llm.odd_texts import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id long, text string"


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def collect_licenses(frame, texts, *scan_args) -> list:
    scanned = licenses.scan_licenses(
        frame(enumerate(texts), DOCS_SCHEMA, clashing="licenses matches"), *scan_args
    )
    return [row.licenses for row in sorted(scanned.collect())]


def test_automata_match_equivalent_regexes(frame):
    optional = "<<beginOptional>>{}<<endOptional>>".format
    patterns = {
        "a b a": "aba",
        f"{optional('c')} a {optional('b ' + optional('c c'))} d {optional('a')}": "c?a(b(cc)?)?da?",
        'a <<var;name="x";match=".+">> b c': "a.{1,3}bc",
        '<<var;name="x";match=".*">> d d <<var;name="y";original="a";match="a|b c|">>': ".{0,3}dd(a|bc|)",
    }
    rng = random.Random(3)
    strings = ["".join(rng.choices("abcdz", k=rng.randrange(25))) for _ in range(400)]
    results = collect_licenses(
        frame,
        map(" ".join, strings),
        [(p, markup) for markup, p in patterns.items()],
        3,
    )
    for letters, result in zip(strings, results):
        spans, expected = [
            (a, b) for b in range(len(letters) + 1) for a in range(b)
        ], set()
        for pattern in patterns.values():
            matches = [(a, b) for a, b in spans if re.fullmatch(pattern, letters[a:b])]
            expected |= {
                (pattern, a, b)
                for a, b in matches
                if sum(c <= a and b <= d for c, d in matches) == 1
            }
        assert {
            (m.label, m.first_word, m.first_word + m.n_words) for m in result.matches
        } == expected
        covered_positions = {pos for _, a, b in expected for pos in range(a, b)}
        assert result.coverage == len(covered_positions) / max(len(letters), 1)


def test_notices_require_exact_mandatory_text(frame):
    # Fictional copyright holders followed by public license text.
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this tiny library "
        '(the "Software"), to deal in the Software without restriction'
    )
    expected = {
        f"Überblick. Copyright (c) 2031 Zoë Example\n{grant}, and so on.": ["mit"],
        grant.replace("free of charge", "for a fee"): [],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": [
            "cc-by-sa"
        ],
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0": ["apache", "apache"],
        "Some rights reserved. Permit licenses.": [],
    }
    results = collect_licenses(frame, expected)
    assert [[match.label for match in result.matches] for result in results] == list(
        expected.values()
    )
    [match], text = results[0].matches, next(iter(expected))
    assert text[match.start : match.end] == f"Copyright (c) 2031 Zoë Example\n{grant}"


def test_matches_long_variable_sections_without_merging_notices(frame):
    # Fictional copyright holders and file names embedded in public license text.
    notice = (
        f"Copyright {'Zoë Example, ' * 40}Permission is hereby granted, free of charge, to any person obtaining a "
        f'copy of {"a file, " * 3000}(the "Software"), to deal in the Software without restriction'
    )
    text = f"{notice} {'prose ' * 500}{notice}"
    single, repeated = collect_licenses(frame, [notice, text])
    assert (
        single.coverage == 1
        and [text[match.start : match.end] for match in repeated.matches]
        == [notice] * 2
    )


def test_wildcards_are_bounded_only_by_template(frame):
    var = '<<var;name="x";match="{}">>'.format
    patterns = {
        f"a {var('.+')} b c": "a.+?bc",
        f"a {var('.*')} b {var('.{2,}')} c d": "a.*?b.{2,}?cd",
        f"a {var('.+')} b {var('.{2}')} c": "a.+?b.{2}c",
        f"b {var('.{3,25}')} d": "b.{3,25}d",
        f"{var('.{0,5000}')} d d": ".{0,5000}dd",
        f"c c {var('.*')}": "cc.*",
    }
    rng = random.Random(4)
    strings = ["".join(rng.choices("abcdzz", k=rng.randrange(70))) for _ in range(400)]
    results = collect_licenses(
        frame, map(" ".join, strings), [(p, markup) for markup, p in patterns.items()]
    )
    for letters, result in zip(strings, results):
        expected = set()
        for pattern in patterns.values():
            matches = [
                match.span()
                for i in range(len(letters))
                if (match := re.compile(pattern).match(letters, i))
            ]
            expected |= {
                (pattern, a, b)
                for a, b in matches
                if sum(c <= a and b <= d for c, d in matches) == 1
            }
        assert {
            (m.label, m.first_word, m.first_word + m.n_words) for m in result.matches
        } == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;name="x";match=".+">>',
        "a <<other>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        licenses.Automaton(markup, {}, 5)


def test_query_counts_all_license_mentions(spark, frame, sample_texts, tmp_path):
    mentions = [
        "the MIT",
        "License",
        "mit_license, Mit-License; éMIT license GNU general\npublic license",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *mentions,
        *mentions,
        "w " * 200_000 + "apache license",
        *sample_texts.values(),
    ]
    frame(enumerate(texts), DOCS_SCHEMA, clashing="names score").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    for row, text in zip(
        sorted(queries.license_labels(spark, str(tmp_path)).collect()),
        texts,
        strict=True,
    ):
        words = extract_words(text)
        matches = {
            i: label
            for i in range(len(words))
            for label, p in phrases.items()
            if words[i : i + len(p)] == p
        }
        labels = sorted(set(matches.values()))
        assert row[1:6] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(labels),
        )
        assert (
            set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
            and bool(row.labels) == (row.score > 0)
        )


def test_empty_input_returns_no_rows(frame):
    assert collect_licenses(frame, []) == []
