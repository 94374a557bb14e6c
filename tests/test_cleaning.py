"""Tests for the cleaning job, its stage switches and its CLI. All reviews and typos are synthetic."""

import pytest

from plaudit import cli
from plaudit.operators.refining import Switches
from plaudit.plans.inputs import Inputs
from tests.support import read_csv_rows, collect_rows

RAW_TEXT = "My loan…. The Tellres were kind 👌 www.app.example"
ALL_STAGES_DISABLED = dict.fromkeys(
    ["noise", "tags", "lower_case", "spelling", "lemmas"], False
)


@pytest.fixture
def word_tables(tables):
    tables.add("emoji_names", "emoji emoji_name", [("👌", "OK_sign")])
    tables.add(
        "spelling_terms",
        "term frequency",
        [(term, 9_000) for term in "the tellers were kind".split()],
    )
    word_forms = [("tellers", "NNS", "teller", 1), ("were", "VBD", "be", 9)]
    tables.add("word_forms", "form pos_tag lemma tag_count", word_forms)
    return tables


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        (ALL_STAGES_DISABLED, (RAW_TEXT,)),
        (ALL_STAGES_DISABLED | {"noise": True}, ("The Tellres were kind 👌",)),
        (ALL_STAGES_DISABLED | {"tags": True}, (RAW_TEXT, "Loans, Digital Banking")),
        (ALL_STAGES_DISABLED | {"lower_case": True}, (RAW_TEXT.lower(),)),
        (
            ALL_STAGES_DISABLED | {"noise": True, "spelling": True},
            ("the tellers were kind oksign",),
        ),
        ({}, ("the teller were kind oksign", "General")),
    ],
)
def test_switches_are_independent(spark, word_tables, switches, expected):
    word_tables.add("reviews", "text", [RAW_TEXT])
    inputs = Inputs(spark, word_tables.path)
    assert collect_rows(
        inputs.refiner().refine(inputs.texts(), Switches(**switches))
    ) == [(1, *expected)]


def test_cli_refines_csv_without_ids(spark, word_tables, output):
    csv_bytes = b'source,rating,text\r\nsite,5,"Two ""kind""\nTellers"\r\nsite,,\r\n'
    (word_tables.root / "reviews.csv").write_bytes(csv_bytes)
    cli.main(
        ["refine", "--input", word_tables.path, "--output", str(output), "--lemmas"]
    )
    assert sorted(
        read_csv_rows(output / "refined"), key=lambda row: row["review_id"]
    ) == [
        {
            "review_id": "0",
            "source": "site",
            "rating": "5",
            "text": 'two "kind" teller',
        },
        {"review_id": "1", "source": "site", "rating": "", "text": ""},
    ]
