"""Edge-case test rows. All of them, including the malformed ones, are synthetic."""

import json
import random
from itertools import zip_longest

from tests.support import TableFolder, timestamp_at_day

NAN = float("nan")
TEXTS = [
    None,
    "",
    " \u00a0\u3000\t\r\n",
    "null",
    "Great staff…. Great staff, slow app…. The teller was NOT rude exclamation mark ",
    "see www.loan.example/card andhttp://x.example HTTP://kept.example www. https:// done...",
    'She said "great", then\r\nleft \\ and\rcame\nback, "" ',
    "👍🏽👍 ❤️❤ #️⃣5️⃣ 5 # 👌great 🫠",
    "not not good, never bad; didn't like it, didn’t like it, lack good! GOOD",
    "The A.P.R. and a-p-r, xa.p.r. 24/7 fee_s fees face id face  id Café cafés",
    "ove rall ple asant thebank teh bnak freindly servcie abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz",
    "x\x1cy\u200bz \U00020000\U00020001 \uff21\uff22 ½ ٣٣ e\u0301 a_b _",
    "great slow " * 300,
    "Same text twice",
    "Same text twice",
]
# Concatenated at random to cover combinations that handwritten cases would miss.
FRAGMENTS = [
    " ",
    " ",
    " ",
    " ",
    "\u00a0",
    "\n",
    "\u2028",
    "\x85",
    "…",
    ".",
    "….",
    "http://",
    "www.",
    "exclamation",
    " mark",
    "👍",
    "🏽",
    "❤",
    "\ufe0f",
    "\u20e3",
    "5",
    "#",
    "👌",
    "not",
    "no",
    "isn't",
    "good",
    "BAD",
    "fees",
    "fee",
    "app",
    "face",
    "id",
    "a",
    "i",
    "the",
    "teh",
    "ba",
    "nk",
    "É",
    "'",
    '"',
    "\\",
    "_",
    "-",
    ",",
    "zelx",
    "newyork",
    "oxen",
]
SCORE_LISTS = [
    None,
    [],
    [("other", 0.9), ("positive", None), ("negative", NAN), (None, 0.3)],
    [("NEUTRAL", 0.4), ("Negative", 0.4), ("positive", 0.2)],
    [("positive", 0.9), ("negative", 0.3), ("positive", 0.3)],
    [("negative", -2.0)],
    [None, ("neutral", 7.5)],
]
REPLIES = [
    None,
    "",
    "\u00a0pOsItIvEly so",
    "very positive",
    "**Negative**",
    "negative or positive",
    "Neutral.",
]
BODIES = [
    None,
    '{"text": "good"} trailing',
    '{"text": "\\u00a0\\n"}',
    '{"text": {"text": "good"}}',
    '{"text": true}',
    '"text"',
    ' {"other": [1, {"text": 2}], "text": " \\"good\\" \\ud83d\\udc4d not bad "}\n',
]


def make_page(
    entries: object, tag: str = '<script id="__NEXT_DATA__" type="application/json">'
) -> str:
    """Build an HTML listing page with the given review entries in its embedded JSON state."""
    return f"<html><body>{tag}{json.dumps({'props': {'pageProps': {'reviews': entries}}})}</script></body></html>"


def add_edge_case_rows(tables: TableFolder) -> None:
    """Add the edge-case rows, using low IDs that do not collide with the sample data."""
    labels = [
        "Positive",
        "Negative",
        "Neutral",
        "Positive",
        "Negative",
        "positive",
        "Neutral",
        None,
    ] * 4
    rng = random.Random(0)
    texts = TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(300)
    ]
    reviews = [
        (text, label, i % 3 or None)
        for i, (text, label) in enumerate(zip_longest(texts, labels))
    ]
    tables.add("reviews", "text gold_label rating", reviews)

    entries = [
        {"id": "a", "title": "Nine", "text": "char", "rating": 1},
        {"id": "b", "title": "Eleven", "text": "yes", "rating": None},
        {"id": None, "title": None, "text": "👍" * 8},
        {"title": "\u00a0No body at all"},
        {"id": "b", "title": "Eleven", "text": "now edited", "rating": 2},
    ]
    unquoted_page = make_page(entries[::-1], "<script type=x id=__NEXT_DATA__>")
    pages = [
        make_page(entries),
        unquoted_page,
        make_page({}),
        make_page([]),
        make_page(None),
        None,
    ]
    for _ in range(2):
        tables.add("review_pages", "html", pages)
        tables.add("predict_requests", "body", BODIES)
        replies = [
            (1 + i // 3, 1 + i % 3, reply) for i, reply in enumerate(REPLIES * 3)
        ]
        tables.add(
            "annotator_replies",
            "review_id prompt_version reply",
            replies + [(1, 1, "negative"), (1, 1, None)],
        )
        scores = [
            (i, "odd", score_list, timestamp_at_day(0))
            for i, score_list in enumerate(SCORE_LISTS, start=1)
        ]
        tied = SCORE_LISTS[3]
        rescored = [
            (9, "large", tied, timestamp_at_day(30.99)),
            (9, "large", None, timestamp_at_day(31)),
            (10, "large", tied, timestamp_at_day(30.99)),
        ]
        tables.add(
            "model_scores", "review_id model scores scored_at", scores + rescored
        )

    lines = [
        ("positive", " ;kept"),
        ("negative", ";skipped"),
        ("Positive", "wrong list"),
        ("negative", "\u00a0lack\t"),
    ]
    tables.add(
        "opinion_lines",
        "line_no list_name line",
        [(-i, *line) for i, line in enumerate(lines)],
    )
    vectors = [
        "tiny" + " 1e-3" * 100,
        "huge" + " 1e39" * 100,
        "\tsigned" + " +.5\u00a0-2." * 50 + " ",
    ]
    tables.add(
        "vector_lines", "line_no line", [(-i, line) for i, line in enumerate(vectors)]
    )
    tables.add("spelling_terms", "term frequency", [("Zelx", 7), ("new york", 2**62)])
    tables.add(
        "word_forms",
        "form pos_tag lemma tag_count",
        [("oxen", "NNS", "Big Ox", 1), ("-", "HYPH", "-", 1)],
    )
    rules = [
        ("Symbols", "#"),
        ("Symbols", "\\"),
        ("Symbols", "good!"),
        ("Symbols", "_"),
    ]
    tables.add(
        "topic_rules",
        "rule_no topic keyword",
        [(-i, *rule) for i, rule in enumerate(rules)],
    )
