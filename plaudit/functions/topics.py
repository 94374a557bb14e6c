"""Keyword-based topic tagging using substring matches."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    split,
    when,
)

GENERAL = "General"
TAG_SEPARATOR = ", "
# Banking topics and their keywords, in the order they appear in a tag.
BANKING_TOPICS = {
    "Loans": ("loan", "mortgage", "heloc", "bridge", "rates", "refinancing"),
    "Customer Service": (
        "teller",
        "staff",
        "personnel",
        "manager",
        "helpful",
        "polite",
        "employee",
        "service",
    ),
    "Digital Banking": (
        "app",
        "online",
        "web",
        "site",
        "atm",
        "debit",
        "card",
        "face id",
    ),
}


def subject_tag(
    text: Column | str, topic_keywords: Mapping[str, Sequence[str]] = BANKING_TOPICS
) -> Column:
    """Return the comma-separated topics with a keyword that is a substring of the text, or General if none match."""
    lowercase_text = lower(text)
    topic_matches = [
        when(
            reduce(
                or_,
                (lowercase_text.contains(keyword.lower()) for keyword in keywords),
                lit(False),
            ),
            topic,
        )
        for topic, keywords in topic_keywords.items()
    ]
    return _default_to_general(concat_ws(TAG_SEPARATOR, *topic_matches))


def parse_topics(tag: Column | str) -> Column:
    """Split a subject tag into an array of topics. A missing tag defaults to General."""
    return split(_default_to_general(tag), TAG_SEPARATOR)


def _default_to_general(tag: Column | str) -> Column:
    return regexp_replace(coalesce(tag, lit("")), r"\A\z", GENERAL)
