"""Topic tagging for reviews, using the built-in banking keywords or user-defined rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
)

from plaudit.functions.text import WORD_CHARACTER, trim, extract_words_and_symbols
from plaudit.functions.topics import GENERAL, subject_tag, parse_topics
from plaudit.operators.lookups import join_skewed


def with_subject_tag(reviews: DataFrame) -> DataFrame:
    """Add a ``subject_tag`` based on the banking keywords in each review's text."""
    return reviews.withColumn("subject_tag", subject_tag("text"))


def per_topic(tagged: DataFrame) -> DataFrame:
    """Explode ``subject_tag`` into one row per ``topic``."""
    return tagged.withColumn("topic", explode(parse_topics("subject_tag")))


def match_topic_rules(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(review_id, topic, keywords_hit, first_rule_no)`` for whole-word matches, defaulting to General.

    A keyword can only match a text that contains its first token. Using that token as the join key avoids checking
    every rule against every review, and single-word keywords need no further regex check.
    """
    distinct_tokens = array_distinct(extract_words_and_symbols("lowered"))
    is_match = col("is_one_word") | regexp_like("lowered", "pattern")
    lowercased = reviews.select("review_id", lower("text").alias("lowered"))
    matches = (
        join_skewed(
            lowercased.withColumn("first_token", explode(distinct_tokens)),
            _prepare_keywords(rules),
            ["first_token"],
        )
        .filter(is_match)
        .groupBy("review_id", "topic")
        .agg(
            count("*").cast("int").alias("keywords_hit"),
            F.min("rule_no").alias("first_rule_no"),
        )
    )
    return (
        reviews.select("review_id")
        .join(matches, "review_id", "left")
        .fillna({"topic": GENERAL, "keywords_hit": 0})
    )


def _prepare_keywords(rules: DataFrame) -> DataFrame:
    """Return one row per topic and keyword, with its first token as the join key and a regex to confirm the match."""
    escaped_keyword = regexp_replace("keyword", r"\p{Punct}", r"\\$0")
    return (
        rules.groupBy("topic", trim(lower("keyword")).alias("keyword"))
        .agg(F.min("rule_no").alias("rule_no"))
        .filter(col("keyword") != "")
        .select(
            "topic",
            "rule_no",
            get(extract_words_and_symbols("keyword"), 0).alias("first_token"),
            col("keyword").rlike(rf"\A{WORD_CHARACTER}+\z").alias("is_one_word"),
            concat(
                lit(f"(?<!{WORD_CHARACTER})"),
                escaped_keyword,
                lit(f"(?!{WORD_CHARACTER})"),
            ).alias("pattern"),
        )
    )
