"""DuckDB reference queries for cleaning and tagging. The functions build a step's SQL for any reviews table."""

from plaudit.functions import text_sql
from plaudit.functions.text_sql import (
    NON_SPACE,
    NON_WORD_CHARACTER,
    SPACE,
    subject_tag,
    topics,
    trim,
)
from plaudit.plans.intake_sql import LABELLED_REVIEWS
from plaudit.plans.language_sql import correct_spelling_sql, lemmatize_sql

_URL_PATTERN = rf"(https?://|www\.){NON_SPACE}+"


def remove_noise_sql(source: str) -> str:
    without_urls = f"regexp_replace(pieces[-1], '{_URL_PATTERN}', '', 'g')"
    return f"""
    SELECT review_id, {trim(f"replace({without_urls}, 'exclamation mark', '!')")} AS text,
           len(pieces) > 1 AS had_marker, len(regexp_extract_all(pieces[-1], '{_URL_PATTERN}'))::INT AS links_removed
    FROM (SELECT review_id, string_split(coalesce(text, ''), '….') AS pieces FROM {source})"""


def basic_clean_sql(source: str) -> str:
    normalized_text = (
        f"regexp_replace({text_sql.strip_punctuation('spelled')}, '{SPACE}+', ' ', 'g')"
    )
    return f"""
    WITH cut AS MATERIALIZED (
        SELECT review_id, regexp_extract_all(coalesce(text, ''), (
            SELECT string_agg(regexp_escape(emoji), '|' ORDER BY length(emoji) DESC) || '|[a-zA-Z ]+|(?s:.)'
            FROM emoji_names)) AS pieces
        FROM {source})
    SELECT review_id, trim({normalized_text}, ' ') AS text, emoji_replaced
    FROM (SELECT review_id, count(emoji)::INT AS emoji_replaced,
                 coalesce(string_agg(coalesce(':' || emoji_name || ':', word), '' ORDER BY place), '') AS spelled
          FROM cut
          LEFT JOIN ({text_sql.explode_tokens("cut", "pieces")}) USING (review_id)
          LEFT JOIN emoji_names ON word = emoji
          GROUP BY review_id)"""


def preprocess_sql(source: str) -> str:
    return f"""
    WITH quiet AS ({remove_noise_sql(source)}),
    plain AS ({basic_clean_sql("(SELECT review_id, lower(text) AS text FROM quiet)")}),
    spelled_right AS ({correct_spelling_sql("plain")})
    SELECT review_id, source, rating, lemmas.text, {subject_tag("quiet.text")} AS subject_tag
    FROM {source} JOIN quiet USING (review_id) JOIN ({lemmatize_sql("spelled_right")}) lemmas USING (review_id)"""


def _mark_word_boundaries(text: str) -> str:
    """Return a SQL expression that inserts a control character at every possible word start and end."""
    return rf"chr(2) || regexp_replace({text}, '{NON_WORD_CHARACTER}', chr(3) || '\0' || chr(2), 'g') || chr(3)"


DENOISED_REVIEWS = remove_noise_sql("reviews")
BASIC_CLEANED_REVIEWS = basic_clean_sql("reviews")
PREPROCESSED_REVIEWS = preprocess_sql("reviews")

REVIEW_TOPICS = f"SELECT review_id, {topics('text')} AS topics, {subject_tag('text')} AS subject_tag FROM reviews"

TOPICS_BY_RULES = f"""
WITH rules AS MATERIALIZED (
    SELECT *, {_mark_word_boundaries("keyword")} AS needle
    FROM (SELECT rule_no, topic, {trim("lower(keyword)")} AS keyword FROM topic_rules) WHERE keyword <> ''),
texts AS MATERIALIZED (SELECT review_id, {_mark_word_boundaries("lower(text)")} AS haystack FROM reviews),
hits AS (FROM texts JOIN rules ON contains(haystack, needle))
SELECT review_id, coalesce(topic, 'General') AS topic, count(DISTINCT keyword)::INT AS keywords_hit,
       min(rule_no) AS first_rule_no
FROM reviews LEFT JOIN hits USING (review_id)
GROUP BY 1, 2
"""

TOPIC_FOLDER_SUMMARY = f"""
SELECT topic, count(*) AS n_reviews, count(*) FILTER (len(topics) > 1) AS n_shared,
       count(DISTINCT business_id) AS n_businesses, avg(rating) AS mean_rating
FROM (SELECT *, unnest(topics) AS topic FROM reviews JOIN ({REVIEW_TOPICS}) USING (review_id))
GROUP BY topic
"""

TEXT_SCHEMES = f"""
WITH labelled AS ({LABELLED_REVIEWS}),
clean AS (SELECT review_id, lower(text) AS text FROM ({basic_clean_sql(f"({remove_noise_sql('labelled')})")}))
SELECT review_id, scheme, variants.text, gold_label
FROM (SELECT review_id, 'Clean Basic' AS scheme, text FROM clean
      UNION ALL SELECT review_id, 'Lemmatized', text FROM ({lemmatize_sql("clean")})
      UNION ALL SELECT review_id, 'Refined Full', text FROM ({preprocess_sql("labelled")})) variants
JOIN labelled USING (review_id)
"""

# Each labelled review in raw form and under each scheme. A composite struct key lets the steps above run on it.
TEXTS_IN_ALL_SCHEMES = f"""
SELECT {{'id': review_id, 'scheme': scheme}} AS review_id, scheme, text, gold_label
FROM (FROM ({TEXT_SCHEMES}) UNION ALL SELECT review_id, 'Raw', text, gold_label FROM ({LABELLED_REVIEWS}))
"""
