"""DuckDB SQL for lexicon-based sentiment and its reports, with query builders that score any review table."""

from plaudit.functions import text_sql
from plaudit.functions.text_sql import (
    WORD_CHARACTER,
    label_by_sign,
    label_counts,
    explode_tokens,
    topics,
)
from plaudit.operators.lexical import NEGATIONS
from plaudit.operators.metrics_sql import summarise_metrics
from plaudit.plans.cleaning_sql import (
    TEXTS_IN_ALL_SCHEMES,
    basic_clean_sql,
    remove_noise_sql,
    preprocess_sql,
)
from plaudit.plans.collection_sql import COLLECTED_REVIEWS
from plaudit.plans.intake_sql import LABELLED_REVIEWS, OPINION_LEXICON
from plaudit.plans.language_sql import most_frequent_analyses_sql

_NEGATIONS = ", ".join("'" + word.replace("'", "''") + "'" for word in NEGATIONS)


def opinion_hits_sql(source: str) -> str:
    return f"""
    SELECT review_id, term, flipped, CASE WHEN flipped THEN -polarity ELSE polarity END AS worth
    FROM (SELECT *, lag(word, 1, '') OVER (PARTITION BY review_id ORDER BY place) IN ({_NEGATIONS}) AS flipped
          FROM ({explode_tokens(source, text_sql.split_words("text"))}))
    JOIN ({OPINION_LEXICON}) ON word = term"""


def word_list_scores_sql(source: str) -> str:
    return f"""
    SELECT review_id, coalesce(sum(worth), 0)::INT AS score, count(worth)::INT AS n_hits,
           (count(*) FILTER (flipped))::INT AS n_flipped, {label_by_sign("score")} AS sentiment
    FROM {source} LEFT JOIN ({opinion_hits_sql(source)}) USING (review_id)
    GROUP BY review_id"""


def sense_scores_sql(source: str) -> str:
    return f"""
    SELECT review_id, round(coalesce(sum(pos_score - neg_score), 0), 6) AS score, count(sense_no)::INT AS n_scored,
           {label_by_sign("score")} AS sentiment
    FROM {source}
    LEFT JOIN (SELECT review_id, coalesce(lemma, word) AS lemma,
                      {text_sql.word_class("coalesce(pos_tag, 'NN')")} AS word_class
               FROM ({explode_tokens(source, text_sql.matches("lower(text)", WORD_CHARACTER + "+"))})
               LEFT JOIN ({most_frequent_analyses_sql()}) ON word = form) USING (review_id)
    LEFT JOIN (FROM word_senses QUALIFY sense_no = min(sense_no) OVER (PARTITION BY lemma, word_class))
        USING (lemma, word_class)
    GROUP BY review_id"""


def _cleaned_scores_by_topic_sql(source: str) -> str:
    return f"""
    WITH quiet AS ({remove_noise_sql(source)}), plain AS ({basic_clean_sql("quiet")})
    SELECT review_id, sentiment AS predicted, unnest({topics("text")}) AS topic
    FROM quiet JOIN ({word_list_scores_sql("plain")}) USING (review_id)"""


WORD_LIST_SENTIMENT = word_list_scores_sql("reviews")
SENSE_SCORE_SENTIMENT = sense_scores_sql("reviews")

LEXICAL_BASELINE_METRICS = f"""
WITH texts AS ({TEXTS_IN_ALL_SCHEMES}),
judged AS (
    FROM (SELECT review_id, 'Word List' AS model, sentiment AS predicted FROM ({word_list_scores_sql("texts")})
          UNION ALL SELECT review_id, 'Sense Score', sentiment FROM ({sense_scores_sql("texts")}))
    JOIN texts USING (review_id))
SELECT * EXCLUDE (macro_f1) FROM ({summarise_metrics("judged", "scheme, model")})
"""

WORD_LIST_TOPIC_BREAKDOWN = f"""
WITH labelled AS ({LABELLED_REVIEWS}),
judged AS (FROM ({_cleaned_scores_by_topic_sql("labelled")}) JOIN labelled USING (review_id))
SELECT topic, support, accuracy, macro_f1 FROM ({summarise_metrics("judged", "topic")})
"""

BUSINESS_TOPIC_SCORECARD = f"""
WITH counted AS (
    SELECT business_id, text, min(review_id) AS review_id FROM reviews WHERE text IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY net_sentiment, n_reviews DESC, topic) = 1 AS weakest
FROM (SELECT business_id, topic, count(*) AS n_reviews, {label_counts("predicted")},
             (n_positive - n_negative) / n_reviews AS net_sentiment
      FROM ({_cleaned_scores_by_topic_sql("counted")}) JOIN counted USING (review_id)
      GROUP BY business_id, topic)
"""

TOP_OPINION_PHRASES = f"""
SELECT topic, direction, row_number() OVER (PARTITION BY topic, direction ORDER BY n_hits DESC, phrase)::INT AS place,
       phrase, n_hits, n_reviews
FROM (SELECT topic, CASE worth WHEN 1 THEN 'praise' ELSE 'complaint' END AS direction,
             CASE WHEN flipped THEN 'not ' || term ELSE term END AS phrase,
             count(*) AS n_hits, count(DISTINCT review_id) AS n_reviews
      FROM ({opinion_hits_sql("reviews")})
      JOIN (SELECT review_id, unnest({topics("text")}) AS topic FROM reviews) USING (review_id)
      GROUP BY 1, 2, 3)
QUALIFY place <= 10
"""

TOPIC_SENTIMENT_OF_PAGES = f"""
WITH collected AS (SELECT fetch_id || '-' || entry_no AS review_id, * FROM ({COLLECTED_REVIEWS})),
finished AS ({preprocess_sql("collected")})
SELECT source, topic, count(*) AS n_reviews, {label_counts("sentiment")},
       avg(score) AS mean_score, avg(rating) AS mean_rating
FROM (SELECT *, unnest(string_split(subject_tag, ', ')) AS topic FROM finished)
JOIN ({word_list_scores_sql("finished")}) USING (review_id)
GROUP BY source, topic
"""
