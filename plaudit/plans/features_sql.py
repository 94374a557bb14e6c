"""DuckDB reference queries for term statistics, text embeddings, train/test splits and cross-validation folds."""

from plaudit.functions.text_sql import explode_tokens, extract_terms, split_words
from plaudit.plans.cleaning_sql import TEXTS_IN_ALL_SCHEMES
from plaudit.plans.intake_sql import LABELLED_REVIEWS, WORD_VECTORS

_DIGEST_ORDER = "ORDER BY md5(review_id::VARCHAR), review_id"


def _weighted_means_sql(term_weights: str) -> str:
    return f"""
    WITH matched AS (FROM ({explode_tokens("reviews", split_words("text"))}) JOIN ({term_weights}) ON word = term)
    SELECT review_id, coalesce(any_value(hits), 0)::INT AS n_matched, coalesce(any_value(weights), 0) AS weight_sum,
           coalesce(list(mean ORDER BY axis) FILTER (axis IS NOT NULL), repeat([0.0::DOUBLE], 100)) AS vector
    FROM reviews
    LEFT JOIN (SELECT review_id, axis, count(*) AS hits, sum(weight) AS weights, sum(weight * number) / weights AS mean
               FROM (SELECT review_id, weight, unnest(vector) AS number, unnest(range(100)) AS axis FROM matched)
               GROUP BY review_id, axis) USING (review_id)
    GROUP BY review_id"""


def _train_test_split_sql(partition_clause: str) -> str:
    return f"""
    SELECT review_id, gold_label,
           CASE WHEN row_number() OVER ({partition_clause} {_DIGEST_ORDER}) <= ceil(count(*) OVER ({partition_clause}) / 5)
                THEN 'test' ELSE 'train' END AS side
    FROM ({LABELLED_REVIEWS})"""


TERM_IDF = f"""
SELECT word AS term, count(DISTINCT review_id) AS doc_freq,
       ln((1 + (SELECT count(*) FROM reviews)) / (1 + doc_freq)) + 1 AS idf
FROM ({explode_tokens("reviews", extract_terms("text"))})
GROUP BY word
"""

BAG_OF_WORDS = f"""
SELECT review_id, word AS term, dense_rank() OVER (ORDER BY word) - 1 AS term_index, count(*)::INT AS term_count
FROM ({explode_tokens("reviews", extract_terms("text"))})
GROUP BY review_id, word
"""

_EQUAL_WEIGHTS = f"SELECT term, 1::DOUBLE AS weight, vector FROM ({WORD_VECTORS})"
MEAN_WORD_VECTORS = (
    f"SELECT * EXCLUDE (weight_sum) FROM ({_weighted_means_sql(_EQUAL_WEIGHTS)})"
)

_IDF_WEIGHTS = f"SELECT term, idf AS weight, vector FROM ({WORD_VECTORS}) JOIN ({TERM_IDF}) USING (term)"
IDF_WEIGHTED_VECTORS = _weighted_means_sql(_IDF_WEIGHTS)

VECTOR_COVERAGE = f"""
WITH texts AS ({TEXTS_IN_ALL_SCHEMES})
SELECT scheme, count(word) AS n_tokens, count(term) AS n_covered, n_covered / nullif(n_tokens, 0) AS coverage,
       count(DISTINCT word) FILTER (term IS NULL) AS n_missing_words,
       count(DISTINCT review_id) - count(DISTINCT review_id) FILTER (term IS NOT NULL) AS n_blind_reviews
FROM texts LEFT JOIN ({explode_tokens("texts", split_words("text"))}) USING (review_id) LEFT JOIN ({WORD_VECTORS}) ON word = term
GROUP BY scheme
"""

HOLDOUT_SPLIT = _train_test_split_sql("")
STRATIFIED_SPLIT = _train_test_split_sql("PARTITION BY gold_label")

STRATIFIED_FOLDS = f"""
SELECT review_id, gold_label, ((row_number() OVER (PARTITION BY gold_label {_DIGEST_ORDER}) - 1) % 5)::INT AS fold
FROM ({STRATIFIED_SPLIT})
WHERE side = 'train'
"""
