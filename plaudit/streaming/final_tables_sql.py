"""DuckDB SQL for the expected contents of each stream's output table after all input has been processed."""

from plaudit.functions.text_sql import label_counts, subject_tag, topics, utc_timestamp
from plaudit.plans.cleaning_sql import DENOISED_REVIEWS
from plaudit.plans.collection_sql import COLLECTED_REVIEWS, PAGE_ENTRIES
from plaudit.plans.evaluation_sql import LATEST_MODEL_SCORES, TOP_MODEL_LABELS
from plaudit.plans.intake_sql import VALIDATED_REQUESTS, LABELLED_REVIEWS
from plaudit.plans.labelling_sql import VOTES
from plaudit.plans.language_sql import lemmatize_sql
from plaudit.plans.sentiment_sql import WORD_LIST_SENTIMENT, word_list_scores_sql

COLLECTED_REVIEWS_LAST_SEEN = f"""
FROM ({COLLECTED_REVIEWS})
JOIN (SELECT text, max(seen_at) AS last_seen_at FROM ({PAGE_ENTRIES}) GROUP BY text) USING (text)
"""

REVIEWS_PREPROCESSED_WITHOUT_SPELLING = f"""
WITH quiet AS ({DENOISED_REVIEWS})
SELECT review_id, business_id, rating, lemmas.text, {subject_tag("quiet.text")} AS subject_tag
FROM reviews JOIN quiet USING (review_id) JOIN ({lemmatize_sql("quiet")}) lemmas USING (review_id)
"""

CURRENT_LABELS = f"""
SELECT review_id, ann_1, ann_2, ground_truth, failed_prompts = 0 AS complete, last_call_at FROM ({VOTES})
"""

WORD_LIST_RESPONSES = f"""
WITH checked AS ({VALIDATED_REQUESTS}), accepted AS (SELECT request_id AS review_id, text FROM checked WHERE status = 200)
SELECT request_id, status, score, lower(sentiment) AS sentiment
FROM checked LEFT JOIN ({word_list_scores_sql("accepted")}) ON request_id = review_id
"""

DAILY_TOPIC_SENTIMENT = f"""
SELECT review_day, topic, count(*) AS n_reviews, {label_counts("sentiment")}
FROM (SELECT review_id, {utc_timestamp("coalesce(posted_at, landed_at)")}::DATE AS review_day, unnest({topics("text")}) AS topic
      FROM reviews)
JOIN ({WORD_LIST_SENTIMENT}) USING (review_id)
GROUP BY review_day, topic
"""

MONTHLY_MODEL_ACCURACY = f"""
SELECT model, date_trunc('month', {utc_timestamp("scored_at")})::DATE AS score_month, count(*) AS support,
       count(*) FILTER (predicted = gold_label) AS n_right, n_right / support AS accuracy
FROM ({TOP_MODEL_LABELS}) JOIN ({LATEST_MODEL_SCORES}) USING (review_id, model) JOIN ({LABELLED_REVIEWS}) USING (review_id)
GROUP BY 1, 2
"""
