"""DuckDB SQL equivalents of the labelling jobs."""

from plaudit.functions.text_sql import (
    CLASS_LIST,
    label_counts,
    reply_label_or_neutral,
    topics,
    trim,
    utc_timestamp,
)
from plaudit.plans.cleaning_sql import PREPROCESSED_REVIEWS

LATEST_ANNOTATIONS = f"""
SELECT review_id, prompt_version, {reply_label_or_neutral("reply")} AS label
FROM annotator_replies
WHERE reply IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id, prompt_version ORDER BY replied_at DESC, reply_id DESC) = 1
"""

VOTES = f"""
WITH answers AS ({LATEST_ANNOTATIONS})
SELECT review_id, coalesce(one.label, 'Neutral') AS ann_1, coalesce(two.label, 'Neutral') AS ann_2,
       ann_1 AS ground_truth, (one.label IS NULL)::INT + (two.label IS NULL)::INT AS failed_prompts, last_call_at
FROM (SELECT review_id, {utc_timestamp("max(replied_at)")} AS last_call_at
      FROM annotator_replies WHERE prompt_version IN (1, 2) GROUP BY review_id)
LEFT JOIN (FROM answers WHERE prompt_version = 1) one USING (review_id)
LEFT JOIN (FROM answers WHERE prompt_version = 2) two USING (review_id)
"""

ANNOTATED_REVIEWS = f"SELECT * EXCLUDE (last_call_at) FROM ({PREPROCESSED_REVIEWS}) JOIN ({VOTES}) USING (review_id)"

KEYWORD_ANNOTATOR_REPLIES = f"""
SELECT *, {reply_label_or_neutral("reply")} AS label, reply IS NULL AS failed
FROM (SELECT review_id, prompt_version,
             CASE WHEN coalesce({trim("text")}, '') = '' THEN NULL
                  WHEN contains(lower(text), ['great', 'friendly'][prompt_version]) THEN ' POSITIVE.'
                  WHEN contains(lower(text), ['slow', 'rude'][prompt_version]) THEN 'negative'
                  ELSE 'not positive' END AS reply
      FROM (SELECT review_id, text, unnest([1, 2]) AS prompt_version FROM reviews))
"""

NORMALISED_REPLIES = f"""
SELECT DISTINCT reply_id, review_id, prompt_version, {reply_label_or_neutral("reply")} AS label,
       list_position({CLASS_LIST}, label) - 1 AS label_index,
       CASE WHEN reply IS NULL THEN 'failed'
            WHEN regexp_matches(lower({trim("reply")}), '^(positive|negative|neutral)') THEN 'clear'
            ELSE 'unclear' END AS outcome
FROM annotator_replies
"""

ANNOTATION_BACKLOG = f"""
SELECT review_id, prompt_version, count(DISTINCT reply_id) AS failed_calls,
       last(error_message ORDER BY replied_at, reply_id) AS last_error, {utc_timestamp("max(replied_at)")} AS last_tried_at
FROM (SELECT review_id, unnest([1, 2]) AS prompt_version FROM reviews)
LEFT JOIN annotator_replies USING (review_id, prompt_version)
GROUP BY review_id, prompt_version
HAVING count(reply) = 0
"""

VOTE_MATRIX = f"""
SELECT review_id, n_negative::INT AS n_negative, n_neutral::INT AS n_neutral, n_positive::INT AS n_positive, agreed
FROM (SELECT review_id, {label_counts("vote")}, count(DISTINCT vote) = 1 AS agreed
      FROM (SELECT review_id, unnest([ann_1, ann_2]) AS vote FROM ({VOTES}))
      GROUP BY review_id)
"""

_AGREEMENT_AGGREGATES = """
count(*) AS n_items, avg(agreed::INT) AS observed,
(avg(n_negative) ** 2 + avg(n_neutral) ** 2 + avg(n_positive) ** 2) / 4 AS expected,
(observed - expected) / nullif(1 - expected, 0) AS kappa
"""

FLEISS_KAPPA = f"SELECT {_AGREEMENT_AGGREGATES} FROM ({VOTE_MATRIX})"

AGREEMENT_BY_TOPIC = f"""
SELECT topic, {_AGREEMENT_AGGREGATES}
FROM ({VOTE_MATRIX}) JOIN (SELECT review_id, unnest({topics("text")}) AS topic FROM reviews) USING (review_id)
GROUP BY topic
"""

LABELS_BY_STAR_RATING = f"""
SELECT rating, count(*) AS n_reviews, {label_counts("label")}
FROM reviews JOIN ({LATEST_ANNOTATIONS}) USING (review_id)
WHERE rating IS NOT NULL AND prompt_version = 1
GROUP BY rating
"""
