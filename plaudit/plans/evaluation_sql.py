"""DuckDB reference queries for pretrained model predictions and their evaluation."""

from plaudit.functions.text_sql import explode_tokens, subject_tag, topics, split_words
from plaudit.operators.metrics_sql import (
    class_areas,
    class_metrics,
    summarise_metrics,
    weighted_area,
)
from plaudit.plans.intake_sql import LABELLED_REVIEWS, OPINION_LEXICON
from plaudit.plans.sentiment_sql import WORD_LIST_SENTIMENT

WORD_COUNT_SCORER_LABELS = f"""
SELECT review_id,
       CASE greatest(1, praise, blame) WHEN 1 THEN 'Neutral' WHEN praise THEN 'Positive' ELSE 'Negative' END
           AS predicted,
       blame / total AS p_negative, 1 / total AS p_neutral, praise / total AS p_positive, truncated
FROM (SELECT review_id, count(*) FILTER (polarity = 1 AND place <= 512) AS praise,
             count(*) FILTER (polarity = -1 AND place <= 512) AS blame, praise + blame + 1 AS total,
             count(word) > 512 AS truncated
      FROM reviews
      LEFT JOIN ({explode_tokens("reviews", split_words("text"))}) USING (review_id)
      LEFT JOIN ({OPINION_LEXICON}) ON word = term
      GROUP BY review_id)
"""

LATEST_MODEL_SCORES = """
FROM model_scores QUALIFY row_number() OVER (PARTITION BY review_id, model ORDER BY scored_at DESC, score_id DESC) = 1
"""

TOP_MODEL_LABELS = f"""
SELECT review_id, model, first(class ORDER BY score DESC, place) AS predicted,
       coalesce(max(score) FILTER (class = 'Negative'), 0) AS p_negative,
       coalesce(max(score) FILTER (class = 'Neutral'), 0) AS p_neutral,
       coalesce(max(score) FILTER (class = 'Positive'), 0) AS p_positive
FROM (SELECT review_id, model, place, upper(entry.label[1]) || lower(entry.label[2:]) AS class, entry.score AS score
      FROM (SELECT *, unnest(scores) AS entry, generate_subscripts(scores, 1) AS place FROM ({LATEST_MODEL_SCORES}))
      WHERE lower(entry.label) IN ('negative', 'neutral', 'positive') AND NOT isnan(entry.score)
      QUALIFY place = max(place) OVER (PARTITION BY review_id, model, class))
GROUP BY review_id, model
"""

_LABELLED_PREDICTIONS_CTE = (
    f"judged AS (FROM ({TOP_MODEL_LABELS}) JOIN ({LABELLED_REVIEWS}) USING (review_id))"
)

MODEL_COMPARISON = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT * EXCLUDE (macro_f1) FROM ({summarise_metrics("judged", "model")}) JOIN ({weighted_area("judged", "model")}) USING (model)
"""

PER_CLASS_REPORT = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, classes AS ({class_metrics("judged", "model")}), overall AS ({summarise_metrics("judged", "model")})
SELECT model, entry, prec, recall, f1, size AS support FROM classes
UNION ALL SELECT model, 'macro avg', avg(prec), avg(recall), avg(f1), sum(size)::BIGINT FROM classes GROUP BY model
UNION ALL SELECT model, 'weighted avg', weighted_precision, weighted_recall, weighted_f1, support FROM overall
UNION ALL SELECT model, 'accuracy', NULL, NULL, accuracy, support FROM overall
"""

CONFUSION_MATRICES = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model, actual, row_no,
       count(*) FILTER (gold_label = actual AND predicted = 'Positive') AS as_positive,
       count(*) FILTER (gold_label = actual AND predicted = 'Negative') AS as_negative,
       count(*) FILTER (gold_label = actual AND predicted = 'Neutral') AS as_neutral
FROM (SELECT *, unnest(['Positive', 'Negative', 'Neutral']) AS actual, unnest([1, 2, 3]) AS row_no FROM judged)
GROUP BY model, actual, row_no
"""

ROC_AUC_BY_CLASS = f"WITH {_LABELLED_PREDICTIONS_CTE} {class_areas('judged', 'model')}"

EXACT_ROC_AUC_BY_TOPIC = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, by_topic AS (SELECT *, unnest({topics("text")}) AS topic FROM judged)
FROM (SELECT model, topic, count(*) AS support FROM by_topic GROUP BY 1, 2)
JOIN ({weighted_area("by_topic", "model, topic")}) USING (model, topic)
"""

MODEL_TOPIC_BREAKDOWN = f"""
WITH {_LABELLED_PREDICTIONS_CTE},
paired AS (
    SELECT *, unnest({topics("text")}) AS topic
    FROM (FROM judged WHERE model IN ('compact', 'large') QUALIFY count(*) OVER (PARTITION BY review_id) = 2)),
figures AS ({summarise_metrics("paired", "model, topic")})
SELECT topic, compact.support, compact.accuracy AS compact_accuracy, compact.macro_f1 AS compact_macro_f1,
       large.accuracy AS large_accuracy, large.macro_f1 AS large_macro_f1
FROM (FROM figures WHERE model = 'compact') compact JOIN (FROM figures WHERE model = 'large') large USING (topic)
"""

METRIC_CHART_ROWS = f"""
SELECT 'overall' AS chart, CASE model WHEN 'compact' THEN 'Compact Model' ELSE 'Large Model' END AS model_name,
       unnest(['Accuracy', 'F1_Score', 'ROC-AUC']) AS item, unnest([accuracy, weighted_f1, roc_auc]) AS score
FROM ({MODEL_COMPARISON})
WHERE model IN ('compact', 'large')
UNION ALL
SELECT 'topic', unnest(['Compact Model', 'Large Model']), topic, unnest([compact_macro_f1, large_macro_f1])
FROM ({MODEL_TOPIC_BREAKDOWN})
"""

MISCLASSIFIED_REVIEWS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT model, review_id, text, gold_label AS actual, predicted,
       CASE predicted WHEN 'Negative' THEN p_negative WHEN 'Neutral' THEN p_neutral ELSE p_positive END AS confidence
FROM judged
WHERE predicted <> gold_label
"""

WIDE_PREDICTIONS = f"""
SELECT review_id, source, rating, text, {subject_tag("text")} AS subject_tag, gold_label, sentiment AS pred_word_list,
       large AS pred_large, compact AS pred_compact, polar AS pred_polar
FROM ({LABELLED_REVIEWS})
JOIN ({WORD_LIST_SENTIMENT}) USING (review_id)
LEFT JOIN (PIVOT ({TOP_MODEL_LABELS}) ON model IN ('large', 'compact', 'polar') USING max(predicted) GROUP BY review_id)
    USING (review_id)
"""
