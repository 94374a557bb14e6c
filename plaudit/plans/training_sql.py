"""DuckDB SQL queries for multinomial and Gaussian naive Bayes predictions."""

from plaudit.functions.text_sql import explode_tokens, extract_terms
from plaudit.plans.features_sql import HOLDOUT_SPLIT, MEAN_WORD_VECTORS

_SPLIT_AND_PRIORS_CTES = f"""
sides AS ({HOLDOUT_SPLIT}),
priors AS (
    SELECT gold_label AS class, ln(count(*) / sum(count(*)) OVER ()) AS prior
    FROM sides WHERE side = 'train' GROUP BY 1),
hypotheses AS (SELECT review_id, side, unnest((SELECT list(class) FROM priors)) AS class FROM sides)
"""

_MOST_LIKELY_CLASS = """
SELECT review_id, side, first(class ORDER BY joint DESC, class) AS predicted, 1 / sum(exp(joint - best)) AS confidence
FROM (SELECT *, max(joint) OVER (PARTITION BY review_id) AS best
      FROM (SELECT *, prior + coalesce(likelihood, 0) AS joint
            FROM hypotheses JOIN priors USING (class) LEFT JOIN evidence USING (review_id, class)))
GROUP BY review_id, side
"""

MULTINOMIAL_BAYES_PREDICTIONS = f"""
WITH {_SPLIT_AND_PRIORS_CTES},
occurrences AS ({explode_tokens("reviews", extract_terms("text"))}),
counts AS (
    SELECT gold_label AS class, word, count(*) AS seen
    FROM occurrences JOIN sides USING (review_id) WHERE side = 'train' GROUP BY 1, 2),
evidence AS (
    SELECT review_id, class,
           sum(ln((coalesce(seen, 0) + 1) / (coalesce(total, 0) + (SELECT count(DISTINCT word) FROM counts))))
               AS likelihood
    FROM hypotheses JOIN occurrences USING (review_id)
    LEFT JOIN counts USING (class, word)
    LEFT JOIN (SELECT class, sum(seen) AS total FROM counts GROUP BY class) USING (class)
    WHERE word IN (SELECT word FROM counts)
    GROUP BY review_id, class)
{_MOST_LIKELY_CLASS}
"""

GAUSSIAN_BAYES_PREDICTIONS = f"""
WITH {_SPLIT_AND_PRIORS_CTES},
features AS (
    SELECT review_id, side, gold_label, unnest(vector) AS number, unnest(range(100)) AS axis
    FROM ({MEAN_WORD_VECTORS}) JOIN sides USING (review_id)),
train AS (FROM features WHERE side = 'train'),
normals AS (
    SELECT gold_label AS class, axis, avg(number) AS centre,
           var_pop(number) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(number) AS v FROM train GROUP BY axis))
               AS spread
    FROM train GROUP BY 1, 2),
evidence AS (
    SELECT review_id, class, -sum(ln(spread) + (number - centre) ** 2 / spread) / 2 AS likelihood
    FROM features JOIN normals USING (axis) GROUP BY review_id, class)
{_MOST_LIKELY_CLASS}
"""
