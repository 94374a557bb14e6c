"""DuckDB SQL builders for grouped classification metrics over any table with ``gold_label`` and ``predicted``."""


def class_metrics(table: str, by: str) -> str:
    return f"""
    SELECT {by}, entry, count(*) FILTER (gold_label = entry) AS size, count(*) FILTER (gold_label = predicted) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = entry), 0), 0) AS prec,
           coalesce(hits / nullif(size, 0), 0) AS recall,
           coalesce(2 * prec * recall / nullif(prec + recall, 0), 0) AS f1
    FROM (SELECT *, unnest(list_distinct([gold_label, predicted])) AS entry FROM {table})
    GROUP BY {by}, entry"""


def summarise_metrics(table: str, by: str) -> str:
    return f"""
    SELECT {by}, sum(size)::BIGINT AS support, sum(hits) / sum(size) AS accuracy,
           sum(prec * size) / sum(size) AS weighted_precision, sum(recall * size) / sum(size) AS weighted_recall,
           sum(f1 * size) / sum(size) AS weighted_f1, avg(f1) AS macro_f1
    FROM ({class_metrics(table, by)})
    GROUP BY {by}"""


def class_areas(table: str, by: str) -> str:
    """Return SQL for one-vs-rest ROC AUC using the rank-sum formula, with tied scores assigned their mean rank."""
    return f"""
    SELECT {by}, class_label, count(*) FILTER (gold_label = class_label) AS n_class, count(*) - n_class AS n_rest,
           (sum(midrank) FILTER (gold_label = class_label) - n_class * (n_class + 1) / 2)
               / nullif(n_class * n_rest, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by}, class_label ORDER BY score)
                    + (count(*) OVER (PARTITION BY {by}, class_label, score) - 1) / 2 AS midrank
          FROM (SELECT *, unnest(['Negative', 'Neutral', 'Positive']) AS class_label,
                       unnest([p_negative, p_neutral, p_positive]) AS score
                FROM {table}))
    GROUP BY {by}, class_label"""


def weighted_area(table: str, by: str) -> str:
    return f"""
    SELECT {by}, CASE WHEN min(n_class) > 0 THEN sum(auc * n_class) / sum(n_class) END AS roc_auc
    FROM ({class_areas(table, by)})
    GROUP BY {by}"""
