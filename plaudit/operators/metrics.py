"""Classification metrics for DataFrames with ``gold_label`` and ``predicted`` columns.

A single aggregation counts the nine confusion matrix cells per group. All metrics are derived from that row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from plaudit.functions.labels import CLASSES, NEGATIVE, NEUTRAL, POSITIVE
from plaudit.operators.topics import per_topic

WEIGHTED_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
# The order of rows and columns in a confusion matrix.
CONFUSION_MATRIX_ORDER = (POSITIVE, NEGATIVE, NEUTRAL)
CHART_METRICS = {
    "accuracy": "Accuracy",
    "weighted_f1": "F1_Score",
    "roc_auc": "ROC-AUC",
}
_CLASS_METRICS = ("prec", "recall", "f1")


def summarise_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``support``, ``accuracy``, support-weighted precision, recall and F1, and ``macro_f1``."""
    return _class_metrics(predictions, by).select(
        *by,
        "support",
        "accuracy",
        _weighted_mean("prec").alias("weighted_precision"),
        col("accuracy").alias("weighted_recall"),
        _weighted_mean("f1").alias("weighted_f1"),
        _macro_mean("f1").alias("macro_f1"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(entry, prec, recall, f1, support)`` per observed class, then accuracy, macro and weighted averages."""

    def build_summary_row(entry: str, metrics: Sequence[Column]) -> Column:
        metric_cols = (
            metric.cast("double").alias(name)
            for metric, name in zip(metrics, _CLASS_METRICS)
        )
        return struct(lit(entry).alias("entry"), *metric_cols, "support")

    summary_rows = array(
        build_summary_row("accuracy", [lit(None), lit(None), col("accuracy")]),
        build_summary_row(
            "macro avg", [_macro_mean(metric) for metric in _CLASS_METRICS]
        ),
        build_summary_row(
            "weighted avg", [_weighted_mean(metric) for metric in _CLASS_METRICS]
        ),
    )
    return _class_metrics(predictions, by).select(
        *by, inline(concat("classes", summary_rows))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return three rows per group, one for each ``actual`` class, with review counts by predicted class."""
    rows = (
        struct(
            lit(actual).alias("actual"),
            lit(row_no).alias("row_no"),
            *(
                col(_confusion_column_name(actual, predicted)).alias(
                    f"as_{predicted.lower()}"
                )
                for predicted in CONFUSION_MATRIX_ORDER
            ),
        )
        for row_no, actual in enumerate(CONFUSION_MATRIX_ORDER, start=1)
    )
    return _confusion_counts(predictions, by).select(*by, inline(array(*rows)))


def topic_breakdown(wide_predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return one row per topic with its support and each model's accuracy and macro F1.

    ``wide_predictions`` has ``subject_tag``, ``gold_label`` and a prediction column named after each model.
    """
    predictions = wide_predictions.unpivot(
        ["subject_tag", "gold_label"], list(models), "model", "predicted"
    )
    pivot_cols = (
        F.max(when(col("model") == model, col(metric))).alias(f"{model}_{metric}")
        for model in models
        for metric in ("accuracy", "macro_f1")
    )
    metrics = summarise_metrics(per_topic(predictions), ["topic", "model"])
    return metrics.groupBy("topic").agg(F.max("support").alias("support"), *pivot_cols)


def chart_rows(
    overall: DataFrame, breakdown: DataFrame, display_names: dict[str, str]
) -> DataFrame:
    """Unpivot overall and per-topic model metrics into ``(chart, model_name, item, score)`` rows."""
    metric_cols = [col(metric).alias(label) for metric, label in CHART_METRICS.items()]
    model_cols = [col(f"{model}_macro_f1").alias(model) for model in display_names]
    overall_rows = overall.unpivot("model", metric_cols, "item", "score").withColumn(
        "chart", lit("overall")
    )
    topic_rows = breakdown.unpivot(
        col("topic").alias("item"), model_cols, "model", "score"
    )
    rows = overall_rows.unionByName(topic_rows.withColumn("chart", lit("topic")))
    renamed = rows.replace(display_names, subset="model").withColumnRenamed(
        "model", "model_name"
    )
    return renamed.select("chart", "model_name", "item", "score")


def pivot_predictions(predictions: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Pivot ``(review_id, model, predicted)`` to one row per review. ``aliases`` maps models to column names."""
    pivot_cols = (
        F.max(when(col("model") == model, col("predicted"))).alias(name)
        for model, name in aliases.items()
    )
    return (
        predictions.filter(col("model").isin(*aliases))
        .groupBy("review_id")
        .agg(*pivot_cols)
    )


def filter_misclassified(predictions: DataFrame) -> DataFrame:
    """Return the rows whose prediction differs from the gold label."""
    return predictions.filter(col("predicted") != col("gold_label"))


def misclassification_report(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return misclassified rows with analyst-facing column names."""
    return (
        filter_misclassified(predictions)
        .select(*by, "text", "gold_label", "predicted")
        .toDF(*by, "Text", "Actual", "Predicted")
    )


def _confusion_column_name(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = (
        expr(
            f"count_if(gold_label = '{actual}' AND predicted = '{predicted}') AS {_confusion_column_name(actual, predicted)}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    )
    return predictions.groupBy(*by).agg(count("*").alias("support"), *cells)


def _class_metrics(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``support``, ``accuracy`` and ``classes`` (metrics for each class in a group's labels or predictions)."""

    def build_metrics_sql(label: str) -> str:
        true_positives = _confusion_column_name(label, label)
        actual = " + ".join(_confusion_column_name(label, other) for other in CLASSES)
        predicted = " + ".join(
            _confusion_column_name(other, label) for other in CLASSES
        )
        return f"""CASE WHEN {actual} + {predicted} > 0 THEN struct(
            '{label}' AS entry,
            {true_positives} / greatest({predicted}, 1) AS prec,
            {true_positives} / greatest({actual}, 1) AS recall,
            2 * {true_positives} / ({actual} + {predicted}) AS f1,
            {actual} AS support) END"""

    return _confusion_counts(predictions, by).select(
        *by,
        "support",
        expr(
            f"try_divide({' + '.join(_confusion_column_name(label, label) for label in CLASSES)}, support) AS accuracy"
        ),
        expr(
            f"array_compact(array({', '.join(map(build_metrics_sql, CLASSES))})) AS classes"
        ),
    )


def _weighted_mean(metric: str) -> Column:
    return expr(
        f"try_divide(aggregate(classes, 0D, (total, one) -> total + one.{metric} * one.support), support)"
    )


def _macro_mean(metric: str) -> Column:
    return expr(
        f"try_divide(aggregate(classes, 0D, (total, one) -> total + one.{metric}), size(classes))"
    )
