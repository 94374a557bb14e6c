"""Tests for external scorers, classification metrics and ROC AUC."""

import random

import pytest

from plaudit.cluster import create_summary_df
from plaudit.operators import metrics
from plaudit.plans import evaluation, evaluation_sql
from tests.support import assert_same_rows, read_csv_rows, collect_rows, run_sql

LABELLED_PREDICTIONS_SCHEMA = "model string, gold_label string, p_negative double, p_neutral double, p_positive double"


def test_custom_scorer_input_is_truncated_to_limit(spark, tables):
    tables.add("reviews", "text", ["One  TWO three", "one two", None])

    def load_scorer():
        return lambda texts: [
            [{"label": "POSITIVE", "score": len(text) / 10}] if text else []
            for text in texts
        ]

    assert collect_rows(
        evaluation.call_outside_scorer(spark, tables.path, load_scorer, input_limit=2)
    ) == [
        (1, "Positive", 0, 0, 0.7, True),
        (2, "Positive", 0, 0, 0.7, False),
        (3, None, 0, 0, 0, False),
    ]


def test_macro_average_includes_predicted_class_with_zero_support(spark):
    label_pairs = [("Positive", "Positive")] * 2 + [
        ("Positive", "Neutral"),
        ("Negative", "Positive"),
    ]
    report_df = metrics.classification_report(
        create_summary_df(spark, label_pairs, "gold_label string, predicted string")
    )
    assert {
        entry: metric_values for entry, *metric_values in collect_rows(report_df)
    } == {
        "Negative": [0, 0, 0, 1],
        "Neutral": [0, 0, 0, 0],
        "Positive": pytest.approx([2 / 3, 2 / 3, 2 / 3, 3]),
        "accuracy": [None, None, 0.5, 4],
        "macro avg": pytest.approx([2 / 9, 2 / 9, 2 / 9, 4]),
        "weighted avg": pytest.approx([0.5, 0.5, 0.5, 4]),
    }


def test_approx_roc_auc_by_topic_is_close_to_exact(spark, awkward):
    exact_auc = run_sql(evaluation_sql.EXACT_ROC_AUC_BY_TOPIC, awkward)
    assert exact_auc["roc_auc"].null_count > 0
    assert_same_rows(
        evaluation.approx_roc_auc_by_topic(spark, str(awkward)),
        exact_auc,
        tolerance=0.003,
    )


def test_misclassified_reviews_are_partitioned_by_model(spark, tables, output):
    tables.add(
        "reviews", "text gold_label", [("so, so", "Neutral"), ("fine", "Positive")]
    )
    positive_scores = [("positive", 0.8)]
    score_rows = [
        (1, "large", positive_scores),
        (2, "large", positive_scores),
        (2, "small", positive_scores),
    ]
    tables.add("model_scores", "review_id model scores", score_rows)
    misclassified_df = evaluation.misclassified_reviews(spark, tables.path, str(output))
    assert collect_rows(misclassified_df) == [
        ("large", 1, "so, so", "Neutral", "Positive", 0.8)
    ]
    [csv_row] = read_csv_rows(output / "errors" / "model=large")
    assert csv_row == {"Text": "so, so", "Actual": "Neutral", "Predicted": "Positive"}
