"""Jobs that run pretrained classifiers and evaluate their stored scores against the gold labels."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from plaudit.cluster import checkpoint
from plaudit.functions.labels import PROBABILITY_COLUMNS, label_to_index
from plaudit.operators import lexical, metrics, outside_scorer, roc, topics
from plaudit.operators.outside_scorer import INPUT_LIMIT, Scorer
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder
from plaudit.sources.text_files import write_csv

# The two models compared by topic, mapped to their chart display names.
COMPARED_MODELS = {"compact": "Compact Model", "large": "Large Model"}
EXPORTED_MODELS = ("large", "compact", "polar")
SUPPLIED = "supplied"


def call_outside_scorer(
    spark: SparkSession,
    data_dir: str,
    load_scorer: Callable[[], Scorer] | None = None,
    input_limit: int = INPUT_LIMIT,
    output_dir: str | None = None,
    name: str = SUPPLIED,
) -> DataFrame:
    """Predict each review's label and class probabilities with a pretrained classifier via :func:`score_and_store`."""
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    return score_and_store(
        inputs.texts(), inputs, output, name, load_scorer, input_limit
    )


def score_and_store(
    reviews: DataFrame,
    inputs: Inputs,
    output: Folder,
    name: str,
    load_scorer: Callable[[], Scorer] | None,
    input_limit: int,
) -> DataFrame:
    """Score the reviews once and return the predictions, falling back to a word-count scorer if none is given.

    Raw scores are written to ``model_scores.parquet`` under the model ``name`` and can be reused as an input table.
    """
    texts = reviews.select("review_id", "text")
    if load_scorer:
        scored = outside_scorer.run_scorer(texts, load_scorer, input_limit)
    else:
        scored = outside_scorer.run_word_count_scorer(
            texts, inputs.lexicon(), input_limit
        )
    scored = checkpoint(scored.drop("text"))
    output.write_table(
        "model_scores.parquet", outside_scorer.to_model_scores(scored, name)
    )
    return outside_scorer.parse_scores(scored).select(
        "review_id", "predicted", *PROBABILITY_COLUMNS, "truncated"
    )


def top_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per review and model from the raw score lists, with probabilities in class order."""
    return Inputs(spark, data_dir).predictions()


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, weighted precision, recall and F1, and ROC AUC."""
    return roc.compare_models(_join_predictions_with_labels(Inputs(spark, data_dir)))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, plus accuracy and the macro and weighted averages."""
    return metrics.classification_report(
        _join_predictions_with_labels(Inputs(spark, data_dir)), ["model"]
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 3x3 confusion matrix of true versus predicted labels."""
    return metrics.confusion_matrix(
        _join_predictions_with_labels(Inputs(spark, data_dir)), ["model"]
    )


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per model and class."""
    return roc.class_areas(
        _join_predictions_with_labels(Inputs(spark, data_dir)), ["model"]
    )


def approx_roc_auc_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weighted ROC AUC per model and topic, using sketches that stay small regardless of input size."""
    inputs = Inputs(spark, data_dir)
    labelled_predictions = topics.per_topic(
        inputs.predictions().join(_load_tagged_labels(inputs), "review_id")
    )
    return roc.weighted_area(
        roc.sketched_class_areas(labelled_predictions, ["model", "topic"]),
        ["model", "topic"],
    )


def model_topic_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare two models by topic on the reviews that both scored, and write ``topic_breakdown``."""
    inputs = Inputs(spark, data_dir)
    breakdown = _compute_topic_breakdown(
        inputs.predictions(), _load_tagged_labels(inputs)
    )
    return Folder.for_output(spark, output_dir).write_csv("topic_breakdown", breakdown)


def metric_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall and per-topic metrics of two models in long format, using their display names."""
    inputs = Inputs(spark, data_dir)
    predictions = checkpoint(
        inputs.predictions().filter(col("model").isin(*COMPARED_MODELS))
    )
    overall = roc.compare_models(predictions.join(inputs.labels(), "review_id"))
    return metrics.chart_rows(
        overall,
        _compute_topic_breakdown(predictions, _load_tagged_labels(inputs)),
        COMPARED_MODELS,
    )


def misclassified_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return misclassified reviews with their text, and write them partitioned by model to ``errors/model=<name>``."""
    misclassified = checkpoint(
        metrics.filter_misclassified(
            _join_predictions_with_labels(Inputs(spark, data_dir), "text")
        )
    )
    report = metrics.misclassification_report(misclassified, ["model"])
    Folder.for_output(spark, output_dir).publish(
        "errors", partial(write_csv, report, partition_by="model")
    )
    return misclassified.select(
        "model",
        "review_id",
        "text",
        col("gold_label").alias("actual"),
        "predicted",
        array(*PROBABILITY_COLUMNS)[label_to_index(col("predicted"))].alias(
            "confidence"
        ),
    )


def export_wide_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled reviews to ``predictions`` with one column for the word-list scorer and one per model."""
    inputs = Inputs(spark, data_dir)
    reviews = topics.with_subject_tag(inputs.labelled_texts("source", "rating"))
    word_list_predictions = lexical.word_list_scores(
        reviews.select("review_id", "text"), inputs.lexicon()
    )
    model_predictions = metrics.pivot_predictions(
        inputs.predictions(), {name: f"pred_{name}" for name in EXPORTED_MODELS}
    )
    wide = (
        reviews.select(
            "review_id", "source", "rating", "text", "subject_tag", "gold_label"
        )
        .join(
            word_list_predictions.select(
                "review_id", col("sentiment").alias("pred_word_list")
            ),
            "review_id",
        )
        .join(model_predictions, "review_id", "left")
    )
    return Folder.for_output(spark, output_dir).write_csv("predictions", wide)


def _join_predictions_with_labels(inputs: Inputs, *columns: str) -> DataFrame:
    return inputs.predictions().join(inputs.labels(*columns), "review_id")


def _load_tagged_labels(inputs: Inputs) -> DataFrame:
    return topics.with_subject_tag(inputs.labelled_texts()).drop("text")


def _compute_topic_breakdown(
    predictions: DataFrame, tagged_labels: DataFrame
) -> DataFrame:
    paired = metrics.pivot_predictions(
        predictions, {name: name for name in COMPARED_MODELS}
    ).dropna()
    return metrics.topic_breakdown(
        paired.join(tagged_labels, "review_id"), list(COMPARED_MODELS)
    )
