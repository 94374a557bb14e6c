"""Single-model training and tuning jobs. Models are fit on the training split only and predict all labelled reviews."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaudit.functions.labels import PROBABILITY_COLUMNS
from plaudit.models import tuning
from plaudit.models.base import Classifier, TrainingSet
from plaudit.models.bayes import MultinomialBayes, fit_gaussian_bayes
from plaudit.models.forests import ForestSetting
from plaudit.models.linear import (
    LANDMARKS,
    LogisticSetting,
    SvmSetting,
    cross_validate_linear,
    fit_logistic,
    fit_svm,
)
from plaudit.models.sentiment_model import SentimentModel
from plaudit.models.trees import predict_by_count_trees, predict_by_vector_tree
from plaudit.operators.embedding import Embedder
from plaudit.operators.splits import TRAIN, filter_split
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder

MODEL = "model"
Learner = Callable[[TrainingSet], Classifier]


def multinomial_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on term counts and return predictions with their posterior probabilities."""
    split = Inputs(spark, data_dir).holdout()
    predictions = MultinomialBayes.fit(filter_split(split, TRAIN)).predict(split)
    return predictions.select("review_id", "side", "predicted", "confidence")


def gaussian_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on mean word vectors and return predictions with their posterior probabilities."""
    training_set, embedded = _prepare_mean_vectors(Inputs(spark, data_dir))
    return (
        fit_gaussian_bayes(training_set)
        .predict(embedded)
        .select("review_id", "side", "predicted", "confidence")
    )


def count_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on term counts over the full vocabulary and return its predictions."""
    [predictions] = predict_by_count_trees([Inputs(spark, data_dir).holdout()])
    return predictions


def vector_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on mean word vectors and return its predictions."""
    return predict_by_vector_tree(*_prepare_mean_vectors(Inputs(spark, data_dir)))


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial logistic regression on IDF-weighted vectors and return predictions with class probabilities."""
    return _predict_from_weighted_means(Inputs(spark, data_dir), fit_logistic)


def kernel_svm_predictions(
    spark: SparkSession, data_dir: str, landmarks: int = LANDMARKS
) -> DataFrame:
    """Fit an RBF-kernel SVM on IDF-weighted vectors and return predictions with calibrated class probabilities.

    The model is fit on all training reviews; ``landmarks`` sets how many are used to approximate the kernel.
    """
    return _predict_from_weighted_means(
        Inputs(spark, data_dir), partial(fit_svm, landmarks=landmarks)
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, grid: Sequence[ForestSetting] | None = None
) -> DataFrame:
    """Cross-validate random forest configurations: two by default, or all 216 with ``grid=FOREST_GRID``."""
    return _run_grid_search(Inputs(spark, data_dir), tuning.FOREST, grid)


def tune_svm(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[SvmSetting] | None = None,
    landmarks: int = LANDMARKS,
) -> DataFrame:
    """Cross-validate SVM configurations: one per kernel by default, or all 35 with ``grid=SVM_GRID``.

    Each fold evaluates the calibrated classifier that a refit would export, using the given number of ``landmarks``.
    """
    model_family = replace(
        tuning.SVM, cross_validate=partial(cross_validate_linear, landmarks=landmarks)
    )
    return _run_grid_search(Inputs(spark, data_dir), model_family, grid)


def tune_logistic_regression(
    spark: SparkSession, data_dir: str, grid: Sequence[LogisticSetting] | None = None
) -> DataFrame:
    """Cross-validate the regularization strength of logistic regression."""
    return _run_grid_search(Inputs(spark, data_dir), tuning.LOGISTIC, grid)


def score_reviews_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all reviews, labelled or not, using only a saved model, and write the results to ``scored``."""
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    scored = load_or_train(inputs, output, model_dir).predict(inputs.texts())
    return output.write_table(
        "scored", scored.select("review_id", "sentiment", "confidence", "n_matched")
    )


def load_or_train(
    inputs: Inputs, output: Folder, model_dir: str | None
) -> SentimentModel:
    """Load the model from ``model_dir`` if given, otherwise the default model from the output folder.

    The default is a logistic regression, fit on the stratified training split and saved on the first run.
    """
    folder = Folder(inputs.spark, model_dir) if model_dir else output.subfolder(MODEL)
    if not model_dir and not SentimentModel.is_saved_in(folder):
        train_model(inputs.stratified(), inputs.vectors(), fit_logistic).save(folder)
    return SentimentModel.load(folder)


def train_model(
    split: DataFrame, vectors: DataFrame, fit_classifier: Learner
) -> SentimentModel:
    """Fit IDF weights and a classifier on the training split."""
    train_df = filter_split(split, TRAIN)
    embedder = Embedder.idf_weighted(train_df, vectors)
    return SentimentModel(
        embedder, fit_classifier(TrainingSet.embed(train_df, embedder))
    )


def prepare_search(
    split: DataFrame, vectors: DataFrame
) -> tuple[Embedder, TrainingSet]:
    """Fit IDF weights on the training split, then embed it and assign cross-validation folds."""
    train_df = filter_split(split, TRAIN)
    embedder = Embedder.idf_weighted(train_df, vectors)
    return embedder, TrainingSet.embed(train_df, embedder, in_folds=True)


def _prepare_mean_vectors(inputs: Inputs) -> tuple[TrainingSet, DataFrame]:
    split = inputs.holdout()
    embedder = Embedder.plain_mean(inputs.vectors())
    return TrainingSet.embed(filter_split(split, TRAIN), embedder), embedder.embed(
        split
    )


def _predict_from_weighted_means(inputs: Inputs, fit_classifier: Learner) -> DataFrame:
    split = inputs.stratified()
    predictions = train_model(split, inputs.vectors(), fit_classifier).predict(split)
    return predictions.select("review_id", "side", "predicted", *PROBABILITY_COLUMNS)


def _run_grid_search(
    inputs: Inputs, model_family: tuning.Family, grid: Sequence[tuning.Setting] | None
) -> DataFrame:
    _, training_set = prepare_search(inputs.stratified(), inputs.vectors())
    return model_family.search(training_set, grid).table(inputs.spark)
