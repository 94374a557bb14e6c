"""Feature engineering jobs: term counts, text embeddings, train/test splits and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import splits, vocabulary
from plaudit.operators.embedding import Embedder, vector_coverage
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and smoothed inverse document frequency (IDF)."""
    return vocabulary.inverse_document_frequencies(Inputs(spark, data_dir).texts())


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse term count matrix with one row per review and term, indexing the vocabulary alphabetically."""
    return vocabulary.build_indexed_term_counts(Inputs(spark, data_dir).texts())


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly vocabulary growth, used to size count features and decide when to refit IDF."""
    return vocabulary.estimate_vocabulary_growth(
        Inputs(spark, data_dir).texts("landed_at")
    )


def mean_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review as the mean of its word vectors."""
    inputs = Inputs(spark, data_dir)
    return (
        Embedder.plain_mean(inputs.vectors())
        .embed(inputs.texts())
        .select("review_id", "n_matched", "vector")
    )


def idf_weighted_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review as the IDF-weighted mean of its word vectors."""
    inputs = Inputs(spark, data_dir)
    reviews = inputs.texts()
    return Embedder.idf_weighted(reviews, inputs.vectors()).embed(reviews).drop("text")


def vector_coverage_by_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-vector coverage of the labelled text under each cleaning scheme."""
    inputs = Inputs(spark, data_dir)
    return vector_coverage(
        inputs.labelled_in_all_schemes(), inputs.vectors(), by=["scheme"]
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 train/test split of the labelled reviews used by all baseline experiments."""
    return splits.holdout(Inputs(spark, data_dir).labels())


def stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 split, stratified by class, to ``split`` so downstream stages share a test set."""
    assignments = splits.stratified(Inputs(spark, data_dir).labels())
    return Folder.for_output(spark, output_dir).write_table("split", assignments)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the training set of the stratified split into five stratified folds."""
    train = splits.filter_split(
        splits.stratified(Inputs(spark, data_dir).labels()), splits.TRAIN
    )
    return splits.with_folds(train.drop("side"))
