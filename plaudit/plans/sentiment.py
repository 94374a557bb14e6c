"""Sentiment scoring and reports based on word lists and word senses. No trained sentiment model is required."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, concat_ws, desc, row_number, sha2, unhex

from plaudit.cluster import checkpoint, spread
from plaudit.operators import lexical, metrics, pages, refining, topics
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder


def word_list_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with the opinion lexicon, flipping the polarity of words directly after a negation."""
    inputs = Inputs(spark, data_dir)
    return lexical.word_list_scores(inputs.texts(), inputs.lexicon())


def sense_score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review using each word's first sense for its most frequent part of speech."""
    inputs = Inputs(spark, data_dir)
    return lexical.sense_scores(inputs.texts(), inputs.word_strengths())


def sense_score_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sense scores with context-aware POS tags, so that 'a kind teller' is positive but 'this kind' is not."""
    inputs = Inputs(spark, data_dir)
    return inputs.sense_scorer(context_tags=True)(inputs.texts())


def lexical_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both lexical scorers against the gold labels, on raw text and under each cleaning scheme."""
    inputs = Inputs(spark, data_dir)
    predictions = lexical.lexical_predictions(
        inputs.labelled_in_all_schemes(), inputs.lexicon(), inputs.word_strengths()
    )
    return metrics.summarise_metrics(predictions, ["scheme", "model"]).drop("macro_f1")


def word_list_topic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate word-list sentiment on cleaned text against the gold labels for each topic."""
    inputs = Inputs(spark, data_dir)
    predictions = _clean_and_score(inputs.labelled_texts(), inputs).withColumnRenamed(
        "sentiment", "predicted"
    )
    return metrics.summarise_metrics(topics.per_topic(predictions), ["topic"]).select(
        "topic", "support", "accuracy", "macro_f1"
    )


def business_topic_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sentiment per business and topic, and flag each business's lowest-scoring topic.

    Each business's texts are deduplicated by SHA-256 digest after scoring, so the full text is never shuffled.
    """
    inputs = Inputs(spark, data_dir)
    reviews = (
        inputs.texts("business_id")
        .dropna(subset="text")
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    scored = (
        _clean_and_score(reviews, inputs)
        .select("business_id", "digest", "subject_tag", "sentiment")
        .distinct()
    )
    topic_rank_window = Window.partitionBy("business_id").orderBy(
        "net_sentiment", desc("n_reviews"), "topic"
    )
    return (
        lexical.sentiment_by_topic(scored, "business_id")
        .withColumn(
            "net_sentiment", (col("n_positive") - col("n_negative")) / col("n_reviews")
        )
        .withColumn("weakest", row_number().over(topic_rank_window) == 1)
    )


def top_opinion_words_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten positive and top ten negative phrases per topic, ranked by frequency."""
    inputs = Inputs(spark, data_dir)
    return lexical.top_opinion_phrases(
        topics.with_subject_tag(inputs.texts()), inputs.lexicon()
    )


def pages_to_topic_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``topic_sentiment`` report by source site and topic from fetched pages. No labels are required."""
    inputs = Inputs(spark, data_dir)
    deduplicated = pages.one_row_per_text(
        pages.extract_text_occurrences(inputs.parsed_pages())
    )
    reviews = deduplicated.select(
        concat_ws("-", "fetch_id", "entry_no").alias("review_id"),
        "source",
        "rating",
        "text",
    )
    preprocessed = inputs.refiner().refine(spread(checkpoint(reviews), "review_id"))
    mean_aggs = avg("score").alias("mean_score"), avg("rating").alias("mean_rating")
    report = lexical.sentiment_by_topic(
        lexical.word_list_scores(preprocessed, inputs.lexicon()), "source", *mean_aggs
    )
    return Folder.for_output(spark, output_dir).write_csv("topic_sentiment", report)


def _clean_and_score(reviews: DataFrame, inputs: Inputs) -> DataFrame:
    tagged = topics.with_subject_tag(refining.remove_noise(reviews))
    return lexical.word_list_scores(
        inputs.refiner().basic_clean(tagged), inputs.lexicon()
    )
