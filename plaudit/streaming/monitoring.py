"""Incremental aggregates that handle late and updated rows: daily sentiment and monthly model accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from plaudit.cluster import broadcast_if_small, checkpoint, spread
from plaudit.functions.dates import utc_day, utc_month
from plaudit.operators import lexical, outside_scorer, topics
from plaudit.operators.lookups import key_range_filter
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder
from plaudit.sources.stored_table import StoredTable
from plaudit.streaming.runner import run_stream

_DAILY_SCHEMA = "review_day date, topic string, n_reviews bigint, n_negative bigint, n_neutral bigint, n_positive bigint"
_EVALUATION_SCHEMA = "review_id bigint, model string, scored_at timestamp, score_id bigint, is_right boolean"
_MONTHLY_SCHEMA = "model string, score_month date, support bigint, n_right bigint"


def stream_daily_topic_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain word-list sentiment counts by day and topic in the ``daily_sentiment`` table.

    Each batch adds its counts to the days its reviews were posted, no matter how late they arrive.
    """
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    lexicon = checkpoint(inputs.lexicon())
    daily = _daily_table(output)

    def aggregate_batch(reviews: DataFrame, batch_id: int) -> None:
        scored = lexical.word_list_scores(
            topics.with_subject_tag(spread(reviews, "review_id")), lexicon
        )
        daily.merge(lexical.sentiment_by_topic(scored, "review_day"), batch_id)

    day = utc_day(coalesce("posted_at", "landed_at")).alias("review_day")
    run_stream(
        inputs.stream("reviews").select("review_id", day, "text"),
        aggregate_batch,
        output,
        interval,
    )
    return daily.read()


def read_daily_sentiment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts written so far by :func:`stream_daily_topic_sentiment`."""
    return _daily_table(Folder(spark, output_dir)).read()


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain accuracy by model and month in the ``monthly_accuracy`` table.

    The ``verdicts`` table holds the latest evaluation for each labelled review and model. When a review is rescored,
    its previous evaluation is retracted from its month and the new one is added. The first run snapshots ``labels``,
    which is treated as static. Both tables are sorted by review ID, so a batch scans only the key ranges it needs.
    """
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    evaluations = StoredTable(
        output.subfolder("verdicts"),
        outside_scorer.latest_scorings,
        _EVALUATION_SCHEMA,
        "review_id",
    )
    monthly = _monthly_table(output)
    labels = _read_stored_labels(inputs, output)

    def aggregate_batch(scores: DataFrame, batch_id: int) -> None:
        latest_scores = checkpoint(
            outside_scorer.latest_scorings(outside_scorer.parse_scores(scores))
        )
        key_filter = key_range_filter(latest_scores, "review_id")
        updates = checkpoint(
            _evaluate_predictions(latest_scores, labels.filter(key_filter))
        )
        existing = checkpoint(
            evaluations.look_up(
                broadcast_if_small(updates.select("review_id", "model")), key_filter
            )
        )
        merged = outside_scorer.latest_scorings(existing.unionByName(updates))
        # Deltas are computed against the stored evaluations, so write them before updating that table.
        monthly.merge(
            _to_count_deltas(merged, +1).unionByName(_to_count_deltas(existing, -1)),
            batch_id,
        )
        evaluations.merge(updates, batch_id)

    run_stream(inputs.stream("model_scores"), aggregate_batch, output, interval)
    return read_monthly_accuracy(spark, output.root)


def read_monthly_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metrics written so far by :func:`stream_model_accuracy`."""
    monthly = _monthly_table(Folder(spark, output_dir)).read()
    return monthly.filter(col("support") > 0).withColumn(
        "accuracy", try_divide("n_right", "support")
    )


def _read_stored_labels(inputs: Inputs, output: Folder) -> DataFrame:
    if not output.has("labels/_SUCCESS"):
        output.write_table(
            "labels",
            inputs.labels()
            .repartitionByRange("review_id")
            .sortWithinPartitions("review_id"),
        )
    return output.read_table("labels", "review_id bigint, gold_label string")


def _evaluate_predictions(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compare predictions with gold labels. Small batches are broadcast to avoid shuffling the labels each time."""
    joined = labels.join(broadcast_if_small(predictions), "review_id")
    is_correct = col("predicted") == col("gold_label")
    return joined.select(
        "review_id", "model", "scored_at", "score_id", is_correct.alias("is_right")
    )


def _to_count_deltas(evaluations: DataFrame, sign: int) -> DataFrame:
    """Convert evaluations to signed deltas for the monthly counts, skipping rows without a valid score."""
    return evaluations.filter(isnotnull("is_right")).select(
        "model",
        utc_month("scored_at").alias("score_month"),
        lit(sign).alias("support"),
        (sign * col("is_right").cast("int")).alias("n_right"),
    )


def _daily_table(output: Folder) -> StoredTable:
    return _additive_table(
        output.subfolder("daily_sentiment"), _DAILY_SCHEMA, key=["review_day", "topic"]
    )


def _monthly_table(output: Folder) -> StoredTable:
    return _additive_table(
        output.subfolder("monthly_accuracy"),
        _MONTHLY_SCHEMA,
        key=["model", "score_month"],
    )


def _additive_table(folder: Folder, schema: str, key: Sequence[str]) -> StoredTable:
    """Return a stored table that merges batches by summing the counts for each key."""

    def sum_by_key(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in counts.columns if name not in key)
        )

    return StoredTable(folder, sum_by_key, schema)
