"""Data profiling for collected reviews: null counts, lengths, ratings, previews and duplicate texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from plaudit.cluster import broadcast_if_small, checkpoint
from plaudit.functions.text import word_count

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of the approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def profile(
    reviews: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, the null count of each given column, and the mean and maximum word count."""
    return (
        reviews.withColumn("n_words", word_count("text"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_reviews"),
            *(count_if(isnull(column)).alias(f"null_{column}") for column in columns),
            avg("n_words").alias("mean_words"),
            F.max("n_words").alias("max_words"),
        )
    )


def value_counts(reviews: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the reviews for each non-null value of a column."""
    return (
        reviews.filter(col(column).isNotNull())
        .groupBy(*by, column)
        .agg(count("*").alias("n_reviews"))
    )


def value_proportions(reviews: DataFrame, column: str, by: str) -> DataFrame:
    """Return value counts per group, with each value's ``share`` of the group total."""
    group_total = F.sum("n_reviews").over(Window.partitionBy(by))
    return value_counts(reviews, column, [by]).withColumn(
        "share", col("n_reviews") / group_total
    )


def get_first_and_last_reviews(
    reviews: DataFrame, by: str, limit: int = 10
) -> DataFrame:
    """Return each group's first and last ``limit`` reviews by id, with ``edge`` (first or last) and ``place`` (rank).

    Only ids are ranked. Spark applies the limit in each task before the shuffle, so a huge group costs no more than
    a small one. The other columns are joined back for the selected rows only.
    """
    first_ids, last_ids = (
        reviews.select(
            lit(edge).alias("edge"),
            row_number().over(Window.partitionBy(by).orderBy(order)).alias("place"),
            "review_id",
        ).filter(col("place") <= limit)
        for edge, order in (("first", asc("review_id")), ("last", desc("review_id")))
    )
    return reviews.join(
        broadcast_if_small(checkpoint(first_ids.unionByName(last_ids))), "review_id"
    )


def deduplicate_by_text(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by exact text, keeping the lowest id and adding the number of ``copies``.

    Partial aggregation combines duplicates before the shuffle, so a very common text does not cause skew.
    """
    other_cols = [
        column for column in reviews.columns if column not in ("review_id", "text")
    ]
    return (
        reviews.groupBy("text")
        .agg(
            F.min(struct("review_id", *other_cols)).alias("first"),
            count("*").alias("copies"),
        )
        .select("first.*", "text", "copies")
    )


def estimate_length_quantiles(
    reviews: DataFrame, by: str, word_limit: int
) -> DataFrame:
    """Compute each group's approximate word count quantiles and its exact number of reviews over ``word_limit``."""
    stats = (
        reviews.withColumn("n_words", word_count("text"))
        .groupBy(by)
        .agg(
            count("*").alias("n_reviews"),
            count_if(col("n_words") > word_limit).alias("n_over_limit"),
            percentile_approx(
                "n_words", list(QUANTILES.values()), SKETCH_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {name: col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    return stats.withColumns(quantile_cols).drop("quantiles")
