"""Jobs that load lexical resources, profile reviews and validate prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from plaudit.cluster import checkpoint
from plaudit.operators import profiling, requests, word_tables
from plaudit.operators.outside_scorer import INPUT_LIMIT
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder


def load_opinion_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load positive and negative words from ``opinion_lines`` or two Latin-1 files into one polarity table."""
    return Inputs(spark, data_dir).lexicon()


def load_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load word vectors from ``vector_lines`` or a text file, writing invalid lines to ``rejected_lines``."""
    parsed = word_tables.parse_vector_lines(
        Inputs(spark, data_dir).spread("vector_lines")
    )
    parsed = checkpoint(parsed.withColumn("line", when(isnull("vector"), col("line"))))
    rejected = parsed.filter(isnull("vector")).select("line_no", "line")
    Folder.for_output(spark, output_dir).write_table(
        "rejected_lines", rejected.hint("rebalance")
    )
    return word_tables.get_last_valid_vectors(parsed)


def validate_predict_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's status and decoded text, writing malformed and blank requests to ``refused``."""
    validated = requests.validate_requests(
        Inputs(spark, data_dir).spread("predict_requests")
    )
    validated = checkpoint(validated.distinct())
    Folder.for_output(spark, output_dir).write_table(
        "refused", requests.filter_rejected_requests(validated).hint("rebalance")
    )
    return validated.select("request_id", "status", "text")


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review counts, null counts and text length statistics per business."""
    nullable_columns = ["source", "rating", "text", "gold_label", "posted_at"]
    return profiling.profile(
        Inputs(spark, data_dir).spread("reviews"), nullable_columns, by=["business_id"]
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each business's reviews by star rating."""
    return profiling.value_proportions(
        Inputs(spark, data_dir).read("reviews"), "rating", by="business_id"
    )


def first_and_last_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last ten reviews per business for manual inspection."""
    head_and_tail = profiling.get_first_and_last_reviews(
        Inputs(spark, data_dir).read("reviews"), by="business_id"
    )
    return head_and_tail.select(
        "business_id", "edge", "place", "review_id", "rating", "text"
    )


def dedupe_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by exact text, returning the first review and the occurrence count for each text."""
    columns = ["review_id", "business_id", "source", "rating", "text"]
    return profiling.deduplicate_by_text(
        Inputs(spark, data_dir).read("reviews").select(*columns)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles per business and count the reviews a pretrained model would truncate."""
    return profiling.estimate_length_quantiles(
        Inputs(spark, data_dir).texts("business_id"), "business_id", INPUT_LIMIT
    )
