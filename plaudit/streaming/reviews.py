"""Streaming jobs that collect, preprocess and label reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from plaudit.cluster import broadcast_if_small, checkpoint, spread
from plaudit.operators import annotation, pages
from plaudit.operators.refining import Switches
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder
from plaudit.sources.stored_table import StoredTable
from plaudit.streaming.runner import BatchLog, run_stream

_PREPROCESSED_SCHEMA = (
    "review_id bigint, business_id bigint, rating int, text string, subject_tag string"
)
_OCCURRENCE_SCHEMA = (
    "fetch_id bigint, entry_no int, business_id bigint, source string, rating int, digest binary, "
    "last_seen_at timestamp"
)
_ANNOTATION_STRUCT = "struct<replied_at: timestamp, reply_id: bigint, label: string>"
_LABEL_SCHEMA = f"review_id bigint, answer_1 {_ANNOTATION_STRUCT}, answer_2 {_ANNOTATION_STRUCT}, last_call_at timestamp"


def stream_collect_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Merge reviews from incoming pages into the ``reviews`` table, deduplicating by text.

    Each text is appended once, when its digest is new. Its first and last occurrences, which later pages may update,
    are stored separately by digest. The table is the job's only state, so deduplication has no time limit.
    """
    output = Folder.for_output(spark, output_dir)
    texts, occurrences = _collected_tables(output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if occurrences.has_merged(batch_id):
            return
        updates = checkpoint(
            pages.one_row_per_text(batch_df).withColumn(
                "digest", unhex(sha2("text", 256))
            )
        )
        existing = occurrences.look_up(broadcast_if_small(updates.select("digest")))
        # The occurrences table determines which texts are new, so it must be updated last.
        texts.append(updates.join(existing, "digest", "left_anti"), batch_id)
        occurrences.merge(updates.drop("text"), batch_id)

    parsed_pages = pages.parse_pages(Inputs(spark, data_dir).stream("review_pages"))
    run_stream(
        pages.extract_text_occurrences(parsed_pages), merge_batch, output, interval
    )
    return read_collected_reviews(spark, output.root)


def read_collected_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reviews written so far by :func:`stream_collect_reviews`."""
    texts, occurrences = _collected_tables(Folder(spark, output_dir))
    first_seen_cols = ["fetch_id", "entry_no", "business_id", "source", "rating"]
    return (
        occurrences.read()
        .join(texts.read(), "digest")
        .select(*first_seen_cols, "text", "last_seen_at")
    )


def stream_refine_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean, tag and lemmatize incoming reviews without spelling correction, and append them to ``refined``."""
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    preprocessor = inputs.refiner()
    sink = BatchLog(output, "refined", _PREPROCESSED_SCHEMA)

    def preprocess_batch(reviews: DataFrame, batch_id: int) -> None:
        sink.append(
            preprocessor.refine(spread(reviews, "review_id"), Switches(spelling=False)),
            batch_id,
        )

    review_stream = inputs.stream("reviews").select(
        "review_id", "business_id", "rating", "text"
    )
    run_stream(review_stream, preprocess_batch, output, interval)
    return sink.read()


def stream_label_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert annotator replies into the ``labels`` table to maintain each review's two labels and ground truth.

    Each label is stored with its reply timestamp, so failed calls and late-arriving older replies do not overwrite it.
    """
    output = Folder.for_output(spark, output_dir)
    annotations = annotation.answers(
        Inputs(spark, data_dir).stream("annotator_replies")
    )
    run_stream(annotations, _label_table(output).merge, output, interval)
    return read_current_labels(spark, output.root)


def read_current_labels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the labels written so far by :func:`stream_label_upserts`."""
    return annotation.votes_from(_label_table(Folder(spark, output_dir)).read()).select(
        "review_id",
        *annotation.VOTE_COLUMNS,
        "ground_truth",
        (col("failed_prompts") == 0).alias("complete"),
        "last_call_at",
    )


def _collected_tables(output: Folder) -> tuple[BatchLog, StoredTable]:
    folder = output.subfolder("reviews")
    deduplicate = partial(pages.one_row_per_text, text="digest")
    occurrences = StoredTable(
        folder.subfolder("sightings"), deduplicate, _OCCURRENCE_SCHEMA
    )
    return BatchLog(folder, "texts", "digest binary, text string"), occurrences


def _label_table(output: Folder) -> StoredTable:
    return StoredTable(
        output.subfolder("labels"), annotation.latest_answers, _LABEL_SCHEMA
    )
