"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from plaudit.sources.stored_table import StoredTable
from plaudit.sources.tables import SCHEMAS
from plaudit.streaming import final_tables_sql, monitoring, reviews, serving
from plaudit.streaming.runner import BatchLog
from tests.support import assert_same_rows, timestamp_at_day, collect_rows, run_sql

READERS = {
    reviews.stream_collect_reviews: reviews.read_collected_reviews,
    reviews.stream_label_upserts: reviews.read_current_labels,
    monitoring.stream_daily_topic_sentiment: monitoring.read_daily_sentiment,
    monitoring.stream_model_accuracy: monitoring.read_monthly_accuracy,
}


@pytest.fixture
def run_in_instalments(spark, awkward, tables, output, monkeypatch):
    """Stream the input in two random halves, inject a failure right after a write in the second, then restart."""

    def inject_failure_after(write_fn):
        def write_and_fail(*args):
            write_fn(*args)
            raise InterruptedError

        return write_and_fail

    def run(job, source_table: str):
        tables.copy(awkward, *(name for name in SCHEMAS if name != source_table))
        rows = pq.read_table(awkward / f"{source_table}.parquet")
        first_indices, second_indices = np.array_split(
            np.random.default_rng(10).permutation(len(rows)), 2
        )
        tables.land(source_table, rows.take(first_indices))
        job(spark, tables.path, str(output))
        tables.land(source_table, rows.take(second_indices))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoredTable, "merge", inject_failure_after(StoredTable.merge))
            patch.setattr(BatchLog, "append", inject_failure_after(BatchLog.append))
            job(spark, tables.path, str(output))
        return job(spark, tables.path, str(output))

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (
            reviews.stream_collect_reviews,
            "review_pages",
            final_tables_sql.COLLECTED_REVIEWS_LAST_SEEN,
        ),
        (
            reviews.stream_refine_reviews,
            "reviews",
            final_tables_sql.REVIEWS_PREPROCESSED_WITHOUT_SPELLING,
        ),
        (
            reviews.stream_label_upserts,
            "annotator_replies",
            final_tables_sql.CURRENT_LABELS,
        ),
        (
            serving.stream_word_list_scoring,
            "predict_requests",
            final_tables_sql.WORD_LIST_RESPONSES,
        ),
        (
            monitoring.stream_daily_topic_sentiment,
            "reviews",
            final_tables_sql.DAILY_TOPIC_SENTIMENT,
        ),
        (
            monitoring.stream_model_accuracy,
            "model_scores",
            final_tables_sql.MONTHLY_MODEL_ACCURACY,
        ),
    ],
    ids=["collect", "refine", "labels", "word_list", "daily", "accuracy"],
)
def test_restarted_stream_matches_batch_result(
    spark, run_in_instalments, awkward, output, job, streamed, sql
):
    expected = run_sql(sql, awkward)
    assert_same_rows(run_in_instalments(job, streamed), expected)
    if job in READERS:
        assert_same_rows(READERS[job](spark, str(output)), expected)
    if job is reviews.stream_collect_reviews:
        stored_texts = pq.read_table(output / "reviews" / "texts")
        assert sorted(stored_texts["text"].to_pylist()) == sorted(
            expected["text"].to_pylist()
        )


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tables, output
):
    tables.add("annotator_replies", "reply_id review_id reply", [(1, 1, "negative")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reviews.stream_label_upserts,
            spark,
            tables.path,
            str(output),
            "100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            tables.add(
                "annotator_replies", "reply_id review_id reply", [(2, 1, "positive")]
            )
            while (
                query.isActive
                and not (output / "checkpoint" / "commits" / "1").exists()
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert collect_rows(future.result(), "review_id", "ground_truth") == [
        (1, "Positive")
    ]


def test_newer_score_retracts_prediction_from_earlier_month(spark, tables, output):
    tables.add("reviews", "gold_label", ["Positive"])

    def ingest_and_get_accuracy(
        score_id: int, day: int, scores: list | None
    ) -> list[tuple]:
        tables.add(
            "model_scores",
            "score_id review_id scored_at scores",
            [(score_id, 1, timestamp_at_day(day), scores)],
        )
        monthly_accuracy = collect_rows(
            monitoring.stream_model_accuracy(spark, tables.path, str(output)),
            "score_month",
            "accuracy",
        )
        return [(month.month, accuracy) for month, accuracy in monthly_accuracy]

    assert ingest_and_get_accuracy(1, 5, [("positive", 1.0)]) == [(1, 1.0)]
    assert ingest_and_get_accuracy(2, 40, [("negative", 1.0)]) == [(2, 0.0)]
    assert ingest_and_get_accuracy(3, 70, None) == []
    assert ingest_and_get_accuracy(4, 6, [("positive", 1.0)]) == []
