"""Tests for held-out model accuracy on the sample reviews and for training job outputs."""

from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plaudit.plans import training
from tests.support import assert_same_rows, collect_values


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def gold(data_dir) -> dict[int, str | None]:
    reviews = pq.read_table(f"{data_dir}/reviews.parquet")
    return dict(
        zip(reviews["review_id"].to_pylist(), reviews["gold_label"].to_pylist())
    )


@pytest.mark.parametrize(
    ("job", "test_floor", "train_floor"),
    [
        (training.count_tree_predictions, 0.65, 0.75),
        (training.vector_tree_predictions, 0.55, 0.8),
        (training.logistic_regression_predictions, 0.8, 0.8),
        (training.kernel_svm_predictions, 0.8, 0.8),
    ],
)
def test_held_out_accuracy_and_calibration(
    spark, data_dir, gold, job, test_floor, train_floor
):
    predictions_df = job(spark, data_dir)
    rows = predictions_df.collect()
    assert sorted(row.review_id for row in rows) == sorted(
        review_id for review_id in gold if gold[review_id]
    )
    test_rows, train_rows = (
        [row for row in rows if row.side == split] for split in ("test", "train")
    )
    test_accuracy = fmean(row.predicted == gold[row.review_id] for row in test_rows)
    assert test_accuracy >= test_floor
    assert (
        fmean(row.predicted == gold[row.review_id] for row in train_rows) >= train_floor
    )
    if "p_neutral" in predictions_df.columns:
        assert fmean(max(row[-3:]) for row in test_rows) == pytest.approx(
            test_accuracy, abs=0.1
        )


def test_held_out_reviews_do_not_leak_into_training(spark, samples, tables):
    sample_dir = samples / "sf0.001"
    before_df = training.logistic_regression_predictions(spark, str(sample_dir))
    test_ids = set(collect_values(before_df.filter("side = 'test'"), "review_id"))
    reviews = pq.read_table(sample_dir / "reviews.parquet")
    modified_rows = [
        row | {"text": "great slow"} if row["review_id"] in test_ids else row
        for row in reviews.to_pylist()
    ]
    tables.land("reviews", pa.Table.from_pylist(modified_rows, reviews.schema))
    tables.copy(sample_dir, "vector_lines")
    after_df = training.logistic_regression_predictions(spark, tables.path)
    assert_same_rows(
        after_df.filter("side = 'train'"), before_df.filter("side = 'train'")
    )
