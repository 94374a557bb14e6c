"""Deterministic, exactly sized train/test splits and cross-validation folds.

Reviews are ordered by the MD5 digest of their id, so results do not depend on a seed, row order or file layout. The
digest prefix divides that ordering into evenly sized blocks, so a large class is not processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    lit,
    md5,
    row_number,
    struct,
    substring,
    when,
)

from plaudit.functions.labels import CLASSES
from plaudit.operators.ordering import exclusive_running_sum, with_exclusive_running_sum

TRAIN, TEST = "train", "test"
TEST_SPLIT_DIVISOR = 5
NUM_FOLDS = 5
# Three hex digits give at most 4,096 blocks per class.
BLOCK_PREFIX_LENGTH = 3


def filter_labelled(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose ``gold_label`` is one of the three classes."""
    return reviews.filter(col("gold_label").isin(*CLASSES))


def filter_split(reviews: DataFrame, split_name: str) -> DataFrame:
    """Return the reviews in the given split (train or test)."""
    return reviews.filter(col("side") == split_name)


def holdout(reviews: DataFrame) -> DataFrame:
    """Add ``side`` to the labelled reviews: test for 20% of them, rounded up, and train for the rest."""
    return _assign_split(filter_labelled(reviews), strata=[])


def stratified(reviews: DataFrame) -> DataFrame:
    """Add ``side`` to the labelled reviews: test for 20% of each class, rounded up, and train for the rest."""
    return _assign_split(filter_labelled(reviews), strata=["gold_label"])


def with_folds(train: DataFrame) -> DataFrame:
    """Add a ``fold`` column, assigned round-robin within each class."""
    ranked = with_exclusive_running_sum(
        _assign_hash_blocks(train),
        "rank",
        lit(1),
        ["digest", "review_id"],
        ["gold_label"],
    )
    return ranked.select(
        *train.columns, (col("rank") % NUM_FOLDS).cast("int").alias("fold")
    )


def _digest(review_id: Column) -> Column:
    return md5(review_id.cast("string"))


def _sort_key(review_id: Column) -> Column:
    return struct(_digest(review_id).alias("digest"), review_id.alias("review_id"))


def _assign_hash_blocks(reviews: DataFrame) -> DataFrame:
    digest = _digest(col("review_id"))
    return reviews.withColumns(
        {"digest": digest, "block": substring(digest, 1, BLOCK_PREFIX_LENGTH)}
    )


def _assign_split(reviews: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Add ``side`` by comparing each sort key with its stratum's test cutoff, which avoids shuffling the reviews."""
    cutoff_key = lit(None)
    for cutoff in _find_test_cutoffs(reviews, strata).collect():
        in_stratum = col("gold_label") == cutoff.gold_label if strata else lit(True)
        cutoff_key = when(
            in_stratum, _sort_key(lit(cutoff.review_id).cast("bigint"))
        ).otherwise(cutoff_key)
    return reviews.withColumn(
        "side", when(_sort_key(col("review_id")) <= cutoff_key, TEST).otherwise(TRAIN)
    )


def _find_test_cutoffs(reviews: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return the last test review in each stratum. Only the block that contains it is sorted."""
    hashed_ids = _assign_hash_blocks(reviews.select("review_id", *strata))
    test_size = ceil(
        F.sum("count").over(Window.partitionBy(*strata)) / TEST_SPLIT_DIVISOR
    )
    cutoff_blocks = (
        hashed_ids.groupBy(*strata, "block")
        .count()
        .withColumn(
            "still_needed",
            test_size - exclusive_running_sum("count", strata, ["block"]),
        )
        .filter(col("still_needed").between(1, col("count")))
    )
    rank_in_block = row_number().over(
        Window.partitionBy(*strata, "block").orderBy("digest", "review_id")
    )
    return (
        hashed_ids.join(broadcast(cutoff_blocks), [*strata, "block"])
        .withColumn("place", rank_in_block)
        .filter(col("place") == col("still_needed"))
    )
