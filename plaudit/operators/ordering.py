"""Running totals and ranks over a global ordering, without moving all rows to a single partition.

Rows are split into contiguous blocks. Each block is summed independently, and a running sum over the few block totals
gives each block's offset. A row's result is that offset plus its running total within the block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from plaudit.cluster import checkpoint


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows into roughly equal blocks and add a ``block`` id that increases with ``order``.

    The range boundaries are sampled, so the result is checkpointed to keep them from changing on recomputation.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def exclusive_running_sum(
    value: Column | str, groups: Sequence[str], order: Sequence[str]
) -> Column:
    """Sum ``value`` over the preceding rows in each group with a plain window. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group. ``block`` must increase with ``order``."""
    offsets = (
        df.groupBy(*groups, "block")
        .agg(F.sum(value).alias("block_total"))
        .select(
            *groups,
            "block",
            exclusive_running_sum("block_total", groups, ["block"]).alias("offset")
        )
    )
    return (
        df.withColumn(
            output_col, exclusive_running_sum(value, [*groups, "block"], order)
        )
        .join(offsets, [*groups, "block"])
        .withColumn(output_col, col(output_col) + col("offset"))
        .drop("block", "offset")
    )
