"""Helpers for materialized intermediate tables, per-worker state, and skew-tolerant joins."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from plaudit.sources.folders import Folder


class WorkerSingleton:
    """An object built lazily from plain broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[Any], Any], source: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Any:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning. It also resets Spark's size estimate, which iterative self-joins
    would otherwise square on every iteration until planning takes longer than execution.
    """
    path = Folder.for_output(df.sparkSession, None).path("rows")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def row_key() -> Column:
    """Build a composite ``key`` of id and text hash, which distinguishes documents with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def sample_by_hash(df: DataFrame, unique_key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes. Pre-filtering keeps the shuffle small at any input size."""
    scaled_hash = xxhash64(unique_key) / 2.0**64 + 0.5
    return (
        df.filter(scaled_hash <= (2 * size + 100) / max(df.count(), 1))
        .orderBy(scaled_hash, unique_key)
        .limit(size)
    )


def look_up(df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key. Scans ``df`` twice.

    Rows are salted by ``spread_by`` to handle skew, and each lookup row is replicated only to the salts its key uses.
    """
    salted_df = df.withColumn("salt", _salt(df, spread_by))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], "left").drop("salt")


def with_group_minimum(
    df: DataFrame, output_col: str, value_col: str, key: str, spread_by: str
) -> DataFrame:
    """Add ``output_col`` with the minimum of ``value_col`` for each non-null key. Scans ``df`` twice.

    Groups are pre-aggregated by salt, so each window partition holds only one row per salt.
    """
    salted_df = df.withColumn("salt", _salt(df, spread_by))
    partial_mins = salted_df.groupBy(key, "salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(group_mins, [key, "salt"]).drop("salt")


def _salt(df: DataFrame, column: str) -> Column:
    return pmod(xxhash64(column), lit(get_shuffle_partitions(df.sparkSession)))
