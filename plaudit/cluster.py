"""Spark execution utilities: reliable checkpoints, size-checked broadcasts and concurrent actions."""

import tempfile
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.plaudit.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
# Hash table overhead per entry, excluding the data itself.
ROW_OVERHEAD_BYTES = 200
MAX_CONCURRENT_ACTIONS = 10

Result = TypeVar("Result")
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without that setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plaudit-"))
    return configured_dir or sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spread(scan_df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores; otherwise return it unchanged."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(scan_df, *unique_key)
        if scan_df.rdd.getNumPartitions() < parallelism
        else scan_df
    )


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition across all cores for compute-heavy work on small data, which Spark would run in too few tasks.

    Partitioning by a unique key avoids a later shuffle on that key. Without a key, partitioning is round-robin,
    which also distributes duplicate rows.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *unique_key)


def get_broadcast_limit_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_broadcast_limit_rows(spark: SparkSession) -> int:
    """Estimate how many narrow rows fit within the broadcast limit."""
    return get_broadcast_limit_bytes(spark) // (2 * ROW_OVERHEAD_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    """Scan the DataFrame to estimate its size and return whether it fits within the broadcast limit."""
    row_size_sql = " + ".join(
        [
            f"{ROW_OVERHEAD_BYTES}L",
            *(f"coalesce({_field_size_sql(field)}, 0)" for field in df.schema),
        ]
    )
    return (
        df.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    ) <= get_broadcast_limit_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame fits, else a sort-merge join, where Spark can split skewed partitions."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it exceeds the broadcast limit."""
    return df.toArrow() if is_broadcastable(df) else None


def collect_small_table(df: DataFrame, description: str) -> pa.Table:
    """Collect a table that is expected to be small. Raise ValueError before collecting if it is too large."""
    table = collect_if_small(df)
    if table is None:
        raise ValueError(
            f"The {description} is larger than {BROADCAST_LIMIT_SETTING} allows."
        )
    return table


def create_summary_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame that preserves row order and is written as one file."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct).coalesce(1)


def run_concurrently(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent actions concurrently so that their short stages keep the cluster fully utilized.

    If an action fails, those that have not started are cancelled.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(1, min(max_workers, MAX_CONCURRENT_ACTIONS))) as pool:
        return list(pool.map(lambda target: target(), targets))


def _field_size_sql(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return f"octet_length(`{field.name}`)"
    if isinstance(data_type, AtomicType):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, FloatType
    ):
        return f"4 * array_size(`{field.name}`)"
    return f"octet_length(to_json(`{field.name}`))"
