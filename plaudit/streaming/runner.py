"""Helpers for writing a stream to a directory with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from plaudit.cluster import create_summary_df
from plaudit.sources.folders import Folder


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output: Folder,
    interval: str | None,
) -> None:
    """Pass each micro-batch and its ID to ``handle_batch``, which must be idempotent as the last batch may be replayed.

    With an ``interval`` such as '1 minute', the stream runs until stopped. Without one, it processes all available
    data and exits, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", output.path("checkpoint")
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchLog:
    """An append-only Parquet table partitioned by micro-batch ID. A replayed batch overwrites its own partition."""

    def __init__(self, output: Folder, name: str, schema: str):
        self._output = output
        self._name = name
        self._empty = create_summary_df(output.spark, [], schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._output.publish(
            f"{self._name}/batch={batch_id}",
            df.select(*self._empty.columns).write.parquet,
        )

    def read(self) -> DataFrame:
        if not self._output.has(self._name):
            return self._empty
        return (
            self._output.spark.read.schema(self._empty.schema)
            .parquet(self._output.path(self._name))
            .drop("batch")
        )
