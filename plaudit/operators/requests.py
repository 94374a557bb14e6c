"""Deduplication and validation of raw scoring requests."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.markup import json_string_field
from plaudit.functions.text import trim

# HTTP status codes reported to callers for the three validation outcomes.
ACCEPTED, BLANK, MALFORMED = 200, 400, 422


def deduplicate_requests(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``request_id``.

    Duplicates can arrive arbitrarily late, so the state store retains every id, but no other columns.

    Streaming deduplication does no partial aggregation before its shuffle, so each Arrow batch is deduplicated
    map-side first. Otherwise a client stuck in a retry loop would overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        ["request_id"]
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a ``status``, with its decoded ``text`` if accepted or its raw ``body`` if rejected."""
    text = col("text")
    is_accepted = col("status") == ACCEPTED
    return (
        requests.withColumn(
            "text", with_pushdown_barrier(json_string_field(col("body"), "text"))
        )
        .withColumn(
            "status",
            when(text.isNull(), MALFORMED)
            .when(trim(text) == "", BLANK)
            .otherwise(ACCEPTED),
        )
        .select(
            "request_id",
            "status",
            when(is_accepted, text).alias("text"),
            when(~is_accepted, col("body")).alias("body"),
        )
    )


def filter_rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their body and status, for the error output."""
    return validated_requests.filter(col("status") != ACCEPTED).select(
        "request_id", "body", "status"
    )
