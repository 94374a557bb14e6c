"""Review annotation with an external service, such as a hosted language model."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, xxhash64

from plaudit.functions.text import WHITE_SPACE

# Minimum interval between the starts of consecutive calls in each task when a rate limit is set.
MIN_PAUSE_SECONDS = 1.0
_CALL_SCHEMA = "review_id bigint, prompt_version int, reply string, error_message string, replied_at timestamp"


@dataclass(frozen=True)
class Prompt:
    """An annotator instruction and the version under which its replies are stored."""

    version: int
    instruction: str


PROMPTS = (
    Prompt(
        1,
        "What is the sentiment of the following review? Reply with one word: Positive, Negative or Neutral.",
    ),
    Prompt(
        2,
        "How happy is the customer who wrote this review? Reply with one word: Positive, Negative or Neutral.",
    ),
)
# Takes a prompt and a review's text, and returns the raw reply or raises.
Annotator = Callable[[Prompt, str | None], str]


def keyword_annotator(prompt: Prompt, text: str | None) -> str:
    """Simulate an annotator for free dry runs by matching two keywords and mimicking a model's inconsistent output."""
    if not text or not text.strip(WHITE_SPACE):
        raise ValueError("There is no text to annotate.")
    positive_keyword, negative_keyword = (
        ("great", "slow") if prompt.version == 1 else ("friendly", "rude")
    )
    if positive_keyword in text.lower():
        return " POSITIVE."
    return "negative" if negative_keyword in text.lower() else "not positive"


def build_annotation_requests(
    reviews: DataFrame, prompts: Sequence[Prompt]
) -> DataFrame:
    """Return ``(review_id, prompt_version, text)`` for every combination of review and prompt."""
    versions = lit([prompt.version for prompt in prompts])
    return reviews.select(
        "review_id", explode(versions).alias("prompt_version"), "text"
    )


def run_annotator(
    pending_requests: DataFrame,
    annotator: Annotator,
    prompts: Sequence[Prompt],
    calls_per_minute: float | None = None,
    time_limit_seconds: float = math.inf,
) -> DataFrame:
    """Call the annotator once per request and return rows in the ``annotator_replies`` schema.

    Failed calls are recorded with their error and do not fail the job. The rate limit is split across a fixed number
    of tasks. A task stops after ``time_limit_seconds`` and leaves its remaining requests pending. Every evaluation of
    the result repeats the calls, so write it out before using it.
    """
    prompts_by_version = {prompt.version: prompt for prompt in prompts}
    call_interval = 0.0
    if calls_per_minute is not None:
        parallelism = pending_requests.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            1, min(parallelism, int(calls_per_minute * MIN_PAUSE_SECONDS / 60))
        )
        pending_requests = pending_requests.repartition(
            n_partitions, "review_id", "prompt_version"
        )
        call_interval = 60 * n_partitions / calls_per_minute

    def annotate(
        prompt_version: int, text: str | None
    ) -> tuple[str | None, str | None]:
        try:
            return annotator(prompts_by_version[prompt_version], text), None
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def annotate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task_start = last_call_start = time.monotonic()
        for batch in batches:
            rows = []
            for review_id, prompt_version, text in batch.itertuples(index=False):
                if call_interval:
                    time.sleep(
                        max(0.0, last_call_start + call_interval - time.monotonic())
                    )
                    last_call_start = time.monotonic()
                rows.append(
                    (
                        review_id,
                        prompt_version,
                        *annotate(prompt_version, text),
                        datetime.now(timezone.utc),
                    )
                )
                if time.monotonic() - task_start >= time_limit_seconds:
                    yield pd.DataFrame(rows)
                    return
            yield pd.DataFrame(rows)

    replies = pending_requests.select(
        "review_id", "prompt_version", "text"
    ).mapInPandas(annotate_partition, _CALL_SCHEMA)
    return replies.select(
        xxhash64("review_id", "prompt_version", "replied_at").alias("reply_id"), "*"
    )
