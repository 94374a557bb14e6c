"""Streaming request scoring. Responses are appended to ``answers``; rejected requests also go to ``refused``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from plaudit.cluster import checkpoint
from plaudit.operators import lexical, requests
from plaudit.plans.inputs import Inputs
from plaudit.plans.training import load_or_train
from plaudit.sources.folders import Folder
from plaudit.streaming.runner import BatchLog, run_stream


def serve_predictions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Respond to each request once with a saved model's sentiment and confidence. The model is loaded at startup."""
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    score = partial(load_or_train(inputs, output, model_dir).predict, key="request_id")
    return _serve_requests(
        inputs, output, score, "sentiment string, confidence double", interval
    )


def stream_word_list_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Respond to each request once with its word-list score and sentiment. No trained model is required."""
    inputs = Inputs(spark, data_dir)
    output = Folder.for_output(spark, output_dir)
    lexicon = checkpoint(inputs.lexicon())

    def score(accepted: DataFrame) -> DataFrame:
        return lexical.word_list_scores(accepted, lexicon).withColumn(
            "sentiment", lower("sentiment")
        )

    return _serve_requests(
        inputs, output, score, "score int, sentiment string", interval
    )


def _serve_requests(
    inputs: Inputs,
    output: Folder,
    score: Callable[[DataFrame], DataFrame],
    response_schema: str,
    interval: str | None,
) -> DataFrame:
    """Run the request stream, using ``score`` to add the ``response_schema`` columns to accepted requests."""
    responses = BatchLog(
        output, "answers", f"request_id bigint, status int, {response_schema}"
    )
    rejections = BatchLog(
        output, "refused", "request_id bigint, body string, status int"
    )

    def serve_batch(validated: DataFrame, batch_id: int) -> None:
        validated.persist()
        try:
            rejected = requests.filter_rejected_requests(validated)
            rejections.append(rejected.hint("rebalance"), batch_id)
            scored = score(
                validated.filter(col("status") == requests.ACCEPTED).drop("body")
            )
            responses.append(
                scored.unionByName(rejected, allowMissingColumns=True).hint(
                    "rebalance"
                ),
                batch_id,
            )
        finally:
            validated.unpersist()

    new_requests = requests.deduplicate_requests(
        inputs.stream("predict_requests").select("request_id", "body")
    )
    run_stream(requests.validate_requests(new_requests), serve_batch, output, interval)
    return responses.read()
