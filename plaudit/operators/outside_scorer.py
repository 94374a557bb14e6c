"""Batch inference on reviews with a pretrained classifier, and parsing of the labels and scores it returns."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    current_timestamp,
    expr,
    greatest,
    initcap,
    isnotnull,
    lit,
    pandas_udf,
    size,
    struct,
    xxhash64,
)

from plaudit.cluster import collect_if_small
from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.labels import CLASSES, PROBABILITY_COLUMNS
from plaudit.functions.text import split_words
from plaudit.operators.lexical import word_list_scores

# Maximum sequence length of common transformer models, in tokens.
INPUT_LIMIT = 512
# Takes a batch of texts and returns, for each, a list of {"label": ..., "score": ...}.
Scorer = Callable[[list[str]], list[list[dict]]]
# Drops null and NaN scores and builds structs that compare by score, with earlier entries ranking higher on ties.
_VALID_SCORES_EXPR = """
    transform(
        filter(scores, entry -> entry.score IS NOT NULL AND NOT isnan(entry.score)),
        (entry, place) -> struct(entry.score AS score, -place AS earliness, lower(entry.label) AS label))
"""


def run_word_count_scorer(
    reviews: DataFrame, lexicon: DataFrame, max_tokens: int = INPUT_LIMIT
) -> DataFrame:
    """Call :func:`run_scorer` with a stub model for dry runs that scores each class by its share of opinion words.

    Falls back to a join, with the same result, if the lexicon is too large to broadcast.
    """
    rows = collect_if_small(lexicon.select("term", "polarity"))
    if rows is None:
        return _count_words_by_join(reviews, lexicon, max_tokens)
    polarities = dict(zip(rows["term"].to_pylist(), rows["polarity"].to_pylist()))
    broadcast_polarities = lexicon.sparkSession.sparkContext.broadcast(polarities)

    def score_text(text: str) -> list[dict]:
        word_polarities = list(map(broadcast_polarities.value.get, text.split(" ")))
        counts = {
            "neutral": 1,
            "positive": word_polarities.count(1),
            "negative": word_polarities.count(-1),
        }
        total = sum(counts.values())
        return [
            {"label": label, "score": count / total}
            for label, count in counts.items()
            if count
        ]

    def load_scorer() -> Scorer:
        return lambda texts: [score_text(text) for text in texts]

    return run_scorer(reviews, load_scorer, max_tokens)


def run_scorer(
    reviews: DataFrame, load_scorer: Callable[[], Scorer], max_tokens: int = INPUT_LIMIT
) -> DataFrame:
    """Add the scorer's raw ``scores`` and a ``truncated`` flag for texts longer than ``max_tokens``.

    ``load_scorer`` runs once per task, so large models are loaded directly on the executors.
    """

    @pandas_udf("array<struct<label: string, score: double>>")
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = load_scorer()
        for texts in batches:
            yield pd.Series(scorer(texts.tolist()))

    return reviews.withColumn("tokens", split_words("text")).select(
        *reviews.columns,
        score_batches(array_join(F.slice("tokens", 1, max_tokens), " ")).alias(
            "scores"
        ),
        (size("tokens") > max_tokens).alias("truncated"),
    )


def to_model_scores(scored: DataFrame, model: str) -> DataFrame:
    """Convert scorer output to the ``model_scores`` schema so it can be stored and evaluated like any other model's."""
    scores = scored.select(
        "review_id",
        lit(model).alias("model"),
        "scores",
        current_timestamp().alias("scored_at"),
    )
    return scores.select(
        xxhash64("review_id", "model", "scored_at").alias("score_id"), "*"
    )


def parse_scores(scored: DataFrame) -> DataFrame:
    """Replace ``scores`` with ``predicted`` and one probability column per class, using 0 for missing classes.

    Labels are case-insensitive, null and NaN scores are ignored, and duplicate labels keep their last entry. The
    prediction is the highest-scoring label, the first listed on a tie, or null if there is no valid entry.
    """
    last_entries = {
        column: expr(
            f"try_element_at(filter(entries, entry -> entry.label = '{label.lower()}'), -1)"
        )
        for column, label in zip(PROBABILITY_COLUMNS, CLASSES)
    }
    return (
        scored.withColumn("entries", expr(_VALID_SCORES_EXPR))
        .withColumns(last_entries)
        .withColumn(
            "predicted",
            with_pushdown_barrier(initcap(greatest(*PROBABILITY_COLUMNS)["label"])),
        )
        .select(
            *(column for column in scored.columns if column != "scores"),
            "predicted",
            *(
                coalesce(f"{column}.score", lit(0.0)).alias(column)
                for column in PROBABILITY_COLUMNS
            ),
        )
    )


def latest_scorings(rows: DataFrame) -> DataFrame:
    """Return the latest row for each review and model. Can be reapplied to already deduplicated rows."""
    order_cols = ["scored_at", "score_id"]
    value_cols = [
        column
        for column in rows.columns
        if column not in ("review_id", "model", *order_cols)
    ]
    latest = rows.groupBy("review_id", "model").agg(
        F.max(struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest.select("review_id", "model", "latest.*").select(*rows.columns)


def get_latest_predictions(model_scores: DataFrame) -> DataFrame:
    """Return the latest prediction for each review and model, omitting pairs whose latest row has no valid entry."""
    latest = latest_scorings(parse_scores(model_scores)).where(isnotnull("predicted"))
    return latest.select("review_id", "model", "predicted", *PROBABILITY_COLUMNS)


def _count_words_by_join(
    reviews: DataFrame, lexicon: DataFrame, max_tokens: int
) -> DataFrame:
    truncated_reviews = reviews.withColumn("tokens", split_words("text")).select(
        "review_id",
        array_join(F.slice("tokens", 1, max_tokens), " ").alias("text"),
        (size("tokens") > max_tokens).alias("truncated"),
    )
    counts = {
        "neutral": "1",
        "positive": "(n_hits + score) / 2",
        "negative": "(n_hits - score) / 2",
    }
    entries = ", ".join(
        f"struct('{label}' AS label, {n} / (n_hits + 1) AS score)"
        for label, n in counts.items()
    )
    scores_expr = f"filter(array({entries}), entry -> entry.score > 0) AS scores"
    scored = word_list_scores(truncated_reviews, lexicon, negations=()).selectExpr(
        "review_id", scores_expr, "truncated"
    )
    return reviews.join(scored, "review_id")
