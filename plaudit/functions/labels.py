"""The three sentiment classes and helpers for deriving labels from replies, scores and probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    when,
)

from plaudit.functions.text import trim

NEGATIVE = "Negative"
NEUTRAL = "Neutral"
POSITIVE = "Positive"
# Class indices, probability arrays and tie-breaking all follow this order.
CLASSES = (NEGATIVE, NEUTRAL, POSITIVE)
COUNT_COLUMNS = tuple(f"n_{name.lower()}" for name in CLASSES)
PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in CLASSES)


def label_to_index(label: Column) -> Column:
    """Return the class index of a label: 0 for Negative, 1 for Neutral and 2 for Positive."""
    return (array_position(lit(list(CLASSES)), label) - 1).cast("int")


def index_to_label(index: Column) -> Column:
    """Return the label for a class index."""
    return get(lit(list(CLASSES)), index.cast("int"))


def argmax_label(scores: Column | str) -> Column:
    """Return the label with the highest of three scores given in class order. Ties resolve to the first class."""
    return index_to_label(array_position(scores, array_max(scores)) - 1)


def label_counts(label_column: str) -> list[Column]:
    """Build the ``n_negative``, ``n_neutral`` and ``n_positive`` aggregates for a label column."""
    return [
        expr(f"count_if(`{label_column}` = '{name}') AS {alias}")
        for name, alias in zip(CLASSES, COUNT_COLUMNS)
    ]


def probability_columns(probabilities: str) -> list[Column]:
    """Expand an array in class order into the columns ``p_negative``, ``p_neutral`` and ``p_positive``."""
    return [
        col(probabilities)[index].alias(name)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    ]


def label_by_sign(score: Column) -> Column:
    """Return Positive for scores above 0, Negative for scores below 0 and Neutral otherwise."""
    return when(score > 0, POSITIVE).when(score < 0, NEGATIVE).otherwise(NEUTRAL)


def parse_reply_label(reply: Column | str) -> Column:
    """Return the class name that a free-form reply starts with, ignoring case, or null if there is none."""
    normalized_reply = lower(trim(reply))
    return coalesce(
        *(when(normalized_reply.startswith(name.lower()), name) for name in CLASSES)
    )


def reply_label_or_neutral(reply: Column | str) -> Column:
    """Parse the label from a reply, defaulting to Neutral for failed or unparseable replies."""
    return coalesce(parse_reply_label(reply), lit(NEUTRAL))
