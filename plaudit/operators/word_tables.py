"""Parse opinion lexicon and word-vector files into DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    max_by,
    regexp_extract,
    split,
    when,
)

from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.text import NON_SPACE, SPACE, trim

COMMENT_PREFIX = ";"
DIMENSIONS = 100
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def parse_opinion_lexicon(lines: DataFrame) -> DataFrame:
    """Parse the positive and negative word lists into ``(term, polarity, in_both)``. Terms in both are positive."""
    in_positive, in_negative = (
        bool_or(col("list_name") == name) for name in ("positive", "negative")
    )
    return (
        lines.filter(
            col("list_name").isin("positive", "negative")
            & ~col("line").startswith(COMMENT_PREFIX)
        )
        .groupBy(trim("line").alias("term"))
        .agg(
            when(in_positive, 1).otherwise(-1).alias("polarity"),
            (in_positive & in_negative).alias("in_both"),
        )
        .filter(col("term") != "")
    )


def parse_vector_lines(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``term`` and ``vector`` columns.

    The vector is null unless the line is one word followed by exactly ``dimensions`` finite numbers.
    """
    line_pattern = rf"\A{SPACE}*+{NON_SPACE}++(?:{SPACE}++{DECIMAL_PATTERN}){{{dimensions}}}+{SPACE}*+\z"
    components = F.slice(split(trim("line"), f"{SPACE}+"), 2, dimensions).cast(
        "array<float>"
    )
    is_finite = (array_max("numbers") < float("inf")) & (
        array_min("numbers") > float("-inf")
    )
    return lines.withColumn(
        "numbers",
        with_pushdown_barrier(when(col("line").rlike(line_pattern), components)),
    ).select(
        *lines.columns,
        regexp_extract("line", f"{NON_SPACE}+", 0).alias("term"),
        when(is_finite, col("numbers")).alias("vector"),
    )


def get_last_valid_vectors(parsed: DataFrame) -> DataFrame:
    """Return ``(term, line_no, vector)`` deduplicated by term, keeping the last valid line."""
    valid = parsed.filter(col("vector").isNotNull())
    return valid.groupBy("term").agg(
        F.max("line_no").alias("line_no"), max_by("vector", "line_no").alias("vector")
    )


def parse_word_vectors(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Parse the lines of a word-vector file into ``(term, vector)``."""
    return get_last_valid_vectors(parse_vector_lines(lines, dimensions)).drop("line_no")
