"""Corpus vocabulary statistics: term counts, inverse document frequency, term indexing and vocabulary growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    lit,
    log,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from plaudit.cluster import checkpoint
from plaudit.functions.dates import utc_month
from plaudit.functions.text import extract_terms
from plaudit.operators.lookups import join_vocabulary
from plaudit.operators.ordering import assign_range_blocks, with_exclusive_running_sum

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
SKETCH_BITS = 15


def document_frequencies(reviews: DataFrame) -> DataFrame:
    """Return ``(term, doc_freq)``: the number of reviews that contain each term."""
    review_terms = reviews.select(
        explode(array_distinct(extract_terms("text"))).alias("term")
    )
    return review_terms.groupBy("term").agg(count("*").alias("doc_freq"))


def inverse_document_frequencies(reviews: DataFrame) -> DataFrame:
    """Return ``(term, doc_freq, idf)``. The IDF uses add-one smoothing and is always at least 1."""
    n_reviews = reviews.agg(count("*")).scalar()
    return document_frequencies(reviews).withColumn(
        "idf", log((1 + n_reviews) / (1 + col("doc_freq"))) + 1
    )


def with_term_counts(reviews: DataFrame) -> DataFrame:
    """Add ``term_counts``, an array of ``(term, term_count)``.

    Each row's sorted terms are run-length encoded, which avoids a shuffle.
    """
    sorted_terms = col("ordered")
    end_offsets = col("ends")
    run_ends = transform(
        sorted_terms,
        lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
    )
    term_counts = transform(
        end_offsets,
        lambda end, run_index: struct(
            get(sorted_terms, end - 1).alias("term"),
            (end - coalesce(get(end_offsets, run_index - 1), lit(0))).alias(
                "term_count"
            ),
        ),
    )
    return (
        reviews.withColumn("ordered", sort_array(extract_terms("text")))
        .withColumn("ends", array_compact(run_ends))
        .select(*reviews.columns, term_counts.alias("term_counts"))
    )


def build_indexed_term_counts(reviews: DataFrame) -> DataFrame:
    """Return term counts per review, with a zero-based ``term_index`` into the vocabulary in code point order."""
    vocabulary = assign_range_blocks(
        document_frequencies(reviews).toDF("term", "n_seen"), ["term"]
    )
    indexed_vocabulary = checkpoint(
        with_exclusive_running_sum(vocabulary, "term_index", lit(1), ["term"])
    )
    term_counts = with_term_counts(reviews).select(
        "review_id", inline_outer("term_counts")
    )
    return join_vocabulary(term_counts, indexed_vocabulary).select(
        "review_id", "term", "term_index", "term_count"
    )


def estimate_vocabulary_growth(reviews: DataFrame) -> DataFrame:
    """Return the review count and the approximate monthly and cumulative distinct term counts per ``landed_month``.

    A single pass builds a HyperLogLog sketch per month. Only sketches are shuffled, and the unpartitioned window has
    just one row per month.
    """
    cumulative_window = Window.orderBy("landed_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        reviews.select(utc_month("landed_at").alias("landed_month"), "text")
        .select(
            "landed_month",
            posexplode_outer(extract_terms("text")).alias("place", "term"),
        )
        .groupBy("landed_month")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_reviews"),
            hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
        )
        .select(
            "landed_month",
            "n_reviews",
            hll_sketch_estimate("sketch").alias("month_terms"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "terms_so_far"
            ),
        )
    )
