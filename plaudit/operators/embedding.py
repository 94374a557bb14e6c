"""Text embeddings computed as weighted means of word vectors."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    try_divide,
)

from plaudit.cluster import checkpoint, collect_if_small
from plaudit.functions.batches import from_matrix, tokenize_batch
from plaudit.functions.text import normalize_white_space, split_words
from plaudit.operators.lookups import join_skewed
from plaudit.operators.vocabulary import inverse_document_frequencies
from plaudit.operators.word_tables import DIMENSIONS


class Embedder:
    """Embeds texts using a ``(term, weight, vector)`` lookup table. An instance can be reused across DataFrames.

    A small table is broadcast as one matrix and applied to Arrow batches, with no shuffle. A large one is joined
    with each review's word counts.
    """

    def __init__(self, term_weights: DataFrame, dimensions: int = DIMENSIONS):
        self.term_weights = term_weights
        self.dimensions = dimensions
        self._shared = None
        rows = collect_if_small(term_weights)
        if rows is not None:
            term_to_id = {
                term: term_id for term_id, term in enumerate(rows["term"].to_pylist())
            }
            matrix = (
                rows["vector"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(rows), dimensions)
            )
            lookup = (
                term_to_id,
                rows["weight"].to_numpy(),
                np.ascontiguousarray(matrix.T),
            )
            self._shared = term_weights.sparkSession.sparkContext.broadcast(lookup)

    @classmethod
    def plain_mean(cls, vectors: DataFrame, dimensions: int = DIMENSIONS) -> "Embedder":
        """Create an embedder that weights all word vectors equally."""
        return cls(
            checkpoint(vectors.select("term", lit(1.0).alias("weight"), "vector")),
            dimensions,
        )

    @classmethod
    def idf_weighted(
        cls, corpus: DataFrame, vectors: DataFrame, dimensions: int = DIMENSIONS
    ) -> "Embedder":
        """Create an embedder that weights words by their IDF in the corpus and ignores out-of-vocabulary words."""
        weights = inverse_document_frequencies(corpus).select(
            "term", col("idf").alias("weight")
        )
        return cls(
            checkpoint(weights.join(vectors.select("term", "vector"), "term")),
            dimensions,
        )

    def embed(self, reviews: DataFrame, key: str = "review_id") -> DataFrame:
        """Add ``n_matched``, ``weight_sum`` and ``vector``. Texts with no known words get a zero vector."""
        if self._shared is None:
            return self._embed_by_join(reviews, key)
        lookup = self._shared

        @arrow_udf("n_matched int, weight_sum double, vector array<double>")
        def embed(texts: pa.Array) -> pa.Array:
            return _weighted_means(texts, *lookup.value)

        embedded = reviews.withColumn(
            "embedding", embed(normalize_white_space(lower("text")))
        )
        return embedded.select(*reviews.columns, "embedding.*")

    def embed_in_order(
        self, reviews: DataFrame, n_partitions: int, key: str = "review_id"
    ) -> DataFrame:
        """Like :meth:`embed`, but hash-partition the rows by ``key`` and sort by it within each partition.

        Texts are smaller than their vectors, so repartition before embedding unless a join would undo the layout.
        """
        if self._shared is None:
            return (
                self.embed(reviews, key)
                .repartition(n_partitions, key)
                .sortWithinPartitions(key)
            )
        return self.embed(
            reviews.repartition(n_partitions, key).sortWithinPartitions(key), key
        )

    def _embed_by_join(self, reviews: DataFrame, key: str) -> DataFrame:
        weight = col("count") * col("weight")
        means = (
            reviews.select(key, explode(split_words("text")).alias("term"))
            .groupBy(key, "term")
            .count()
            .transform(join_skewed, self.term_weights, ["term"])
            .groupBy(key)
            .agg(
                F.sum("count").cast("int").alias("n_matched"),
                F.sum(weight).alias("weight_sum"),
                vector_to_array(
                    Summarizer.mean(array_to_vector("vector"), weight)
                ).alias("vector"),
            )
        )
        return reviews.join(means, key, "left").select(
            *reviews.columns,
            coalesce("n_matched", lit(0)).alias("n_matched"),
            coalesce("weight_sum", lit(0.0)).alias("weight_sum"),
            coalesce("vector", array_repeat(lit(0.0), self.dimensions)).alias("vector"),
        )


def vector_coverage(
    reviews: DataFrame, vectors: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return word vector coverage per group, including the number of reviews with no covered words."""
    vocabulary = checkpoint(vectors.select("term", lit(True).alias("covered")))
    occurrences = reviews.select(
        "review_id", *by, explode_outer(split_words("text")).alias("term")
    )
    occurrences = join_skewed(occurrences, vocabulary, ["term"], "left")
    coverage_counts = (
        occurrences.groupBy("review_id", *by)
        .agg(count("term").alias("tokens"), count("covered").alias("covered"))
        .groupBy(*by)
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.sum("covered").alias("n_covered"),
            count_if(col("covered") == 0).alias("n_blind_reviews"),
        )
    )
    missing_counts = (
        occurrences.filter(isnull("covered"))
        .groupBy(*by)
        .agg(count_distinct("term").alias("missing"))
    )
    return coverage_counts.join(missing_counts, list(by), "left").select(
        *by,
        "n_tokens",
        "n_covered",
        try_divide("n_covered", "n_tokens").alias("coverage"),
        coalesce("missing", lit(0)).alias("n_missing_words"),
        "n_blind_reviews",
    )


def _weighted_means(
    texts: pa.Array,
    term_to_id: dict[str, int],
    term_weights: np.ndarray,
    transposed_vectors: np.ndarray,
) -> pa.Array:
    """Compute each text's weighted mean vector, one dimension at a time to avoid a words-by-dimensions array."""
    batch = tokenize_batch(texts)
    term_ids = np.array(
        [term_to_id.get(word, -1) for word in batch.distinct], dtype=int
    )[batch.codes]
    rows, term_ids = batch.rows[term_ids >= 0], term_ids[term_ids >= 0]
    weights = term_weights[term_ids]
    sum_by_text = partial(np.bincount, rows, minlength=len(texts))
    weight_sums = sum_by_text(weights).astype(float)
    sums = np.column_stack(
        [sum_by_text(weights * dimension[term_ids]) for dimension in transposed_vectors]
    )
    means = sums / np.where(weight_sums > 0, weight_sums, 1)[:, None]
    columns = [
        pa.array(sum_by_text(), pa.int32()),
        pa.array(weight_sums),
        from_matrix(means),
    ]
    return pa.StructArray.from_arrays(columns, ["n_matched", "weight_sum", "vector"])
