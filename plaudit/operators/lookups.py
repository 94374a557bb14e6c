"""Skew-aware word lookups against tables that may be too large to broadcast.

A table derived from the corpus grows with it, but the number of hot keys is bounded: at most k terms can each account
for 1/k of all occurrences. Hot keys are broadcast even if the full table is not, so only rare terms are shuffled.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    struct,
    width_bucket,
)

from plaudit.cluster import (
    broadcast_if_small,
    get_broadcast_limit_rows,
    checkpoint,
    collect_if_small,
    is_broadcastable,
)
from plaudit.functions.batches import tokenize_batch
from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.text import apply_token_edits, pieces, normalize_white_space

MAX_KEY_RANGES = 32


def join_vocabulary(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Inner-join occurrences with a vocabulary on ``term``, using its ``n_seen`` counts to identify hot keys."""
    if is_broadcastable(vocabulary):
        return occurrences.join(broadcast(vocabulary), "term").drop("n_seen")
    is_hot = _is_hot_key(vocabulary)
    hot_terms = broadcast_if_small(vocabulary.filter(is_hot))
    rare_terms = vocabulary.filter(~is_hot).hint("merge")
    rare_matches = occurrences.join(hot_terms, "term", "left_anti").join(
        rare_terms, "term"
    )
    return occurrences.join(hot_terms, "term").unionByName(rare_matches).drop("n_seen")


def join_skewed(
    rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join with a lookup table that has few rows per key, detecting hot keys from ``rows``.

    If the table is large, ``rows`` is scanned several times, and rows with a hot or null join key are not shuffled.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), on, how)
    key_counts = checkpoint(rows.groupBy(*on).agg(count("*").alias("n_seen")))
    hot_keys = broadcast_if_small(
        key_counts.filter(_is_hot_key(key_counts)).select(
            *on, lit(True).alias("is_hot")
        )
    )
    is_hot_or_null = reduce(or_, map(isnull, on), isnotnull("is_hot"))
    hot_rows, rare_rows = (
        rows.join(hot_keys, on, "left").filter(cond).drop("is_hot")
        for cond in (is_hot_or_null, ~is_hot_or_null)
    )
    hot_matches = hot_rows.join(
        broadcast_if_small(table.join(hot_keys, on, "left_semi")), on, how
    )
    return hot_matches.unionByName(rare_rows.join(table.hint("merge"), on, how))


def key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges covering all numeric keys, for data skipping in tables sorted by that key."""
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    if min_key is None:
        return lit(False)
    bucket = width_bucket(
        column, lit(float(min_key)), lit(float(max_key)), MAX_KEY_RANGES - 1
    )
    ranges = keys.groupBy(bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (col(column).between(lower, upper) for _, lower, upper in ranges)
    )


def apply_edits(
    reviews: DataFrame, tokens: Column, edits: DataFrame, counters: dict[str, Column]
) -> DataFrame:
    """Rebuild ``text`` from its tokens and the edits ``(review_id, place, new)``.

    Each entry in ``counters`` adds a column counting the review's edits that match its condition.
    """
    edits_by_review = edits.groupBy("review_id").agg(
        map_from_entries(collect_list(struct("place", "new"))).alias("edits"),
        *(
            count_if(condition).cast("int").alias(name)
            for name, condition in counters.items()
        ),
    )
    return (
        reviews.join(edits_by_review, "review_id", "left")
        .withColumn("tokens", tokens)
        .withColumn("text", apply_token_edits(col("tokens"), col("edits")))
        .select(
            *reviews.columns, *(coalesce(name, lit(0)).alias(name) for name in counters)
        )
    )


class WordReplacer:
    """Replaces words using a fixed ``(term, new)`` lookup table. An instance can be reused across DataFrames.

    A small table is broadcast and applied to Arrow batches, so no text is shuffled. A large one is joined.
    """

    def __init__(self, replacements: DataFrame):
        self._replacements = replacements
        self._lookup = _broadcast_lookup(replacements)

    def rewrite(self, reviews: DataFrame) -> DataFrame:
        """Replace words in ``text`` and add counts of words matched (``n_listed``) and changed (``n_changed``)."""
        if self._lookup is None:
            return _rewrite_by_join(
                reviews, lambda words: join_skewed(words, self._replacements, ["term"])
            )
        return _unpack_rewrite_result(
            reviews.withColumn("attempt", _try_rewrite(self._lookup))
        )


def replace_corpus_words(
    reviews: DataFrame, replacements: DataFrame, others: DataFrame
) -> DataFrame:
    """Like :meth:`WordReplacer.rewrite`, but for a ``(term, new, n_seen)`` table derived from the same reviews.

    ``others`` lists every other ``term`` that may occur in the reviews. If the table is large, reviews containing
    only frequent words are still rewritten map-side, and only those with a rare word are shuffled.
    """
    lookup = _broadcast_lookup(replacements)
    if lookup is not None:
        return _unpack_rewrite_result(
            reviews.withColumn("attempt", _try_rewrite(lookup))
        )

    def match(words: DataFrame) -> DataFrame:
        return join_vocabulary(
            words.join(broadcast_if_small(others), "term", "left_anti"), replacements
        )

    hot_terms = replacements.filter(_is_hot_key(replacements))
    lookup = _broadcast_lookup(hot_terms.unionByName(others, allowMissingColumns=True))
    if lookup is None:
        return _rewrite_by_join(reviews, match)
    attempted = reviews.withColumn(
        "attempt", with_pushdown_barrier(_try_rewrite(lookup))
    )
    is_complete = col("attempt.n_missing") == 0
    with_rare_words = checkpoint(attempted.filter(~is_complete).drop("attempt"))
    return _unpack_rewrite_result(attempted.filter(is_complete)).unionByName(
        _rewrite_by_join(with_rare_words, match)
    )


def _is_hot_key(vocabulary: DataFrame) -> Column:
    max_hot_keys = max(1, get_broadcast_limit_rows(vocabulary.sparkSession))
    return (
        col("n_seen")
        >= (vocabulary.agg(F.sum("n_seen")).first()[0] or 0) / max_hot_keys
    )


def _broadcast_lookup(replacements: DataFrame) -> Broadcast | None:
    """Broadcast the replacements as an Arrow table, or return None if the table is too large.

    Every Python worker holds a copy, and Arrow uses a fraction of the memory of a dict.
    """
    rows = collect_if_small(replacements.select("term", "new"))
    return (
        None
        if rows is None
        else replacements.sparkSession.sparkContext.broadcast(rows.combine_chunks())
    )


def _try_rewrite(lookup: Broadcast) -> Column:
    """Replace the words found in the lookup, returning a struct of the rewritten ``text`` and match counts."""

    @arrow_udf("text string, n_listed int, n_changed int, n_missing int")
    def replace(texts: pa.Array) -> pa.Array:
        return _replace_words(lookup.value, texts)

    return replace(normalize_white_space("text"))


def _unpack_rewrite_result(attempted: DataFrame) -> DataFrame:
    fields = {
        name: col(f"attempt.{name}") for name in ("text", "n_listed", "n_changed")
    }
    return attempted.withColumns(fields).drop("attempt")


def _rewrite_by_join(
    reviews: DataFrame, match: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    edits = match(
        reviews.select("review_id", posexplode(pieces("text")).alias("place", "term"))
    )
    counters = {"n_listed": lit(True), "n_changed": col("new") != col("term")}
    return apply_edits(reviews, pieces("text"), edits, counters)


def _replace_words(table: pa.Table, texts: pa.Array) -> pa.Array:
    """Replace words in a batch. A null mapping means no replacement; words absent from the table count as missing."""
    batch = tokenize_batch(texts)
    old_words = pa.array(batch.distinct, pa.string())
    matches = table.filter(pc.is_in(table["term"], old_words))
    match_indices = pc.index_in(old_words, matches["term"].combine_chunks())
    replacements = matches["new"].combine_chunks().take(match_indices).cast(pa.string())
    new_words = pc.coalesce(replacements, old_words)
    offsets = np.searchsorted(batch.rows, np.arange(len(texts) + 1))
    columns = {
        "text": pc.binary_join(
            pa.ListArray.from_arrays(offsets, new_words.take(batch.codes)), " "
        )
    }
    flags = {
        "n_listed": replacements.is_valid(),
        "n_changed": pc.not_equal(new_words, old_words),
        "n_missing": match_indices.is_null(),
    }
    for name, flag in flags.items():
        flagged_rows = batch.rows[np.asarray(flag, dtype=bool)[batch.codes]]
        columns[name] = pa.array(
            np.bincount(flagged_rows, minlength=len(texts)), pa.int32()
        )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
