"""Word-by-word spelling correction against a dictionary of ``(term, frequency)``.

Each distinct unknown word is corrected once, so the search scales with vocabulary size rather than corpus size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    length,
    negative,
    struct,
    substring,
)

from plaudit.cluster import checkpoint, repartition_across_cores, is_broadcastable
from plaudit.functions.edits import MAX_EDITS, edit_distance
from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.text import (
    SPACE,
    normalize_text,
    split_normalized_words,
    is_alphabetic,
)
from plaudit.operators.lookups import replace_corpus_words

# The number of deletion keys is quadratic in word length, so keys are built from a prefix of this length. No match is
# lost: the prefixes of words within two edits still share a key, and the full words are compared afterwards.
KEY_LENGTH = 24
# The empty and one-letter keys are shared by all very short words. Each gets up to this many salts to avoid skew.
MAX_SALTS = 64


def count_word_occurrences(reviews: DataFrame) -> DataFrame:
    """Return ``(word, occurrences)`` across all reviews."""
    occurrences = reviews.select(explode(split_normalized_words("text")).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("occurrences"))


def find_unknown_words(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(word, occurrences)`` for words that are not in the dictionary."""
    return count_word_occurrences(reviews).join(
        dictionary.select(col("term").alias("word")), "word", "left_anti"
    )


def get_max_term_length(dictionary: DataFrame) -> int:
    """Return the length of the longest dictionary term."""
    return dictionary.agg(F.max(length("term"))).first()[0] or 0


def with_deletion_keys(
    words: DataFrame, column: str, salts: str = "array(0)"
) -> DataFrame:
    """Explode each row into one row per join ``key``: the hash of its word with up to two characters deleted.

    Two words within two edits always share a key (the symmetric delete algorithm), so an equi-join finds every such
    pair. To avoid duplicate keys, a character is not deleted if the next remaining character is identical. Variants
    of at most one character get a key for each value in ``salts``, a SQL array expression.
    """
    return (
        repartition_across_cores(words, column)
        .withColumn("whole", substring(column, 1, KEY_LENGTH))
        .selectExpr("*", "explode(sequence(0, length(whole))) AS later")
        .filter("later = 0 OR substr(whole, later, 1) <> substr(whole, later + 1, 1)")
        .selectExpr(
            "*", "left(whole, later - 1) || substr(whole, later + 1) AS shorter"
        )
        .selectExpr("*", "explode(sequence(0, greatest(later - 1, 0))) AS earlier")
        .filter(
            "earlier = 0 OR substr(shorter, earlier, 1) <> substr(shorter, earlier + 1, 1)"
        )
        .selectExpr(
            "*", "left(shorter, earlier - 1) || substr(shorter, earlier + 1) AS rest"
        )
        .selectExpr("*", f"explode(if(length(rest) > 1, array(0), {salts})) AS salt")
        .selectExpr(*words.columns, "xxhash64(rest, salt) AS key")
    )


def find_closest_terms(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(word, distance, term, frequency)`` for each distinct ``word`` that has a term within two edits.

    Candidates are ranked by smallest distance, then highest frequency, then code point order. A word is compared only
    with the few terms that share a deletion key with it. Each word has dozens of keys, so a shuffle join is used only
    if the dictionary's keys are too large to broadcast.
    """
    matchable_words = words.select("word").filter(
        length("word") <= get_max_term_length(dictionary) + MAX_EDITS
    )
    n_salts = min(MAX_SALTS, words.sparkSession.sparkContext.defaultParallelism)
    term_keys = with_deletion_keys(
        dictionary, "term", salts=f"sequence(0, {n_salts - 1})"
    )
    sort_key = struct(
        "distance", negative("frequency").alias("rarity"), "term", "frequency"
    )
    return (
        with_deletion_keys(
            matchable_words, "word", salts=f"array(pmod(hash(word), {n_salts}))"
        )
        .join(
            (
                broadcast(term_keys)
                if is_broadcastable(term_keys)
                else term_keys.hint("shuffle_hash")
            ),
            "key",
        )
        .withColumn(
            "distance", with_pushdown_barrier(edit_distance(col("word"), col("term")))
        )
        .filter(isnotnull("distance"))
        .groupBy("word")
        .agg(F.min(sort_key).alias("best"))
        .select("word", "best.distance", "best.term", "best.frequency")
    )


def suggest_corrections(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(word, occurrences, correction, distance)`` for each unknown word. Unmatched words map to themselves."""
    unknown_words = checkpoint(find_unknown_words(reviews, dictionary))
    suggestions = unknown_words.join(
        find_closest_terms(unknown_words, dictionary), "word", "left"
    )
    return suggestions.select(
        "word", "occurrences", coalesce("term", "word").alias("correction"), "distance"
    )


def correct_spelling(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Normalize and spell-correct ``text``. Add ``n_corrected`` and ``n_unknown`` (unknown words left unchanged)."""
    suggestions = suggest_corrections(reviews, dictionary)
    corrections = checkpoint(
        suggestions.select("word", "correction", "occurrences").toDF(
            "term", "new", "n_seen"
        )
    )
    normalized_reviews = reviews.withColumn("text", normalize_text("text"))
    return replace_corpus_words(
        normalized_reviews, corrections, others=dictionary.select("term")
    ).select(
        *reviews.columns,
        col("n_changed").alias("n_corrected"),
        (col("n_listed") - col("n_changed")).alias("n_unknown"),
    )


def find_frequent_unknown_words(
    reviews: DataFrame, dictionary: DataFrame, min_share: float
) -> DataFrame:
    """Return the unknown alphabetic words that each make up at least ``min_share`` of ``total_unknown`` occurrences."""
    unknown_words = checkpoint(find_unknown_words(reviews, dictionary)).filter(
        is_alphabetic("word")
    )
    with_total = unknown_words.withColumn(
        "total_unknown", unknown_words.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(col("occurrences") >= min_share * col("total_unknown"))


def frequency_dictionary(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Merge the reviews' alphabetic word counts into the dictionary and return ``(term, corpus_count, frequency)``."""
    corpus_counts = (
        checkpoint(count_word_occurrences(reviews))
        .filter(is_alphabetic("word"))
        .toDF("term", "corpus_count")
    )
    valid_terms = dictionary.filter((col("term") != "") & ~col("term").rlike(SPACE))
    merged = corpus_counts.join(valid_terms, "term", "full").fillna(0)
    return merged.select(
        "term",
        "corpus_count",
        (col("corpus_count") + col("frequency")).alias("frequency"),
    )
