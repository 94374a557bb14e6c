"""Word boundary correction for words split by an extra space or concatenated by a missing one.

Both operators filter the corpus to positions at or just before an out-of-vocabulary (OOV) word, select corrections for
those positions, and apply the edits to the original text.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lead,
    left,
    length,
    lit,
    log,
    max_by,
    nullif,
    posexplode,
    sequence,
    struct,
    substr,
    when,
)

from plaudit.cluster import broadcast_if_small, checkpoint
from plaudit.functions.edits import MAX_EDITS
from plaudit.functions.text import (
    split_normalized_words,
    contains_letter,
    strip_punctuation,
    with_neighbours,
)
from plaudit.operators.lookups import apply_edits, join_skewed
from plaudit.operators.spelling import find_closest_terms, get_max_term_length

# Costs are the negative log probabilities of a single-character typo and of an extra or missing space.
TYPO_COST = 9.0
SPACE_COST = 6.0
# An uncorrected OOV word is modelled as a new word, with each letter drawn from about twenty possibilities.
UNKNOWN_WORD_COST = 11.0
UNKNOWN_WORD_COST_PER_CHAR = 3.0


def repair_word_boundaries(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Fix spacing only: merge adjacent words that form a dictionary term, left to right, then split OOV words in two.

    Rewrites ``text`` as normalized words and adds ``n_merged`` and ``n_split``.
    """
    positions = _find_candidate_positions(reviews, dictionary)
    weight = col("first_frequency").cast("decimal(19)") * col("second_frequency").cast(
        "decimal(19)"
    )
    splits = (
        _generate_word_splits(
            positions.filter(~col("known")).select("word").distinct(),
            get_max_term_length(dictionary),
        )
        .transform(join_skewed, dictionary.toDF("first", "first_frequency"), ["first"])
        .transform(
            join_skewed, dictionary.toDF("second", "second_frequency"), ["second"]
        )
        .groupBy("word")
        .agg(
            max_by(
                concat_ws(" ", "first", "second"), struct(weight, -length("first"))
            ).alias("alone")
        )
    )
    candidates = (
        join_skewed(positions, checkpoint(splits), ["word"], "left")
        .withColumn("joined", concat("word", "following"))
        .transform(
            join_skewed,
            dictionary.selectExpr("term AS joined", "term AS merged"),
            ["joined"],
            "left",
        )
        .withColumn("is_split", col("alone").isNotNull())
    )
    # In a chain of overlapping merges, a greedy left-to-right scan selects every other one.
    mergeable = col("merged").isNotNull()
    starts_chain = mergeable & _adjacent_value("merged", -1).isNull()
    chain_start = F.max(when(starts_chain, col("place"))).over(_word_order_window())
    should_merge = mergeable & ((col("place") - chain_start) % 2 == 0)
    return _apply_corrections(reviews, candidates, should_merge).drop("n_corrected")


def correct_compounds(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keep, spell-correct, split or merge each OOV word, whichever is most likely.

    Each output word may be up to two edits from its input. Tokens without a letter are unchanged, and a known word can
    only change through a merge. Rewrites ``text`` as normalized words and adds ``n_merged``, ``n_split`` and
    ``n_corrected``.
    """
    positions = _find_candidate_positions(reviews, dictionary).filter(
        contains_letter("word")
    )
    max_length = get_max_term_length(dictionary) + MAX_EDITS
    bigrams = (
        positions.filter(contains_letter("following"))
        .select("word", "following")
        .distinct()
    )
    bigrams = checkpoint(
        bigrams.withColumn("joined", concat("word", "following")).filter(
            length("joined") <= max_length
        )
    )
    words = positions.select("word").union(bigrams.select("following")).distinct()
    splits = checkpoint(
        _generate_word_splits(
            positions.filter(~col("known")).select("word").distinct(), max_length
        )
    )
    fragments = words.union(bigrams.select("joined")).union(
        splits.select(explode(array("first", "second")))
    )

    fragment_corrections = checkpoint(
        _find_fragment_corrections(checkpoint(fragments.distinct()), dictionary)
    )
    word_corrections = checkpoint(
        _select_best_word_corrections(words, splits, fragment_corrections)
    )
    merges = checkpoint(
        _find_merge_candidates(bigrams, fragment_corrections, word_corrections)
    )

    candidates = join_skewed(
        join_skewed(positions, word_corrections, ["word"]),
        merges,
        ["word", "following"],
        "left",
    )
    candidates = candidates.withColumn("alone", when(~col("known"), col("alone")))
    # Resolve overlapping merges by highest gain, preferring the left one on a tie.
    prev_gain, next_gain = (
        coalesce(_adjacent_value("gain", offset), lit(0.0)) for offset in (-1, 1)
    )
    return _apply_corrections(
        reviews, candidates, (col("gain") > prev_gain) & (col("gain") >= next_gain)
    )


def _find_candidate_positions(reviews: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(review_id, place, word, following, known)`` for positions where the current or next word is OOV."""
    terms = dictionary.select("term", lit(True))
    positions = (
        reviews.select("review_id", split_normalized_words("text").alias("tokens"))
        .select(
            "review_id",
            posexplode(with_neighbours(col("tokens"))).alias("place", "token"),
        )
        .select("review_id", "place", "token.word", "token.following")
        .transform(join_skewed, terms.toDF("word", "known"), ["word"], "left")
        .transform(
            join_skewed,
            terms.toDF("following", "following_known"),
            ["following"],
            "left",
        )
        .filter(isnull("known") | (isnotnull("following") & isnull("following_known")))
    )
    return checkpoint(
        positions.select(
            "review_id", "place", "word", "following", isnotnull("known").alias("known")
        )
    )


def _generate_word_splits(words: DataFrame, max_term_length: int) -> DataFrame:
    """Return ``(word, first, second)`` for every two-way split of each word short enough to consist of two terms."""
    split_index = col("cut")
    return (
        words.filter(length("word").between(2, 2 * max_term_length))
        .withColumn("cut", explode(sequence(lit(1), length("word") - 1)))
        .select(
            "word",
            left("word", split_index).alias("first"),
            substr("word", split_index + 1).alias("second"),
        )
    )


def _find_fragment_corrections(
    fragments: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each fragment's closest term as ``(word, reading, cost)``, if the edit distance is below its length.

    Punctuation is stripped from terms, as it is from words, so "wasnt" is corrected to "wasn't" rather than "want".
    """
    normalized_terms = dictionary.groupBy(
        strip_punctuation("term").alias("bare_term")
    ).agg(
        F.max("frequency").alias("frequency"),
        max_by("term", struct("frequency", "term")).alias("reading"),
    )
    normalized_terms = checkpoint(
        normalized_terms.withColumnRenamed("bare_term", "term")
    )
    total_frequency = normalized_terms.agg(
        F.sum(col("frequency").cast("double"))
    ).scalar()
    cost = TYPO_COST * col("distance") - log(col("frequency") / total_frequency)
    return (
        find_closest_terms(fragments, normalized_terms.drop("reading"))
        .filter(col("distance") < length("word"))
        .join(broadcast_if_small(normalized_terms.drop("frequency")), "term")
        .select("word", "reading", cost.alias("cost"))
    )


def _select_best_word_corrections(
    words: DataFrame, splits: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return each word's lowest-cost correction, excluding merges, as ``(word, cost, alone, is_split)``.

    ``alone`` is null if the word is unchanged.
    """
    oov_cost = UNKNOWN_WORD_COST + UNKNOWN_WORD_COST_PER_CHAR * length("word")
    unchanged = words.select(
        "word", col("word").alias("reading"), oov_cost.alias("cost")
    )
    split_candidates = (
        join_skewed(
            splits, corrections.toDF("first", "first_reading", "first_cost"), ["first"]
        )
        .transform(
            join_skewed,
            corrections.toDF("second", "second_reading", "second_cost"),
            ["second"],
        )
        .select(
            "word",
            concat_ws(" ", "first_reading", "second_reading").alias("reading"),
            (SPACE_COST + col("first_cost") + col("second_cost")).alias("cost"),
            lit(True).alias("is_split"),
        )
    )
    unsplit_candidates = unchanged.unionByName(
        corrections.join(words, "word", "left_semi")
    ).withColumn("is_split", lit(False))
    best = (
        unsplit_candidates.unionByName(split_candidates)
        .groupBy("word")
        .agg(F.min(struct("cost", "reading", "is_split")).alias("best"))
    )
    return best.select(
        "word",
        "best.cost",
        nullif("best.reading", "word").alias("alone"),
        "best.is_split",
    )


def _find_merge_candidates(
    bigrams: DataFrame, fragment_corrections: DataFrame, word_corrections: DataFrame
) -> DataFrame:
    """Return ``(word, following, merged, gain)`` for bigrams that cost less merged than as separate words."""
    costs = word_corrections.select("word", "cost")
    gain = col("cost") + col("following_cost") - SPACE_COST - col("merged_cost")
    return (
        bigrams.join(
            fragment_corrections.toDF("joined", "merged", "merged_cost"), "joined"
        )
        .transform(join_skewed, costs, ["word"])
        .transform(
            join_skewed, costs.toDF("following", "following_cost"), ["following"]
        )
        .select("word", "following", "merged", gain.alias("gain"))
        .filter(col("gain") > 0)
    )


def _word_order_window() -> WindowSpec:
    return Window.partitionBy("review_id").orderBy("place")


def _adjacent_value(column: str, offset: int) -> Column:
    """Return the column's value at the previous (-1) or next (1) token position, or null if it has no row."""
    is_adjacent = (
        lead("place", offset).over(_word_order_window()) == col("place") + offset
    )
    return when(is_adjacent, lead(column, offset).over(_word_order_window()))


def _apply_corrections(
    reviews: DataFrame, candidates: DataFrame, should_merge: Column
) -> DataFrame:
    """Replace bigrams with ``merged`` where ``should_merge`` is true, and unmerged words with ``alone`` where set."""
    selected = (
        candidates.filter(isnotnull("merged") | isnotnull("alone"))
        .withColumn("merges", coalesce(should_merge, lit(False)))
        .withColumn("absorbed", _adjacent_value("merges", -1).eqNullSafe(True))
        .filter(col("merges") | (isnotnull("alone") & ~col("absorbed")))
    )
    replacements = when(col("merges"), array("merged", lit(""))).otherwise(
        array("alone")
    )
    edits = selected.select("*", posexplode(replacements).alias("step", "new"))
    counters = {
        "n_merged": col("step") == 1,
        "n_split": ~col("merges") & col("is_split"),
        "n_corrected": ~col("merges") & ~col("is_split"),
    }
    return apply_edits(
        reviews,
        split_normalized_words("text"),
        edits.withColumn("place", col("place") + col("step")),
        counters,
    )
