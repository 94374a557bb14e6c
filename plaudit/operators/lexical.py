"""Lexicon-based sentiment scoring using opinion word lists or word sense strengths. No training is required.

The scorers consume ``text`` and pass through the other columns, which together must uniquely identify a row. Words
are aggregated in the task that tokenized them, so only one narrow row per text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode_outer,
    row_number,
    when,
)

from plaudit.cluster import checkpoint
from plaudit.functions.labels import label_by_sign, label_counts
from plaudit.functions.text import extract_word_tokens, split_words
from plaudit.operators.lookups import join_skewed
from plaudit.operators.morphology import get_most_frequent_analyses, to_wordnet_pos
from plaudit.operators.topics import per_topic

# Words that invert the polarity of an immediately following opinion word.
NEGATIONS = (
    "not",
    "no",
    "never",
    "didn't",
    "don't",
    "doesn't",
    "wasn't",
    "weren't",
    "isn't",
    "aren't",
    "cannot",
    "cant",
    "couldn't",
    "wouldn't",
    "shouldn't",
    "lack",
    "none",
)
WORD_LIST = "Word List"
SENSE_SCORE = "Sense Score"


def word_list_scores(
    reviews: DataFrame, lexicon: DataFrame, negations: Sequence[str] = NEGATIONS
) -> DataFrame:
    """Sum opinion word polarities per review, returning ``score``, ``n_hits``, ``n_flipped`` and ``sentiment``."""
    return (
        _score_words(reviews, lexicon, negations)
        .filter(isnotnull("polarity") | isnull("word"))
        .groupBy(*_passthrough_columns(reviews))
        .agg(
            coalesce(F.sum("value"), lit(0)).cast("int").alias("score"),
            count("value").cast("int").alias("n_hits"),
            count_if(isnotnull("value") & col("negated"))
            .cast("int")
            .alias("n_flipped"),
        )
        .withColumn("sentiment", label_by_sign(col("score")))
    )


def top_opinion_phrases(
    tagged_reviews: DataFrame, lexicon: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the most frequent positive and negative opinion phrases for each topic."""
    direction = when(col("value") > 0, "praise").otherwise("complaint")
    phrase = when(col("negated"), concat(lit("not "), "word")).otherwise(col("word"))
    rank_window = Window.partitionBy("topic", "direction").orderBy(
        desc("n_hits"), "phrase"
    )
    return (
        _score_words(
            tagged_reviews.select("review_id", "subject_tag", "text"),
            lexicon,
            NEGATIONS,
        )
        .filter(isnotnull("polarity"))
        .groupBy(
            "review_id",
            "subject_tag",
            direction.alias("direction"),
            phrase.alias("phrase"),
        )
        .count()
        .transform(per_topic)
        .groupBy("topic", "direction", "phrase")
        .agg(F.sum("count").alias("n_hits"), count("*").alias("n_reviews"))
        .select(
            "topic",
            "direction",
            row_number().over(rank_window).alias("place"),
            "phrase",
            "n_hits",
            "n_reviews",
        )
        .filter(col("place") <= top_n)
    )


def first_sense_strengths(word_senses: DataFrame) -> DataFrame:
    """Return ``(lemma, word_class, strength)``, using the most frequent sense's positive minus negative score."""
    strength = min_by(col("pos_score") - col("neg_score"), "sense_no")
    return word_senses.groupBy("lemma", "word_class").agg(strength.alias("strength"))


def word_strengths(word_forms: DataFrame, word_senses: DataFrame) -> DataFrame:
    """Return ``(word, strength)`` using each word's most frequent reading. Unknown forms are treated as noun lemmas."""
    senses = first_sense_strengths(word_senses)
    readings = get_most_frequent_analyses(word_forms).withColumn(
        "word_class", to_wordnet_pos(col("pos_tag"))
    )
    known_forms = readings.join(senses, ["lemma", "word_class"]).select(
        "form", "strength"
    )
    nouns = senses.filter(col("word_class") == "n").select(
        col("lemma").alias("form"), "strength"
    )
    return checkpoint(
        known_forms.unionByName(nouns.join(word_forms, "form", "left_anti")).toDF(
            "word", "strength"
        )
    )


def sense_scores(reviews: DataFrame, strengths: DataFrame) -> DataFrame:
    """Sum word strengths per review, returning ``score``, ``n_scored`` and ``sentiment``."""
    occurrences = reviews.select(
        *_passthrough_columns(reviews),
        posexplode_outer(extract_word_tokens("text")).alias("place", "word")
    )
    scored = join_skewed(occurrences, strengths, ["word"], "left")
    # Keep the first row of each text so that texts with no scored words still appear in the result.
    is_first_token = coalesce("place", lit(0)) == 0
    return _sum_sense_strengths(
        scored.filter(isnotnull("strength") | is_first_token),
        _passthrough_columns(reviews),
    )


def tagged_sense_scores(
    reviews: DataFrame, tagged_tokens: DataFrame, word_senses: DataFrame
) -> DataFrame:
    """Like :func:`sense_scores`, but for tokens already tagged with ``lemma`` and ``word_class``."""
    senses = checkpoint(first_sense_strengths(word_senses))
    scored = join_skewed(tagged_tokens, senses, ["lemma", "word_class"]).select(
        "review_id", "strength"
    )
    return _sum_sense_strengths(
        scored.unionByName(reviews.select("review_id"), allowMissingColumns=True),
        ["review_id"],
    )


def lexical_predictions(
    reviews: DataFrame, lexicon: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Return ``model`` and ``predicted`` from both scorers, giving two rows per review."""
    word_list_predictions, sense_predictions = (
        scores.select(
            *_passthrough_columns(reviews),
            lit(model).alias("model"),
            col("sentiment").alias("predicted")
        )
        for model, scores in (
            (WORD_LIST, word_list_scores(reviews, lexicon)),
            (SENSE_SCORE, sense_scores(reviews, strengths)),
        )
    )
    return word_list_predictions.unionByName(sense_predictions)


def sentiment_by_topic(scored: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Count reviews and ``sentiment`` labels per group and topic, along with any extra aggregates."""
    grouped = per_topic(scored).groupBy(by, "topic")
    return grouped.agg(
        count("*").alias("n_reviews"), *label_counts("sentiment"), *extra_aggs
    )


def _score_words(
    reviews: DataFrame, lexicon: DataFrame, negations: Sequence[str]
) -> DataFrame:
    """Return one row per word, with the negation-adjusted polarity of opinion words in ``value``.

    The array of previous words is one longer than the token array, so every text, even if empty, ends in a null word.
    """
    polarities = lexicon.select(col("term").alias("word"), "polarity")
    bigrams = inline(arrays_zip(concat(array(lit("")), "tokens"), "tokens")).alias(
        "previous", "word"
    )
    occurrences = reviews.withColumn("tokens", split_words("text")).select(
        *_passthrough_columns(reviews), bigrams
    )
    return (
        join_skewed(occurrences, polarities, ["word"], "left")
        .withColumn("negated", col("previous").isin(*negations))
        .withColumn("value", when(col("negated"), -1).otherwise(1) * col("polarity"))
    )


def _sum_sense_strengths(scored_words: DataFrame, by: list[str]) -> DataFrame:
    score = F.round(coalesce(F.sum("strength"), lit(0.0)), 6)
    totals = scored_words.groupBy(*by).agg(
        score.alias("score"), count("strength").cast("int").alias("n_scored")
    )
    return totals.withColumn("sentiment", label_by_sign(col("score")))


def _passthrough_columns(reviews: DataFrame) -> list[str]:
    return [column for column in reviews.columns if column != "text"]
