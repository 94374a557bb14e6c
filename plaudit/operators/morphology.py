"""Lemmatization and POS tagging from a table of morphological analyses ``(form, pos_tag, lemma, tag_count)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from plaudit.cluster import checkpoint
from plaudit.functions.text import WORD_CHARACTER, extract_words_and_symbols
from plaudit.operators.lookups import WordReplacer, join_skewed

NOUN_TAG, SYMBOL_TAG = "NN", "SYM"
# Maps the first letter of a Penn Treebank tag to its WordNet POS: adjective, verb, noun, adverb.
WORDNET_POS_BY_TAG_PREFIX = {"J": "a", "V": "v", "N": "n", "R": "r"}
# Maps regular English plural suffixes to their singular suffixes, in priority order.
PLURAL_SUFFIX_RULES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "ies": "y",
}
# Allowing shorter singulars would treat words such as "is" and "as" as plurals.
MIN_SINGULAR_LENGTH = 3


def to_wordnet_pos(pos_tag: Column) -> Column:
    """Map a Penn Treebank tag to its WordNet POS, or null for tags that carry no sentiment, such as determiners."""
    return coalesce(
        *(
            when(pos_tag.startswith(prefix), pos)
            for prefix, pos in WORDNET_POS_BY_TAG_PREFIX.items()
        )
    )


def default_pos_tag(token: Column) -> Column:
    """Return the fallback tag for an unknown token: noun for a word, symbol for anything else."""
    return when(token.rlike(WORD_CHARACTER), NOUN_TAG).when(
        token.isNotNull(), SYMBOL_TAG
    )


def get_most_frequent_analyses(word_forms: DataFrame) -> DataFrame:
    """Return the most frequent ``(form, pos_tag, lemma)`` for each form, breaking ties alphabetically by tag."""
    sort_key = struct((-col("tag_count")).alias("rarity"), "pos_tag", "lemma")
    return (
        word_forms.groupBy("form")
        .agg(F.min(sort_key).alias("best"))
        .select("form", "best.pos_tag", "best.lemma")
    )


def generate_regular_plurals(dictionary: DataFrame) -> DataFrame:
    """Build a fallback word forms table with each ``term`` as the lemma of its possible regular plurals."""

    def strip_suffix(suffix: str) -> Column:
        return left("term", length("term") - len(suffix))

    plurals = [
        when(
            col("term").endswith(singular), concat(strip_suffix(singular), lit(plural))
        )
        for plural, singular in PLURAL_SUFFIX_RULES.items()
    ]
    return (
        dictionary.filter(length("term") >= MIN_SINGULAR_LENGTH)
        .select("term", posexplode(array(*plurals)).alias("rule_no", "form"))
        .filter(isnotnull("form"))
        .groupBy("form")
        .agg(min_by("term", "rule_no").alias("lemma"))
        .select("form", lit("NNS").alias("pos_tag"), "lemma", lit(1).alias("tag_count"))
    )


class Lemmatizer:
    """Replaces each word with its most frequent noun lemma. Build it once and reuse it across DataFrames."""

    def __init__(self, word_forms: DataFrame):
        nouns = get_most_frequent_analyses(
            word_forms.filter(col("pos_tag").startswith("N"))
        )
        inflected = nouns.filter(col("form") != col("lemma")).select("form", "lemma")
        self._replacer = WordReplacer(inflected.toDF("term", "new"))

    def lemmatize(self, reviews: DataFrame) -> DataFrame:
        """Lowercase and lemmatize ``text``, and add ``n_changed``."""
        return self._replacer.rewrite(reviews.withColumn("text", lower("text"))).drop(
            "n_listed"
        )


def tag_tokens(reviews: DataFrame, word_forms: DataFrame) -> DataFrame:
    """Return one row per word or symbol in each review, with its most frequent tag, lemma and WordNet POS."""
    analyses = checkpoint(get_most_frequent_analyses(word_forms))
    return (
        reviews.select(
            "review_id",
            posexplode(extract_words_and_symbols("text")).alias("token_no", "token"),
        )
        .withColumn("form", lower("token"))
        .transform(join_skewed, analyses, ["form"], "left")
        .select(
            "review_id",
            "token_no",
            "token",
            coalesce("pos_tag", default_pos_tag(col("token"))).alias("pos_tag"),
            coalesce("lemma", "form").alias("lemma"),
        )
        .withColumn("word_class", to_wordnet_pos(col("pos_tag")))
    )
