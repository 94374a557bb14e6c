"""Spelling correction, lemmatization and part-of-speech tagging jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaudit.cluster import checkpoint
from plaudit.operators import morphology, spelling, word_breaks
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder
from plaudit.sources.text_files import (
    read_frequency_dictionary,
    write_frequency_dictionary,
)

DEFAULT_MIN_SHARE = 0.0015


def build_frequency_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the review vocabulary to the spelling dictionary so that names and jargon are not treated as typos.

    Writes ``spelling_terms.txt``, which can replace the dictionary in an input folder, and returns the
    frequencies read back from that file.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = checkpoint(
        spelling.frequency_dictionary(inputs.texts(), inputs.read("spelling_terms"))
    )
    output = Folder.for_output(spark, output_dir)
    path = output.publish(
        "spelling_terms.txt", partial(write_frequency_dictionary, dictionary)
    )
    return dictionary.drop("frequency").join(
        read_frequency_dictionary(spark, path), "term"
    )


def suggest_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best dictionary term within edit distance 2 for each out-of-vocabulary word in the reviews."""
    inputs = Inputs(spark, data_dir)
    suggestions = spelling.suggest_corrections(
        inputs.texts(), inputs.read("spelling_terms")
    )
    return suggestions.withColumnRenamed("word", "token")


def correct_review_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each misspelled word in the reviews independently."""
    inputs = Inputs(spark, data_dir)
    return spelling.correct_spelling(inputs.texts(), inputs.read("spelling_terms"))


def repair_word_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge word fragments and split concatenated words in each review without changing any letters."""
    inputs = Inputs(spark, data_dir)
    return word_breaks.repair_word_boundaries(
        inputs.texts(), inputs.read("spelling_terms")
    )


def correct_compound_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct reviews by scoring merges, splits and typo fixes jointly, which also handles 'freindlystaff'."""
    inputs = Inputs(spark, data_dir)
    return word_breaks.correct_compounds(inputs.texts(), inputs.read("spelling_terms"))


def approx_frequent_unknown_words(
    spark: SparkSession, data_dir: str, min_share: float = DEFAULT_MIN_SHARE
) -> DataFrame:
    """Find frequent out-of-vocabulary words as candidates to add to the dictionary before spelling correction.

    With map-side aggregation, exact counts take a single pass and shuffle only the vocabulary.
    """
    inputs = Inputs(spark, data_dir)
    return spelling.find_frequent_unknown_words(
        inputs.texts(), inputs.read("spelling_terms"), min_share
    )


def lemmatize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each review, treating every word as a noun."""
    inputs = Inputs(spark, data_dir)
    return morphology.Lemmatizer(inputs.read("word_forms")).lemmatize(inputs.texts())


def lemmatize_reviews_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize regular plurals of dictionary terms with suffix rules. Does not require ``word_forms``."""
    inputs = Inputs(spark, data_dir)
    return morphology.Lemmatizer(
        morphology.generate_regular_plurals(inputs.read("spelling_terms"))
    ).lemmatize(inputs.texts())


def tag_parts_of_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word and symbol in the reviews with its most frequent part of speech."""
    inputs = Inputs(spark, data_dir)
    return morphology.tag_tokens(inputs.texts(), inputs.read("word_forms"))


def tag_parts_of_speech_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word and symbol with its part of speech using a trained, context-aware tagger."""
    inputs = Inputs(spark, data_dir)
    return inputs.tagger().tag(inputs.texts())
