"""The text preprocessing pipeline and the cleaning schemes compared in experiments."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, regexp_count

from plaudit.cluster import collect_small_table
from plaudit.functions import cleaning
from plaudit.functions.text import (
    collapse_white_space,
    null_to_empty,
    strip_punctuation,
)
from plaudit.operators.morphology import Lemmatizer
from plaudit.operators.spelling import correct_spelling
from plaudit.operators.topics import with_subject_tag
from plaudit.operators.word_breaks import correct_compounds

RAW = "Raw"
CLEAN_BASIC = "Clean Basic"
LEMMATIZED = "Lemmatized"
REFINED_FULL = "Refined Full"
SCHEMES = (CLEAN_BASIC, LEMMATIZED, REFINED_FULL)
# Spelling correction modes: disabled, word by word, or compound-aware (also merges and splits words).
SPELLINGS = NO_CORRECTION, BY_WORD, BY_COMPOUND = "none", "word", "compound"


@dataclass(frozen=True)
class Switches:
    """Flags that select the preprocessing stages to run.

    ``compounds`` lets the spelling stage merge and split words as well as correct them. ``keep_typos`` limits that
    stage to basic cleaning.
    """

    noise: bool = True
    tags: bool = True
    lower_case: bool = True
    spelling: bool = True
    lemmas: bool = True
    compounds: bool = False
    keep_typos: bool = False

    @classmethod
    def correcting(cls, spelling_mode: str, tags: bool = True) -> "Switches":
        """Enable all stages, using one of the modes in ``SPELLINGS``. Tagging is optional."""
        if spelling_mode not in SPELLINGS:
            raise ValueError(f"The spelling must be one of {', '.join(SPELLINGS)}.")
        return cls(
            tags=tags,
            compounds=spelling_mode == BY_COMPOUND,
            keep_typos=spelling_mode == NO_CORRECTION,
        )

    @property
    def tables(self) -> list[str]:
        """The names of the lookup tables that the enabled stages require."""
        corrects_spelling = self.spelling and not self.keep_typos
        required = {
            "emoji_names": self.spelling,
            "spelling_terms": corrects_spelling,
            "word_forms": self.lemmas,
        }
        return [name for name, is_required in required.items() if is_required]


def remove_noise(reviews: DataFrame) -> DataFrame:
    """Strip repeated titles, links and dictation artefacts from ``text``."""
    return reviews.withColumn("text", cleaning.remove_noise("text"))


def with_noise_counts(reviews: DataFrame) -> DataFrame:
    """Add ``had_marker`` and ``links_removed``, which record what :func:`remove_noise` strips."""
    return reviews.withColumns(
        {
            "had_marker": null_to_empty("text").contains(
                cleaning.REPEATED_TITLE_MARKER
            ),
            "links_removed": regexp_count(
                cleaning.strip_repeated_title("text"), lit(cleaning.LINK)
            ),
        }
    )


def union_schemes(schemes: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames of several schemes, adding a ``scheme`` column to identify each."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("scheme", lit(name)) for name, df in schemes.items()),
    )


class ReviewPreprocessor:
    """Cleans review text. ``load_table`` returns ``emoji_names``, ``spelling_terms`` or ``word_forms`` by name.

    Tables are loaded lazily, only when a stage needs them.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._table = load_table

    def refine(self, reviews: DataFrame, options: Switches = Switches()) -> DataFrame:
        """Run the enabled stages on ``text``, preserving all other columns.

        Stop words are kept because words such as 'not' affect sentiment. Tagging runs after noise removal and before
        spelling correction, so neither a link nor a correction can introduce a tag.
        """
        reviews = reviews.withColumn("text", null_to_empty("text"))
        if options.noise:
            reviews = remove_noise(reviews)
        if options.tags:
            reviews = with_subject_tag(reviews)
        if options.lower_case:
            reviews = reviews.withColumn("text", lower("text"))
        if options.spelling and options.keep_typos:
            reviews = self.basic_clean(reviews)
        elif options.spelling:
            correct = correct_compounds if options.compounds else correct_spelling
            # Spelling correction also strips punctuation and collapses whitespace, which completes the basic cleaning.
            reviews = correct(
                self._spell_out_emoji(reviews), self._table("spelling_terms")
            ).select(*reviews.columns)
        return self.lemmatize(reviews) if options.lemmas else reviews

    def basic_clean(self, reviews: DataFrame) -> DataFrame:
        """Replace emoji with their names, strip ASCII punctuation and collapse whitespace in ``text``."""
        return self._spell_out_emoji(reviews).withColumn(
            "text", collapse_white_space(strip_punctuation("text"))
        )

    def with_emoji_count(self, reviews: DataFrame) -> DataFrame:
        """Add ``emoji_replaced``, the number of emoji that :meth:`basic_clean` replaces."""
        return reviews.withColumn(
            "emoji_replaced", cleaning.count_emoji(null_to_empty("text"), self._emoji)
        )

    def lemmatize(self, reviews: DataFrame) -> DataFrame:
        """Replace the words in ``text`` with their noun lemmas."""
        return self._lemmatizer.lemmatize(reviews).select(*reviews.columns)

    def light_schemes(self, reviews: DataFrame) -> dict[str, DataFrame]:
        """Apply the two cleaning schemes that skip spelling correction and return the results by scheme name."""
        cleaned = self.basic_clean(remove_noise(reviews)).withColumn(
            "text", lower("text")
        )
        return {CLEAN_BASIC: cleaned, LEMMATIZED: self.lemmatize(cleaned)}

    def schemes(
        self, reviews: DataFrame, spelling_mode: str = BY_WORD
    ) -> dict[str, DataFrame]:
        """Apply all three cleaning schemes and return the results by scheme name."""
        refined = self.refine(reviews, Switches.correcting(spelling_mode, tags=False))
        return {**self.light_schemes(reviews), REFINED_FULL: refined}

    def _spell_out_emoji(self, reviews: DataFrame) -> DataFrame:
        return reviews.withColumn(
            "text",
            cleaning.replace_emoji_with_names(null_to_empty("text"), self._emoji),
        )

    @cached_property
    def _emoji(self) -> dict[str, str]:
        rows = collect_small_table(self._table("emoji_names"), "emoji table")
        return dict(zip(rows["emoji"].to_pylist(), rows["emoji_name"].to_pylist()))

    @cached_property
    def _lemmatizer(self) -> Lemmatizer:
        return Lemmatizer(self._table("word_forms"))
