"""Load a job's input tables and prepare them for the operators."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from plaudit.cluster import checkpoint, spread
from plaudit.models.context_tagger import ContextTagger
from plaudit.operators import lexical, outside_scorer, pages, splits, word_tables
from plaudit.operators.refining import RAW, ReviewPreprocessor, union_schemes
from plaudit.sources.tables import Tables


class Inputs(Tables):
    """Lazily loaded input tables. A data directory only needs to contain the tables that its jobs read."""

    def texts(self, *columns: str) -> DataFrame:
        """Return ``review_id``, ``text`` and the given columns for all reviews, partitioned for text processing."""
        return self.spread("reviews").select("review_id", *columns, "text")

    def labelled_texts(self, *columns: str) -> DataFrame:
        """Return :meth:`texts` for labelled reviews only, including ``gold_label``."""
        return splits.filter_labelled(self.texts(*columns, "gold_label"))

    def holdout(self) -> DataFrame:
        """Return the labelled texts with their unstratified train/test assignment in ``side``."""
        return spread(splits.holdout(self.labels("text")), "review_id")

    def stratified(self) -> DataFrame:
        """Return the labelled texts with their class-stratified train/test assignment in ``side``."""
        return spread(splits.stratified(self.labels("text")), "review_id")

    def labelled_in_all_schemes(self) -> DataFrame:
        """Return the labelled reviews in raw form and under each cleaning scheme, identified by ``scheme``."""
        raw = self.labelled_texts()
        return checkpoint(union_schemes({RAW: raw, **self.refiner().schemes(raw)}))

    def labels(self, *columns: str) -> DataFrame:
        """Return ``review_id``, ``gold_label`` and the given columns for the labelled reviews."""
        return splits.filter_labelled(self.read("reviews")).select(
            "review_id", "gold_label", *columns
        )

    def parsed_pages(self) -> DataFrame:
        return pages.parse_pages(self.spread("review_pages"))

    def predictions(self) -> DataFrame:
        """Return the latest prediction per review and pretrained model."""
        return outside_scorer.get_latest_predictions(self.spread("model_scores"))

    def lexicon(self) -> DataFrame:
        return word_tables.parse_opinion_lexicon(self.read("opinion_lines"))

    def word_strengths(self) -> DataFrame:
        return lexical.word_strengths(self.read("word_forms"), self.read("word_senses"))

    def tagger(self) -> ContextTagger:
        """Train a tagger on ``tagged_sentences`` if that table exists, otherwise on the reviews."""
        if self.folder.has("tagged_sentences.parquet"):
            return ContextTagger.train_on_sentences(
                self.spread("tagged_sentences"), self.read("word_forms")
            )
        return ContextTagger.train(self.texts(), self.read("word_forms"))

    def sense_scorer(
        self, context_tags: bool = False
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a word-sense scorer for ``(review_id, text)`` that uses most-frequent or context-based POS tags."""
        if not context_tags:
            return partial(lexical.sense_scores, strengths=self.word_strengths())
        tagger = self.tagger()
        senses = self.read("word_senses")
        return lambda texts: lexical.tagged_sense_scores(
            texts, tagger.tag(texts), senses
        )

    def vectors(self) -> DataFrame:
        return word_tables.parse_word_vectors(self.spread("vector_lines"))

    def refiner(self) -> ReviewPreprocessor:
        return ReviewPreprocessor(self.read)
