"""A part-of-speech (POS) tagger based on co-occurrence statistics of adjacent tags.

Adjectives tend to precede nouns, and verbs tend to follow 'to'. These patterns are learned from hand-tagged sentences
or from the unambiguous words in untagged text. A word with several readings (tag and lemma pairs) is disambiguated by
tag frequency and context. An out-of-vocabulary word takes its candidate tags from known words with the same suffix.
"""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    right,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from plaudit.cluster import checkpoint, collect_if_small, collect_small_table
from plaudit.functions.batches import tokenize_batch
from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.text import (
    WORD_CHARACTER,
    normalize_white_space,
    with_neighbours,
    extract_words_and_symbols,
)
from plaudit.operators.lookups import join_skewed
from plaudit.operators.morphology import (
    NOUN_TAG,
    SYMBOL_TAG,
    default_pos_tag,
    to_wordnet_pos,
)

CONTEXT_SIDES = ("previous", "following")
BOUNDARY_TAG = "EDGE"
SUFFIX_LENGTH = 3
# Additive smoothing that shrinks the affinity of rare tags towards the neutral value of 1.
SMOOTHING = 1.0
# Prefix that distinguishes symbols from words in space-delimited text. It is whitespace, so no token contains it.
_SYMBOL_MARK = "\t"
# Fallback readings for words and symbols whose form and suffix are both unknown.
_DEFAULT_READINGS = pa.array(
    [[{"pos_tag": NOUN_TAG}], [{"pos_tag": SYMBOL_TAG}]],
    pa.list_(
        pa.struct(
            {"pos_tag": pa.string(), "lemma": pa.string(), "tag_count": pa.float64()}
        )
    ),
)


@dataclass
class ContextTagger:
    """Context-aware POS tagger. ``affinities[side][neighbour][tag]`` is the lift of a tag given a neighbouring tag."""

    readings: DataFrame
    endings: DataFrame
    affinities: dict[str, dict[str, dict[str, float]]]

    @classmethod
    def train(cls, reviews: DataFrame, word_forms: DataFrame) -> "ContextTagger":
        """Train on the unambiguous words in untagged reviews."""
        readings = _group_readings(word_forms, "form")
        unambiguous = _tokens_in_context(_tokenize_reviews(reviews), readings).where(
            array_size("readings") == 1
        )
        return cls._from_examples(
            unambiguous.withColumn("tag", get("readings", 0)["pos_tag"]),
            readings,
            word_forms,
        )

    @classmethod
    def train_on_sentences(
        cls, sentences: DataFrame, word_forms: DataFrame
    ) -> "ContextTagger":
        """Train on ``tokens`` arrays of ``(token, pos_tag)``, adding any readings missing from ``word_forms``."""
        word_forms = checkpoint(
            _with_observed_readings(
                word_forms, sentences.select(inline("tokens")).dropna()
            )
        )
        readings = _group_readings(word_forms, "form")
        tokens = sentences.select(
            col("tokens.token").alias("tokens"), col("tokens.pos_tag").alias("tags")
        )
        examples = _tokens_in_context(
            tokens, readings, get("tags", "token_no").alias("tag")
        )
        return cls._from_examples(examples.dropna(subset="tag"), readings, word_forms)

    @classmethod
    def _from_examples(
        cls, examples: DataFrame, readings: DataFrame, word_forms: DataFrame
    ) -> "ContextTagger":
        """Fit on tokens with a known ``tag`` in one pass. The collected counts are bounded by the number of tag pairs."""
        open_class_forms = word_forms.where(to_wordnet_pos(col("pos_tag")).isNotNull())
        by_suffix = open_class_forms.groupBy(
            right("form", lit(SUFFIX_LENGTH)).alias("ending"), "pos_tag"
        )
        suffix_tags = by_suffix.agg(count("*").alias("tag_count")).withColumn(
            "lemma", lit(None).cast("string")
        )
        pairs = examples.unpivot(
            "tag",
            [col(f"{side}_tag").alias(side) for side in CONTEXT_SIDES],
            "side",
            "neighbour",
        )
        pair_counts = checkpoint(pairs.groupBy("side", "neighbour", "tag").count())
        counts = collect_small_table(pair_counts, "table of tag pairs").to_pandas()
        affinities = {
            side: _compute_tag_lift(counts[counts["side"] == side])
            for side in CONTEXT_SIDES
        }
        return cls(readings, _group_readings(suffix_tags, "ending"), affinities)

    def tag(self, reviews: DataFrame) -> DataFrame:
        """Return one row per word or symbol in each review, with its tag, lemma and word class.

        Small lookup tables are broadcast and applied to Arrow batches. Large ones are joined, with the same result.
        """
        tagged = (
            self._tag_by_joins(reviews)
            if self._shared is None
            else self._tag_in_batches(reviews)
        )
        return tagged.withColumn("word_class", to_wordnet_pos(col("pos_tag")))

    @cached_property
    def _shared(self) -> tuple[Broadcast, DataFrame] | None:
        """The broadcast disambiguator and the readings keyed by ``option_no``, or None if the tables are too large."""
        forms = collect_if_small(self.readings)
        suffixes = collect_if_small(self.endings)
        if forms is None or suffixes is None:
            return None
        arrays = (
            table["readings"].combine_chunks().cast(_DEFAULT_READINGS.type, safe=False)
            for table in (forms, suffixes)
        )
        reading_lists = pa.concat_arrays([*arrays, _DEFAULT_READINGS])
        spark = self.readings.sparkSession
        disambiguator = _ReadingDisambiguator(
            forms["form"], suffixes["ending"], reading_lists, self.affinities
        )
        candidates = pa.Table.from_struct_array(reading_lists.flatten())
        indexed_candidates = spark.createDataFrame(
            candidates.append_column("option_no", [np.arange(len(candidates))])
        )
        return spark.sparkContext.broadcast(disambiguator), checkpoint(
            indexed_candidates
        )

    def _tag_in_batches(self, reviews: DataFrame) -> DataFrame:
        """Tag with an Arrow UDF. Tags and lemmas do not depend on ``token``, so dropping it prunes its tokenization."""
        disambiguator, candidates = self._shared

        @arrow_udf("options array<int>, forms array<string>")
        def choose_readings(texts: pa.Array) -> pa.Array:
            return disambiguator.value.choose(texts)

        delimited = regexp_replace(
            normalize_white_space("text"),
            f"[^a-z {WORD_CHARACTER}]",
            f" {_SYMBOL_MARK}$0 ",
        )
        form = get("forms", "token_no")
        return (
            reviews.select(
                "review_id",
                "text",
                with_pushdown_barrier(choose_readings(lower(delimited))).alias(
                    "chosen"
                ),
            )
            .select(
                "review_id",
                extract_words_and_symbols("text").alias("tokens"),
                "chosen.*",
            )
            .select(
                "review_id",
                "tokens",
                "forms",
                posexplode("options").alias("token_no", "option_no"),
            )
            .join(broadcast(candidates), "option_no", "left")
            .select(
                "review_id",
                "token_no",
                get("tokens", "token_no").alias("token"),
                coalesce("pos_tag", default_pos_tag(form)).alias("pos_tag"),
                coalesce("lemma", form).alias("lemma"),
            )
        )

    def _tag_by_joins(self, reviews: DataFrame) -> DataFrame:
        def with_sort_key(reading: Column) -> Column:
            score = reading["tag_count"].cast("double")
            for side in CONTEXT_SIDES:
                affinity_map = from_json(
                    lit(json.dumps(self.affinities[side])),
                    "map<string, map<string, double>>",
                )
                score *= coalesce(
                    affinity_map[col(f"{side}_tag")][reading["pos_tag"]], lit(1.0)
                )
            return struct((-score).alias("rarity"), reading.alias("reading"))

        best_reading = array_min(transform("options", with_sort_key))["reading"]
        return (
            _tokens_in_context(_tokenize_reviews(reviews), self.readings, "review_id")
            .withColumn(
                "ending", when(isnull("readings"), right("form", lit(SUFFIX_LENGTH)))
            )
            .transform(
                join_skewed,
                self.endings.withColumnRenamed("readings", "guesses"),
                ["ending"],
                "left",
            )
            .withColumn("options", coalesce("readings", "guesses"))
            .withColumn(
                "chosen",
                when(array_size("options") > 1, best_reading).otherwise(
                    get("options", 0)
                ),
            )
            .select(
                "review_id",
                "token_no",
                "token",
                coalesce("chosen.pos_tag", default_pos_tag(col("token"))).alias(
                    "pos_tag"
                ),
                coalesce("chosen.lemma", "form").alias("lemma"),
            )
        )


class _ReadingDisambiguator:
    """Selects the most likely reading of each token in a batch of texts.

    ``reading_lists`` concatenates the candidate readings for ``forms``, ``suffixes`` and the defaults, in that order.
    Each candidate is identified by its index in the flattened array.
    """

    def __init__(
        self,
        forms: pa.ChunkedArray,
        suffixes: pa.ChunkedArray,
        reading_lists: pa.ListArray,
        affinities: dict,
    ):
        tags, lemmas, counts = reading_lists.flatten().flatten()
        tagset = [BOUNDARY_TAG, *tags.drop_null().unique().to_pylist()]
        self.forms = forms.combine_chunks()
        self.endings = suffixes.combine_chunks()
        self.first = reading_lists.offsets.to_numpy()[:-1]
        self.n_options = reading_lists.value_lengths().to_numpy()
        self.edge = tagset.index(BOUNDARY_TAG)
        self.tags = _index_in(tags, pa.array(tagset))
        self.counts = counts.to_numpy(zero_copy_only=False)
        self.is_complete = np.asarray(pc.and_(tags.is_valid(), lemmas.is_valid()))
        # A null tag is encoded as -1, which indexes the last column.
        self.previous, self.following = (
            np.array(
                [
                    [
                        affinities[side].get(neighbour, {}).get(tag, 1.0)
                        for tag in (*tagset, None)
                    ]
                    for neighbour in tagset
                ]
            )
            for side in CONTEXT_SIDES
        )

    def choose(self, texts: pa.Array) -> pa.Array:
        """Return each text's selected candidate indices as ``options``, plus ``forms`` where the tag or lemma is null.

        Texts must be lowercase and space-delimited, with each symbol prefixed by ``_SYMBOL_MARK``.
        """
        batch = tokenize_batch(texts)
        distinct = pa.array(batch.distinct, pa.string())
        forms = pc.utf8_ltrim(distinct, _SYMBOL_MARK)
        is_symbol = np.asarray(pc.starts_with(distinct, _SYMBOL_MARK))
        list_ids, context_tags = (
            values[batch.codes] for values in self._look_up(forms, is_symbol)
        )
        is_first_token = np.diff(batch.rows, prepend=-1) != 0
        prev_tags = np.where(is_first_token, self.edge, np.roll(context_tags, 1))
        next_tags = np.where(
            np.roll(is_first_token, -1), self.edge, np.roll(context_tags, -1)
        )

        def score_candidates(tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            tags = self.tags[candidates]
            return (
                self.counts[candidates]
                * self.previous[prev_tags[tokens], tags]
                * self.following[next_tags[tokens], tags]
            )

        best = self.first[list_ids]
        n_candidates = self.n_options[list_ids]
        pending = np.arange(len(list_ids))
        for rank in range(1, n_candidates.max(initial=0)):
            pending = pending[n_candidates[pending] > rank]
            alternatives = self.first[list_ids[pending]] + rank
            is_better = score_candidates(pending, alternatives) > score_candidates(
                pending, best[pending]
            )
            best[pending[is_better]] = alternatives[is_better]
        fallback_forms = forms.take(pa.array(batch.codes, mask=self.is_complete[best]))
        offsets = np.searchsorted(batch.rows, np.arange(len(texts) + 1))
        columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (best, fallback_forms)
        ]
        return pa.StructArray.from_arrays(columns, ["options", "forms"])

    def _look_up(
        self, forms: pa.Array, is_symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each form's candidate list index (exact match, then suffix, then default) and its context tag."""
        form_idx = _index_in(forms, self.forms)
        suffix_idx = _index_in(
            pc.utf8_slice_codeunits(forms, -SUFFIX_LENGTH), self.endings
        )
        default_idx = len(self.forms) + len(self.endings) + is_symbol.astype(int)
        list_ids = np.select(
            [form_idx >= 0, suffix_idx >= 0],
            [form_idx, len(self.forms) + suffix_idx],
            default_idx,
        )
        top_tags = self.tags[self.first]
        return (
            list_ids,
            top_tags[
                np.where(
                    (form_idx >= 0) & (top_tags[form_idx] >= 0), form_idx, default_idx
                )
            ],
        )


def _index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def _group_readings(readings: DataFrame, key: str) -> DataFrame:
    """Collect each key's ``readings`` (at most one per tag) into an array, most frequent first."""
    reading = struct(
        (-col("tag_count")).alias("rarity"), "pos_tag", "lemma", "tag_count"
    )
    grouped = readings.groupBy(key).agg(
        sort_array(collect_list(reading)).alias("readings")
    )
    return checkpoint(grouped)


def _with_observed_readings(
    word_forms: DataFrame, tagged_tokens: DataFrame
) -> DataFrame:
    """Count readings in tagged tokens, using ``word_forms`` as a prior worth one pseudo-count per word.

    A reading missing from ``word_forms`` takes the lemma of one whose tag has the same first letter, falling back
    to the form itself.
    """
    observed = tagged_tokens.groupBy(lower("token").alias("form"), "pos_tag").agg(
        count("*").alias("n_seen")
    )
    prior = try_divide("tag_count", F.sum("tag_count").over(Window.partitionBy("form")))
    related_lemma = F.min("lemma").over(
        Window.partitionBy("form", substring("pos_tag", 1, 1))
    )
    return word_forms.join(observed, ["form", "pos_tag"], "full").select(
        "form",
        "pos_tag",
        coalesce("lemma", related_lemma, "form").alias("lemma"),
        (zeroifnull("n_seen") + zeroifnull(prior)).alias("tag_count"),
    )


def _tokenize_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", extract_words_and_symbols("text").alias("tokens")
    )


def _tokens_in_context(
    texts: DataFrame, readings: DataFrame, *passthrough: Column | str
) -> DataFrame:
    """Explode ``tokens`` and add each token's ``readings`` and the most frequent tags of its two neighbours."""
    tokens = (
        texts.select(
            "*", posexplode(with_neighbours(col("tokens"))).alias("token_no", "context")
        )
        .select(
            *passthrough,
            "token_no",
            col("context.word").alias("token"),
            "context.previous",
            "context.following",
        )
        .withColumn("form", lower("token"))
        .transform(join_skewed, readings, ["form"], "left")
    )
    top_tags = readings.select("form", get("readings", 0)["pos_tag"]).toDF(
        "neighbour", "usual_tag"
    )
    for side in CONTEXT_SIDES:
        tokens = (
            tokens.withColumn("neighbour", lower(side))
            .transform(join_skewed, top_tags, ["neighbour"], "left")
            .withColumn(
                f"{side}_tag",
                coalesce("usual_tag", default_pos_tag(col(side)), lit(BOUNDARY_TAG)),
            )
            .drop("neighbour", "usual_tag")
        )
    return tokens


def _compute_tag_lift(counts: pd.DataFrame) -> dict[str, dict[str, float]]:
    observed = counts.pivot(index="neighbour", columns="tag", values="count").fillna(0)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        counts["count"].sum(), 1
    )
    return ((observed + SMOOTHING) / (expected + SMOOTHING)).to_dict("index")
