"""Detect toxic passages as maximal-scoring segments of per-word log-odds.

1. Estimate toxic vs. clean log-odds from labelled documents using hierarchical Dirichlet priors (MacKay and Peto,
   1995): a word's prior is centred on its stem, and a stem's on the next shorter stem. Rare or unseen inflections
   therefore back off to their stem, while a frequent harmless word overrides a toxic stem. Words that are not clearly
   toxic are pooled and share a background log-odds slightly below zero.
2. Find all maximal segments of a text in one linear scan (Ruzzo and Tompa, 1999), so that a short toxic passage is
   not diluted by a long text.
3. Compute each segment's E-value. Segment scores of clean text follow an extreme-value distribution (Karlin and
   Altschul, 1990): the expected number of segments scoring at least s in n words is about K n exp(-lambda s).
4. Sum ln(1 + 1/E) over a document's segments to get its evidence, and calibrate it to a probability with a sigmoid.

The distribution and the sigmoid are fitted on the labelled documents, scored with leave-one-out word counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_valid_utf8,
    md5,
    size,
    struct,
    substring,
    transform,
    when,
)

from plaudit.cluster import checkpoint
from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.llm.scaling import sample_by_hash, look_up, materialize
from plaudit.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    tokenize_texts,
    map_slices,
    group_by_text,
    iter_slices,
    to_struct_array,
)

MAX_EXAMPLES = 100_000
STEM_LENGTHS = (3, 5, 7)
# A clearly toxic word is at least about 7x more likely in toxic text. Capping the share keeps log-odds finite.
MIN_LOG_ODDS = 2.0
MAX_TOXIC_SHARE = 0.999
# Each term gets three log-odds variants, computed after subtracting these (toxic, clean) counts.
LEAVE_ONE_OUT_OFFSETS = {
    "log_odds": (0, 0),
    "less_one_toxic": (1, 0),
    "less_one_clean": (0, 1),
}
MAX_E_VALUE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """JSON-serializable model parameters. The default model scores every text as zero.

    ``log_odds`` is keyed by words and by stems in the form ``5:grumb``. A word uses its most specific entry, falling
    back to ``background`` if that entry is zero or there is no match.
    """

    log_odds: dict[str, float] = field(default_factory=dict)
    background: float = -1.0
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    intercept: float = -math.inf


class Segment(NamedTuple):
    """An inclusive word range from ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, toxic)``, hash-sampling at most ``max_examples`` documents.

    The model stores all clearly toxic words and stems in the sample, plus the exceptions to those stems. Null ids,
    texts and labels are ignored. Examples are deduplicated by id and by text, and are toxic if any duplicate is.
    A word is counted once per document, and a stem once for each of its words. Returns the default model if either
    class is missing or no word is clearly toxic.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_examples))
    counts = checkpoint(
        _sum_counts(
            examples.mapInArrow(
                _count_words, "word string, n_toxic long, n_clean long"
            ),
            "word",
        )
    )
    total_toxic, total_clean = _sum_counts(counts).first()
    if not total_toxic or not total_clean:
        return ToxicityModel()
    terms = _compute_term_log_odds(
        counts, total_toxic / (total_toxic + total_clean)
    ).collect()
    toxic_words = [term for term in terms if term.log_odds and term.is_word]
    if not toxic_words:
        return ToxicityModel()
    background_toxic_rate = 1 - sum(word.n_toxic for word in toxic_words) / (
        total_toxic + 1
    )
    background_clean_rate = 1 - sum(word.n_clean for word in toxic_words) / (
        total_clean + 1
    )
    background = math.log(background_toxic_rate / background_clean_rate)

    def scan_leave_one_out(is_toxic: bool, variant: str) -> DataFrame:
        scan = _scan_segments(
            docs.sparkSession, {term.term: term[variant] for term in terms}, background
        )
        return examples.filter(col("is_toxic") == is_toxic).select(
            "is_toxic", scan.alias("scan")
        )

    scans = checkpoint(
        scan_leave_one_out(True, "less_one_toxic").unionByName(
            scan_leave_one_out(False, "less_one_clean")
        )
    )
    decay, log_rate = _fit_extreme_values(scans.filter(~col("is_toxic")))
    evidence_counts = scans.groupBy(
        F.round(_log_evidence(col("scan"), decay, log_rate), 2), "is_toxic"
    ).count()
    slope, intercept = _fit_sigmoid(
        *np.array(sorted(evidence_counts.collect()), float).T
    )
    log_odds = {term.term: term.log_odds for term in terms}
    return ToxicityModel(log_odds, background, decay, log_rate, slope, intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = MAX_E_VALUE
) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its significant ``passages``.

    Each passage has zero-based character offsets ``start`` and ``end`` (exclusive), ``log_odds`` and ``e_value``.
    Null and empty texts get no passages and the lowest score. Scores depend only on the text, so duplicate rows score
    the same. Other columns are preserved unless they clash with the added names. Empty input gives empty output.
    """
    scan = col("passages")

    def with_e_value(segment: Column) -> Column:
        return segment.withField(
            "e_value",
            exp(-_neg_log_e_value(segment, scan, model.decay, model.log_rate)),
        )

    passages = F.filter(
        transform(scan.segments, with_e_value),
        lambda passage: passage.e_value <= max_e_value,
    )
    scanned = docs.withColumn(
        "passages", _scan_segments(docs.sparkSession, model.log_odds, model.background)
    )
    return scanned.withColumn("score", _probability(scan, model)).withColumn(
        "passages", passages
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, leaving the columns unchanged."""
    scan = _scan_segments(docs.sparkSession, model.log_odds, model.background)
    scanned = docs.select(
        struct("*").alias("row"), with_pushdown_barrier(scan).alias("scan")
    )
    return scanned.filter(_probability(col("scan"), model) < threshold).select("row.*")


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return all maximal segments given positive ``(position, score)`` hits. Other words score ``background``.

    A segment is not extended if the result would only tie with its best subsegment.
    """
    segments: list[Segment] = []
    predecessors: list[int] = (
        []
    )  # Each segment's nearest predecessor with a lower start score; keeps the scan linear.
    cumulative_score, prev_position = 0.0, -1
    for position, score in hits:
        cumulative_score += (position - prev_position - 1) * background
        candidate = Segment(
            position, position, cumulative_score, cumulative_score + score
        )
        cumulative_score = candidate.after
        prev_position = position
        index = len(segments) - 1
        while index >= 0 and (
            segments[index].before >= candidate.before
            or segments[index].after < candidate.after
        ):
            earlier = segments[index]
            next_index = predecessors[index]
            if earlier.before < candidate.before:
                candidate = Segment(
                    earlier.first, position, earlier.before, candidate.after
                )
                del segments[index:], predecessors[index:]
            index = next_index
        segments.append(candidate)
        predecessors.append(index)
    return segments


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("is_toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    sampled_labels = sample_by_hash(doc_labels, "doc_id", max_examples)
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    deduped = labelled.groupBy(md5("text")).agg(
        F.first("text").alias("text"), F.max("is_toxic").alias("is_toxic")
    )
    return deduped.select(make_valid_utf8("text").alias("text"), "is_toxic")


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase runs of Unicode letters, marks and numbers, preserving character offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return tokenize_texts(normalized, PUNCTUATION_SPLIT_TABLE)


def _dictionary_encode(words: TokenizedTexts) -> tuple[np.ndarray, pa.Array]:
    """Return each word's dictionary code and the vocabulary indexed by code."""
    encoded = words.spelled().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.cast(pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            words = _words(batch["text"][rows])
            is_toxic = batch["is_toxic"][rows].to_numpy(zero_copy_only=False)
            codes, vocab = _dictionary_encode(words)
            text_indices = np.repeat(np.arange(len(is_toxic)), np.diff(words.firsts))
            pair_keys = np.sort(codes.astype(np.int64) * len(is_toxic) + text_indices)
            word_ids, text_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(is_toxic)
            )
            counts = np.bincount(
                2 * word_ids + is_toxic[text_ids], minlength=2 * len(vocab)
            )
            yield pa.record_batch(
                {"word": vocab, "n_toxic": counts[1::2], "n_clean": counts[::2]}
            )


def _sum_counts(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
    )


def _compute_term_log_odds(counts: DataFrame, toxic_share: float) -> DataFrame:
    """Compute log-odds for clearly toxic stems and words, with zero for other direct children of a toxic stem.

    At each level, a term's share of toxic occurrences is smoothed towards its parent stem's. The prior is worth about
    one occurrence in the minority class, so a single occurrence is never decisive, however rare toxic text is.
    """
    prior_count = 1 / (toxic_share * (1 - toxic_share))

    def posterior(variant: str) -> Column:
        count_offsets = zip(("n_toxic", "n_clean"), LEAVE_ONE_OUT_OFFSETS[variant])
        toxic, clean = (
            greatest(col(count_col) - offset, lit(0))
            for count_col, offset in count_offsets
        )
        return (
            (toxic + prior_count * col("prior")[variant])
            / (toxic + clean + prior_count)
        ).alias(variant)

    def log_odds(share: Column) -> Column:
        capped = least(share, lit(MAX_TOXIC_SHARE))
        log_ratio = log(capped / (1 - capped) * ((1 - toxic_share) / toxic_share))
        return when(log_ratio >= MIN_LOG_ODDS, log_ratio).otherwise(0.0)

    levels: list[DataFrame] = []
    for parent_length, length in zip((None, *STEM_LENGTHS), (*STEM_LENGTHS, None)):
        level = (
            _sum_counts(counts, substring("word", 1, length).alias("word"))
            if length
            else counts
        )
        if parent_length:
            stems = levels[-1].selectExpr("word AS stem", "share AS prior")
            level = look_up(
                level.withColumn("stem", substring("word", 1, parent_length)),
                stems,
                "stem",
                spread_by="word",
            )
        else:
            level = level.withColumn(
                "prior",
                struct(
                    *(
                        lit(toxic_share).alias(variant)
                        for variant in LEAVE_ONE_OUT_OFFSETS
                    )
                ),
            )
        term = concat(lit(f"{length}:" if length else ""), "word")
        new_cols = {
            "term": term,
            "is_word": lit(not length),
            "share": struct(*map(posterior, LEAVE_ONE_OUT_OFFSETS)),
        }
        level = level.drop("stem").withColumns(new_cols)
        levels.append(materialize(level) if length else level)
    is_relevant = log_odds(greatest("share.less_one_clean", "prior.less_one_clean")) > 0
    relevant = reduce(DataFrame.unionByName, levels).filter(is_relevant)
    scored = relevant.withColumns(
        {variant: log_odds(col("share")[variant]) for variant in LEAVE_ONE_OUT_OFFSETS}
    )
    return scored.drop("word", "prior", "share")


def _scan_segments(
    spark: SparkSession, log_odds: dict[str, float], background: float
) -> Column:
    """Return a struct column with the word count and maximal segments of ``text``."""
    lookup = spark.sparkContext.broadcast(
        (pa.array(log_odds, pa.string()), pa.array(log_odds.values(), pa.float64()))
    )

    @arrow_udf(
        "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
    )
    def scan_segments(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_scan_texts, *lookup.value, background), texts)

    return scan_segments(make_valid_utf8("text"))


def _scan_texts(
    terms: pa.Array, log_odds: pa.Array, background: float, texts: pa.Array
) -> pa.Array:
    words = _words(texts)
    codes, vocab = _dictionary_encode(words)
    stems = (
        pc.binary_join_element_wise(str(n), pc.utf8_slice_codeunits(vocab, 0, n), ":")
        for n in STEM_LENGTHS
    )
    most_specific = pc.coalesce(
        *(pc.index_in(form, terms) for form in reversed([*stems, vocab]))
    )
    weights = log_odds.take(most_specific).fill_null(0).to_numpy()[codes]
    hits = np.flatnonzero(weights)
    rows = []
    for text_hits in np.split(hits, np.flatnonzero(np.diff(words.texts_of(hits))) + 1):
        scored = zip((text_hits - text_hits[:1]).tolist(), weights[text_hits].tolist())
        rows += [
            (text_hits[0] + s.first, text_hits[0] + s.last, s.after - s.before)
            for s in find_maximal_segments(scored, background)
        ]
    segments = np.array(
        rows, [("first", np.int64), ("last", np.int64), ("log_odds", float)]
    )
    start, end = words.character_spans(segments["first"], segments["last"])
    spans = to_struct_array(start=start, end=end, log_odds=segments["log_odds"].copy())
    spans_by_text = group_by_text(words.texts_of(segments["first"]), len(texts), spans)
    return to_struct_array(n_words=np.diff(words.firsts), segments=spans_by_text)


def _fit_extreme_values(clean_scans: DataFrame) -> tuple[float, float]:
    """Estimate lambda and ln K from the number of segments in clean text and their excess over the minimum score.

    Smooths with one pseudo-segment with an excess of one, since lambda is one for exact log-odds.
    """
    excess = aggregate(
        "scan.segments",
        lit(0.0),
        lambda acc, segment: acc + segment.log_odds - MIN_LOG_ODDS,
    )
    totals = clean_scans.agg(
        F.sum("scan.n_words"), F.sum(size("scan.segments")), F.round(F.sum(excess), 6)
    )
    n_words, n_segments, total_excess = totals.first()
    decay = (n_segments + 1) / (total_excess + 1)
    return decay, math.log((n_segments + 1) / n_words) + decay * MIN_LOG_ODDS


def _neg_log_e_value(
    segment: Column, scan: Column, decay: float, log_rate: float
) -> Column:
    """Return the negative log of a segment's E-value."""
    return decay * segment.log_odds - log_rate - log(scan.n_words)


def _log_evidence(scan: Column, decay: float, log_rate: float) -> Column:
    """Return log1p of the sum of ln(1 + 1/E) over all segments."""
    neg_log_e = transform(
        scan.segments, lambda segment: _neg_log_e_value(segment, scan, decay, log_rate)
    )
    zero = lit(0.0)
    return log1p(
        aggregate(
            neg_log_e,
            zero,
            lambda acc, x: acc + greatest(x, zero) + log1p(exp(-F.abs(x))),
        )
    )


def _probability(scan: Column, model: ToxicityModel) -> Column:
    return 1 / (
        1
        + exp(
            -model.intercept
            - model.slope * _log_evidence(scan, model.decay, model.log_rate)
        )
    )


def _fit_sigmoid(
    evidence: np.ndarray, is_toxic: np.ndarray, count: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Platt scaling. Smoothed targets keep them finite when the classes are separable."""
    n_toxic = count @ is_toxic
    n_clean = count @ (1 - is_toxic)
    target = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([evidence, np.ones_like(evidence)])
    coefficients = np.zeros(2)
    for _ in range(200):
        probability = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (
            design.T * count * probability * (1 - probability)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (count * (target - probability)))
        coefficients += step / max(1.0, np.abs(step).max())
    return max(0.0, float(coefficients[0])), float(coefficients[1])
