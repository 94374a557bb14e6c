"""Tests for the maximal-segment scan against a reference implementation, and for the model's held-out accuracy."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from plaudit.llm import queries, toxicity
from plaudit.llm.scaling import sample_by_hash
from tests.llm.odd_texts import EDGE_CASE_TEXTS

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
# Synthetic insults and filler words.
INSULTS = ["grumblor", "snärfle", "blatherk"]
FILLER = [f"w{number}" for number in range(40)]


def reference_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (sum(scores[start:end]), start - end, start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
    ]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = reference_maximal_segments(scores[:start], offset)
    right = reference_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end - 1, total), *right]


@pytest.fixture(scope="module")
def model(frame):
    rng, rows = random.Random(4), []
    for doc_id in range(400):
        words = rng.choices(FILLER, k=30) + rng.choices(
            INSULTS, k=3 * (doc_id % 8 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (8, 0),
        (500, 1),
    ]
    docs_df = frame(
        [*rows, rows[0], (500, None), (None, "w1")],
        DOCS,
        clashing="toxic is_toxic term",
    )
    return toxicity.fit_toxicity(docs_df, frame(labels, LABELS, clashing="text"))


def test_scan_finds_all_maximal_segments():
    rng = random.Random(1)
    for _ in range(1500):
        scores = rng.choices([-1, 1, 2, 5], [9, 2, 1, 1], k=rng.randrange(30))
        segments = toxicity.find_maximal_segments(
            [(index, score) for index, score in enumerate(scores) if score > 0], -1
        )
        assert [
            (s.first, s.last, s.after - s.before) for s in segments
        ] == reference_maximal_segments(scores)


def test_finds_all_toxic_passages_in_long_text(frame, model):
    clean_text = " ".join(FILLER * 500)
    first = "GRUMBLOR w1, “snärfle” blatherk"
    second = "Snärfles w2 grumblor—blatherk"
    text = f"İé {clean_text} {first} {clean_text} {second}"
    toxic, clean = sorted(
        toxicity.score_toxicity(
            frame([(1, text), (2, clean_text)], DOCS), model
        ).collect()
    )
    assert [text[passage.start : passage.end] for passage in toxic.passages] == [
        first,
        second,
    ]
    assert toxic.score > 0.7 and clean.score < 0.05 and clean.passages == []


def test_unseen_inflection_falls_back_to_stem_and_frequent_word_overrides_stem(frame):
    rng, rows = random.Random(5), []
    for doc_id in range(400):
        inflections = [
            f"grumblor{doc_id}{suffix}" for suffix in "abcdefgh" if doc_id % 8 == 0
        ]
        words = (
            rng.choices(FILLER, k=30)
            + inflections
            + ["grumblorberry"] * (doc_id % 8 == 1)
        )
        rows.append((doc_id, " ".join(words)))
    labels_df = frame([(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)], LABELS)
    fitted_model = toxicity.fit_toxicity(frame(rows, DOCS), labels_df)
    test_df = frame(
        [(1, "w1 grumblorish w2 grumblest"), (2, "w1 grumblorberry w2 grumblorberry")],
        DOCS,
    )
    unseen, clean = sorted(toxicity.score_toxicity(test_df, fitted_model).collect())
    assert (
        unseen.score > 0.3
        and unseen.passages
        and clean.score < 0.05
        and not clean.passages
    )


def test_large_vocabulary_retains_rare_terms(frame):
    # Inflections of a synthetic insult, each occurring once.
    insults = [f"grumblor{number}" for number in range(110_000)]
    clean_text = " ".join(f"w{number}" for number in range(3000))
    texts = [" ".join(insults[start::20]) for start in range(20)] + [
        f"{clean_text} {number}" for number in range(400)
    ]
    labels_df = frame(
        [(doc_id, int(doc_id < 20)) for doc_id in range(len(texts))], LABELS
    )
    fitted_model = toxicity.fit_toxicity(frame(enumerate(texts), DOCS), labels_df)
    assert sum(fitted_model.log_odds.get(word, 0) > 0 for word in insults) == len(
        insults
    )


def test_edge_case_rows_get_minimum_score_and_pass_filter(frame, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "w1"), (None, "w1")]
    docs_df = frame(
        [*rows, (99, " ".join(INSULTS))], DOCS, clashing="score passages scan row"
    )
    scores = sorted(
        row.score for row in toxicity.score_toxicity(docs_df, model).collect()
    )
    assert 0 < scores[0] == scores[-2] < 0.05 < 0.7 < scores[-1] <= 1
    filtered_df = toxicity.drop_toxic(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == len(rows)
    assert toxicity.score_toxicity(frame([], DOCS), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)], [(1, 1), (2, 0)]]
)
def test_scores_are_zero_with_too_few_labels(frame, labels):
    docs_df = frame([(1, "grumblor"), (2, "w1")], DOCS)
    fitted_model = toxicity.fit_toxicity(docs_df, frame(labels, LABELS))
    assert [
        row.score for row in toxicity.score_toxicity(docs_df, fitted_model).collect()
    ] == [0, 0]


def test_sample_by_hash_returns_lowest_hashes_up_to_limit(spark):
    df = spark.range(50_000)
    assert (
        sample_by_hash(df, "id", 70).collect()
        == df.orderBy(xxhash64("id")).limit(70).collect()
    )


@pytest.mark.parametrize(
    "scale", ["sf0.01", "sf0.1"], ids=["few labels", "many labels"]
)
def test_held_out_recall_and_specificity_exceed_thresholds(spark, samples, scale):
    input_dir = str(samples / scale)
    held_out_df = queries.toxicity_scores(spark, input_dir).filter("held_out")
    labelled_df = held_out_df.join(queries.read(spark, input_dir, "labels"), "doc_id")
    confusion = Counter(map(tuple, labelled_df.select("toxic", "predicted").collect()))
    assert (
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
        and confusion[0, 0] / (confusion[0, 0] + confusion[0, 1]) > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, samples, tmp_path):
    input_dir = samples / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(input_dir / "documents.parquet")
    flip_held_out_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = queries.read(spark, str(input_dir), "labels").selectExpr(
        "doc_id", flip_held_out_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert queries.train_toxicity_model(
        spark, str(tmp_path)
    ) == queries.train_toxicity_model(spark, str(input_dir))
