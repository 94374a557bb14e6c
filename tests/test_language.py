"""Tests for spelling correction, word segmentation and POS tagging. All misspelled text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from plaudit.cluster import create_summary_df
from plaudit.models.context_tagger import ContextTagger
from plaudit.operators import morphology, spelling
from plaudit.plans import language, language_sql, sentiment
from plaudit.plans.inputs import Inputs
from tests.brute_force import alignment_distance
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_values,
)

SENTENCES = [
    "the staff were friendly and the mortgage was approved within a week",
    "my sister would never recommend this branch because the manager was rude",
    "the online portal keeps getting better and the statement looks clear",
    "we opened the account on friday and signed the paperwork later",
    "another problem with the deposit cost me hours at the office",
]


def test_spelling_suggestions_match_brute_force_search(spark, tables):
    rng = random.Random(2)

    def generate_words(count: int) -> list[str]:
        return sorted(
            {"".join(rng.choices("abcé", k=rng.randint(1, 10))) for _ in range(count)}
        )

    dictionary = {term: rng.choice([1, 2, 2**62]) for term in generate_words(150)}
    words = generate_words(150)
    tables.add("spelling_terms", "term frequency", list(dictionary.items()))
    tables.add("reviews", "text", [" ".join(words), None])
    expected = []
    for word in sorted(set(words) - set(dictionary)):
        distance, _, term = min(
            (alignment_distance(word, term), -count, term)
            for term, count in dictionary.items()
        )
        expected.append(
            (word, 1, term, distance) if distance <= 2 else (word, 1, word, None)
        )
    assert (
        collect_rows(language.suggest_spelling_corrections(spark, tables.path))
        == expected
    )


def test_reviews_are_corrected_word_by_word(spark, tables, either_join):
    tables.add(
        "spelling_terms", "term frequency", [("the", 9), ("bank", 5), ("abc", 1)]
    )
    tables.add(
        "reviews",
        "text",
        ["Teh BNAK, teh bank; zzzzzz!", "ca", "the  bank", "...", None],
    )
    expected = [
        ("the bank the bank zzzzzz", 3, 1),
        ("ca", 0, 1),
        ("the bank", 0, 0),
        ("", 0, 0),
        ("", 0, 0),
    ]
    assert (
        collect_rows(
            language.correct_review_spelling(spark, tables.path),
            "text",
            "n_corrected",
            "n_unknown",
        )
        == expected
    )


def test_frequent_typos_use_udf_and_rare_typos_use_join_above_broadcast_limit(
    spark, tables, limit_broadcasts, capsys
):
    tables.add("spelling_terms", "term frequency", [("the", 9), ("bank", 5)])
    rare_typo_texts = [f"teh bank{number} zelax" for number in range(90, 130)]
    tables.add("reviews", "text", ["Teh bank, Zelax"] * 20 + rare_typo_texts + [None])
    limit_broadcasts(4_000)
    corrected_df = language.correct_review_spelling(spark, tables.path)
    plan = get_physical_plan(corrected_df, capsys)
    assert "ArrowEvalPython" in plan and "SortMergeJoin" in plan
    assert_same_rows(corrected_df, run_sql(language_sql.CORRECTED_REVIEWS, tables.root))


def test_lemmatization_uses_noun_lemmas_and_is_not_recursive(
    spark, tables, either_join
):
    word_forms = [
        ("axes", "NNS", "axis", 3),
        ("axes", "NN", "axe", 3),
        ("axe", "NN", "ax", 1),
        ("was", "VBD", "be", 9),
    ]
    tables.add("word_forms", "form pos_tag lemma tag_count", word_forms)
    tables.add("reviews", "text", ["Axes was axes, axe", None])
    assert collect_rows(language.lemmatize_reviews(spark, tables.path)) == [
        (1, "axe was axes, ax", 2),
        (2, "", 0),
    ]


def test_suffix_rules_find_singulars_in_the_dictionary(spark, tables):
    tables.add(
        "spelling_terms",
        "term frequency",
        [(term, 1) for term in "fee branch policy base bas i".split()],
    )
    tables.add("reviews", "text", ["Fees branches policies bases is zelaxes"])
    assert collect_rows(language.lemmatize_reviews_by_suffix(spark, tables.path)) == [
        (1, "fee branch policy base is zelaxes", 4)
    ]


def test_word_break_repair_merges_left_to_right_and_splits_by_exact_frequency(
    spark, tables, either_join
):
    term_frequencies = {
        "xy": 1,
        "yx": 1,
        "a": 2**62,
        "bc": 2**62,
        "ab": 2**62 + 1,
        "c": 2**62,
        "d": 2,
        "dd": 2,
        "abcd": 1,
    }
    tables.add("spelling_terms", "term frequency", list(term_frequencies.items()))
    tables.add(
        "reviews",
        "text",
        ["x y x y x", "d d", "abc ddd", "abc d abc", "ab abc x", None],
    )
    assert collect_rows(
        language.repair_word_breaks(spark, tables.path), "text", "n_merged", "n_split"
    ) == [
        ("xy xy x", 2, 0),
        ("d d", 0, 0),
        ("ab c d dd", 0, 2),
        ("abcd ab c", 1, 1),
        ("ab ab c x", 0, 1),
        ("", 0, 0),
    ]


def test_compound_correction_restores_corrupted_sentences(spark, samples, tables):
    tables.copy(samples / "sf0.001", "spelling_terms")
    vocabulary = set(
        pq.read_table(samples / "sf0.001" / "spelling_terms.parquet")[
            "term"
        ].to_pylist()
    )
    clean_sentences = [
        " ".join(word for word in sentence.split() if word in vocabulary)
        for sentence in SENTENCES
    ] * 40
    rng = random.Random(3)

    def corrupt_sentence(sentence: str) -> str:
        words = sentence.split()
        word_idx = rng.choice([i for i, word in enumerate(words[:-1]) if len(word) > 5])
        word = words[word_idx]
        char_idx = rng.randint(2, 4)
        typo = (
            word[:char_idx]
            + word[char_idx + 1]
            + rng.choice(["", word[char_idx]])
            + word[char_idx + 2 :]
        )
        extra_space = f"{typo[:3]} {typo[3:]} {words[word_idx + 1]}"
        missing_space = typo + words[word_idx + 1]
        return " ".join(
            [
                *words[:word_idx],
                rng.choice([extra_space, missing_space]),
                *words[word_idx + 2 :],
            ]
        )

    tables.add(
        "reviews",
        "text",
        [
            "Freindlystaff, mort gaeg wasnt 24 huors x12",
            None,
            *map(corrupt_sentence, clean_sentences),
        ],
    )
    first_row, null_text_row, *corrected_rows = collect_rows(
        language.correct_compound_spelling(spark, tables.path)
    )
    assert first_row == (1, "friendly staff mortgage wasn't 24 hours x12", 1, 1, 2)
    assert null_text_row == (2, "", 0, 0, 0)
    assert sum(
        row[1] == sentence for row, sentence in zip(corrected_rows, clean_sentences)
    ) >= 0.9 * len(clean_sentences)


def test_compound_correction_fixes_tokens_with_symbols_and_preserves_known_words(
    spark, tables, either_join
):
    term_frequencies = {
        "service": 50,
        "account": 50,
        "fees": 50,
        "its": 10,
        "it's": 90,
        "24h": 5,
    }
    tables.add("spelling_terms", "term frequency", list(term_frequencies.items()))
    tables.add(
        "reviews",
        "text",
        ["servce… acc0unt", "its fees", "its feees", "24 acc0 unt", "accuntfees"],
    )
    corrected_texts = collect_values(
        language.correct_compound_spelling(spark, tables.path), "text"
    )
    assert corrected_texts == [
        "service account",
        "its fees",
        "its fees",
        "24 account",
        "account fees",
    ]


def test_frequent_unknown_words_are_counted_exactly(spark, awkward):
    unknown_words_sql = f"SELECT term, corpus_count FROM ({language_sql.FREQUENCY_DICTIONARY}) WHERE corpus_count = frequency"
    counts = dict(zip(*run_sql(unknown_words_sql, awkward).to_pydict().values()))
    total = sum(counts.values())
    expected = sorted(
        (word, count, total)
        for word, count in counts.items()
        if count >= 0.0015 * total
    )
    assert (
        expected
        and collect_rows(language.approx_frequent_unknown_words(spark, str(awkward)))
        == expected
    )


@pytest.fixture
def kind_reviews(tables):
    words_by_tag = {
        "DT": "a this",
        "NN": "teller bank sort",
        "JJ": "polite helpful",
        "IN": "of",
        "RB": "quickly slowly",
    }
    word_forms = [
        (form, tag, form, 10)
        for tag, words in words_by_tag.items()
        for form in words.split()
    ]
    ambiguous_forms = [("kind", "JJ", "kind", 6), ("kind", "NN", "kind", 5)]
    tables.add(
        "word_forms", "form pos_tag lemma tag_count", word_forms + ambiguous_forms
    )
    corpus = ["A polite teller.", "A helpful bank of this sort.", "This bank."] * 10
    tables.add(
        "reviews",
        "text",
        ["A kind teller.", "A bank of this kind.", "Briskly zzz", None, *corpus],
    )
    return tables


def test_tagger_disambiguates_words_by_context(spark, kind_reviews):
    tagged_df = language.tag_parts_of_speech_in_context(
        spark, kind_reviews.path
    ).filter("review_id < 5")
    assert (
        collect_values(tagged_df, "pos_tag")
        == "DT JJ NN SYM  DT NN IN DT NN SYM  RB NN".split()
    )


def test_supervised_tagger_outperforms_baseline(spark, samples):
    inputs = Inputs(spark, samples / "sf0.01")
    sentences_df = inputs.read("tagged_sentences")
    word_forms_df = inputs.read("word_forms")
    test_df = sentences_df.filter("sentence_id % 5 = 0").withColumnRenamed(
        "sentence_id", "review_id"
    )
    texts_df = test_df.selectExpr("review_id", "array_join(tokens.token, ' ') AS text")
    gold_tags_df = test_df.selectExpr(
        "review_id", "posexplode(tokens.pos_tag) AS (token_no, true_tag)"
    ).dropna()

    def compute_accuracy(tagged_df) -> float:
        return (
            gold_tags_df.join(tagged_df, ["review_id", "token_no"])
            .selectExpr("avg(int(pos_tag = true_tag))")
            .first()[0]
        )

    tagger = ContextTagger.train_on_sentences(
        sentences_df.filter("sentence_id % 5 <> 0"), word_forms_df
    )
    assert compute_accuracy(tagger.tag(texts_df)) > max(
        0.94, compute_accuracy(morphology.tag_tokens(texts_df, word_forms_df)) + 0.02
    )


def test_contextual_sentiment_does_not_score_noun_as_adjective(spark, kind_reviews):
    senses = [
        ("kind", "a", 1, 0.75, 0.0),
        ("kind", "n", 2, 0.0, 0.0),
        ("kind", "n", 3, 0.0, 1.0),
    ]
    kind_reviews.add(
        "word_senses", "lemma word_class sense_no pos_score neg_score", senses
    )
    assert collect_values(
        sentiment.sense_score_sentiment(spark, kind_reviews.path), "score"
    )[:4] == [0.75, 0.75, 0, 0]
    assert collect_values(
        sentiment.sense_score_in_context(spark, kind_reviews.path), "score"
    )[:4] == [0.75, 0, 0, 0]


def test_udf_tagging_uses_one_join_and_matches_join_based_tagging(
    spark, awkward, limit_broadcasts, capsys
):
    inputs = Inputs(spark, str(awkward))
    edge_case_rows = [
        (-1, "ΟΔΟΣ.Α İyi\tKIND\u00a0Ⓐ😀😀 e\u0301 $0 _"),
        (-2, " "),
        (-3, None),
        (-4, "kind"),
    ]
    texts_df = inputs.texts().unionByName(
        create_summary_df(spark, edge_case_rows, "review_id bigint, text string")
    )
    tagger = inputs.tagger()
    udf_tagged_df = tagger.tag(texts_df)
    plan = get_physical_plan(udf_tagged_df, capsys)
    assert plan.count("Join") == plan.count("ArrowEvalPython") == 1
    limit_broadcasts(50_000)
    join_tagged_df = ContextTagger(
        tagger.readings, tagger.endings, tagger.affinities
    ).tag(texts_df)
    assert "ArrowEvalPython" not in get_physical_plan(join_tagged_df, capsys)
    assert_same_rows(udf_tagged_df, join_tagged_df)


def test_deletion_keys_are_shuffled_only_when_dictionary_exceeds_broadcast_limit(
    spark, limit_broadcasts, capsys
):
    words_df = create_summary_df(
        spark, [["bnak"], ["lone"], ["x"], ["zzzzzz"]], "word string"
    )
    dictionary_df = create_summary_df(
        spark, [("bank", 5), ("loan", 3), ("a", 9)], "term string, frequency bigint"
    )
    broadcast_join_df = spelling.find_closest_terms(words_df, dictionary_df)
    limit_broadcasts(0)
    shuffle_join_df = spelling.find_closest_terms(words_df, dictionary_df)
    assert [
        "hashpartitioning(key" in get_physical_plan(df, capsys)
        for df in (broadcast_join_df, shuffle_join_df)
    ] == [False, True]
    assert (
        collect_rows(broadcast_join_df)
        == collect_rows(shuffle_join_df)
        == [("bnak", 1, "bank", 5), ("lone", 2, "loan", 3), ("x", 1, "a", 9)]
    )
