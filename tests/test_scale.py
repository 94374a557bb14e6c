"""Check that large-data code paths return the same results and that query plans avoid unnecessary shuffles and I/O."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from plaudit.functions import text_sql
from plaudit.operators import lexical, lookups, spelling, splits
from plaudit.operators.embedding import Embedder
from plaudit.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    intake,
    training,
    training_sql,
)
from plaudit.plans.inputs import Inputs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_values,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.bag_of_words, features_sql.BAG_OF_WORDS),
        (features.idf_weighted_vectors, features_sql.IDF_WEIGHTED_VECTORS),
        (
            training.multinomial_bayes_predictions,
            training_sql.MULTINOMIAL_BAYES_PREDICTIONS,
        ),
        (evaluation.call_outside_scorer, evaluation_sql.WORD_COUNT_SCORER_LABELS),
    ],
    ids=["counts", "vectors", "bayes", "scorer"],
)
def test_results_match_sql_above_broadcast_limit(
    spark, awkward, limit_broadcasts, many_partitions, job, sql
):
    limit_broadcasts(50_000)
    assert_same_rows(job(spark, str(awkward)), run_sql(sql, awkward))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_keeps_partitions_balanced_with_hot_keys(
    spark, limit_broadcasts, many_partitions, how
):
    limit_broadcasts(4_000)
    skewed_df = spark.range(9_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 2, id, -(id % 3)) AS key"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookups.join_skewed(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        max(collect_values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 1_000
    )


def test_hot_words_and_end_of_text_rows_do_not_skew_partitions(
    spark, limit_broadcasts, many_partitions
):
    limit_broadcasts(4_000)
    texts_df = spark.range(8_000, numPartitions=8).selectExpr(
        "id AS review_id", "concat('w0 w', id, ' x', id) AS text"
    )
    lexicon_df = spark.range(5_000).selectExpr(
        "concat('w', id) AS term", "1 AS polarity", "'new' AS new"
    )
    max_partition_fractions = []
    original_join_skewed = lookups.join_skewed

    def join_and_record_skew(*args):
        joined_df = original_join_skewed(*args)
        max_partition_fractions.append(
            max(
                collect_values(joined_df.groupBy(spark_partition_id()).count(), "count")
            )
            / 24_000
        )
        return joined_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lexical, "join_skewed", join_and_record_skew)
        patch.setattr(lookups, "join_skewed", join_and_record_skew)
        scored_df = lexical.word_list_scores(texts_df, lexicon_df)
        rewritten_df = lookups.WordReplacer(lexicon_df).rewrite(texts_df)
    assert len(max_partition_fractions) == 2 and max(max_partition_fractions) < 0.1
    assert (
        collect_values(scored_df, "score")
        == collect_values(rewritten_df, "n_changed")
        == [2] * 5_000 + [1] * 3_000
    )


def test_deletion_keys_are_unique_and_short_keys_are_salted(spark):
    def count_keys(word: str, *salts: str) -> int:
        keys = collect_values(
            spelling.with_deletion_keys(
                spark.sql(f"SELECT '{word}' AS word"), "word", *salts
            ),
            "key",
        )
        assert len(keys) == len(set(keys))
        return len(keys)

    assert [count_keys(word) for word in ("abcd", "aaaa", "abab", "ab")] == [
        11,
        3,
        9,
        4,
    ]
    assert [count_keys(word, "array(0, 1, 2)") for word in ("abcd", "ab")] == [11, 10]


def test_key_range_filter_is_pushed_down_to_scan(spark, awkward, capsys):
    keys_df = spark.range(3).selectExpr("array(7, 9, 900000)[id] AS review_id")
    range_filter = lookups.key_range_filter(keys_df, "review_id")
    assert collect_values(
        spark.range(10**6).toDF("review_id").filter(range_filter), "review_id"
    ) == [7, 8, 9, 900_000]
    assert "PushedFilters: [Or(And(" in get_physical_plan(
        Inputs(spark, awkward).read("reviews").filter(range_filter), capsys
    )
    for subset_df in (keys_df.limit(1), keys_df.limit(0)):
        assert_same_rows(
            keys_df.filter(lookups.key_range_filter(subset_df, "review_id")), subset_df
        )


def test_duplicate_pages_are_distributed_evenly_across_partitions(spark, tables):
    tables.add("review_pages", "fetch_id html", [(1, "<p>the same fetch</p>")] * 1000)
    pages_df = Inputs(spark, tables.path).spread("review_pages")
    partition_sizes = collect_values(
        pages_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) <= 1000 // spark.sparkContext.defaultParallelism + 1


def test_preprocessing_splitting_and_embedding_do_not_shuffle_reviews(
    spark, awkward, capsys
):
    inputs = Inputs(spark, awkward)
    preprocessed_df = inputs.refiner().refine(splits.stratified(inputs.read("reviews")))
    assert "Exchange" not in get_physical_plan(
        Embedder.plain_mean(inputs.vectors()).embed(preprocessed_df), capsys
    )


def test_word_list_scoring_avoids_python_udfs_and_shuffle_by_word(
    spark, awkward, capsys
):
    inputs = Inputs(spark, awkward)
    texts_df = inputs.read("reviews").select("review_id", "text")
    plan = get_physical_plan(
        lexical.word_list_scores(texts_df, inputs.lexicon()), capsys
    )
    assert "Python" not in plan and "hashpartitioning(word" not in plan
    assert "ReadSchema: struct<review_id:bigint,text:string>" in plan


def test_reports_use_column_pruning_and_predicate_pushdown(spark, awkward, capsys):
    plan = get_physical_plan(intake.rating_distribution(spark, str(awkward)), capsys)
    assert (
        "PushedFilters: [IsNotNull(rating)], ReadSchema: struct<business_id:bigint,rating:int>"
        in plan
    )
    assert "PushedFilters: [In(gold_label" in get_physical_plan(
        features.holdout_split(spark, str(awkward)), capsys
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, awkward, capsys):
    assert re.search(
        r"Exchange.*\n.*partial_min",
        get_physical_plan(intake.dedupe_review_texts(spark, str(awkward)), capsys),
    )


def test_vocabulary_estimates_are_within_five_percent(spark, samples):
    exact_counts_sql = f"""
    WITH months AS (SELECT *, date_trunc('month', {text_sql.utc_timestamp("landed_at")})::DATE AS landed_month FROM reviews),
    seen AS (SELECT DISTINCT landed_month, unnest({text_sql.extract_terms("text")}) AS term FROM months)
    SELECT *, (SELECT count(*) FROM seen WHERE landed_month = counted.landed_month) AS month_terms,
           (SELECT count(DISTINCT term) FROM seen WHERE landed_month <= counted.landed_month) AS terms_so_far
    FROM (SELECT landed_month, count(*) AS n_reviews FROM months GROUP BY 1) counted ORDER BY landed_month
    """
    estimates = collect_rows(
        features.approx_vocabulary_growth(spark, str(samples / "sf0.1"))
    )
    for estimate, row in zip(
        estimates, run_sql(exact_counts_sql, samples / "sf0.1").to_pylist(), strict=True
    ):
        assert estimate[:2] == (row["landed_month"], row["n_reviews"])
        assert estimate[2:] == pytest.approx(
            (row["month_terms"], row["terms_so_far"]), rel=0.05, abs=2
        )


def test_vocabulary_size_is_zero_for_month_without_terms(spark, tables):
    tables.add("reviews", "text", [None, "a !"])
    assert [
        row[1:]
        for row in collect_rows(features.approx_vocabulary_growth(spark, tables.path))
    ] == [(2, 0, 0)]


def test_broadcast_replacement_lookup_has_low_memory_overhead(spark):
    replacements_df = spark.range(50_000).selectExpr(
        "concat('word', id) AS term", "concat('new', id) AS new"
    )
    assert lookups._broadcast_lookup(replacements_df).value.nbytes < 30 * 50_000
    texts_df = spark.sql(
        "VALUES (1, 'word7 other word49999'), (2, ''), (3, NULL)"
    ).toDF("review_id", "text")
    rewritten_df = lookups.WordReplacer(replacements_df).rewrite(texts_df)
    assert collect_rows(rewritten_df, "text", "n_changed") == [
        ("new7 other new49999", 2),
        ("", 0),
        ("", 0),
    ]
    assert collect_values(
        lookups.WordReplacer(replacements_df.limit(0)).rewrite(texts_df), "n_listed"
    ) == [0, 0, 0]


def test_fold_assignment_does_not_increase_training_partition_count(
    spark, awkward, many_partitions, either_join
):
    inputs = Inputs(spark, awkward)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, training_data = training.prepare_search(
            inputs.stratified(), inputs.vectors()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert training_data.examples.rdd.getNumPartitions() == 1
    review_ids = [
        row.review_id for row in training_data.examples.select("review_id").collect()
    ]
    assert review_ids == sorted(review_ids) and len(review_ids) == training_data.n_rows
