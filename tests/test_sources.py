"""Tests for text file formats, output directories, stored tables and cluster utilities."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, repeat, when

from plaudit import cluster
from plaudit.cluster import create_summary_df
from plaudit.plans import collection, intake, language
from plaudit.sources.folders import Folder
from plaudit.sources.stored_table import StoredTable
from plaudit.sources.tables import Tables
from tests.support import read_csv_rows, get_physical_plan, collect_rows, collect_values

# Synthetic strings that CSV writers and readers often corrupt.
CSV_EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    "\\",
    '\\"',
    "ends in \\",
    "\n",
    "\r",
    "a\r\nb",
    "a\rb",
    "b\r",
    " padded ",
    "\t",
    "null",
    "N/A",
    "#1",
    "\ufeffmark",
    "nul\x00inside",
    "👍🏽",
    "long " * 300_000,
]


def test_csv_round_trip_preserves_non_empty_text(spark, tables, output):
    tables.add("reviews", "text", [*CSV_EDGE_CASE_TEXTS, "", None])
    round_trip_df = collection.review_csv_round_trip(spark, tables.path, str(output))
    assert collect_values(round_trip_df, "text") == [*CSV_EDGE_CASE_TEXTS, None, None]
    assert [row["text"] for row in read_csv_rows(output / "reviews")] == [
        *CSV_EDGE_CASE_TEXTS,
        "",
        "",
    ]


def test_csv_output_distinguishes_empty_string_from_null(spark, output):
    rows = [(text, number) for number, text in enumerate([None, "", "#1", " ", '"'])]
    written_df = Folder(spark, output).write_csv(
        "texts", create_summary_df(spark, rows, "text string, number int")
    )
    assert sorted(collect_rows(written_df), key=lambda row: row[1]) == rows


def test_loads_opinion_lexicon_from_latin_1_files(spark, tables):
    (tables.root / "positive.txt").write_bytes(
        "; header\r\n\r\n naïve \r\nkeen\r\n".encode("latin-1")
    )
    (tables.root / "negative.txt").write_bytes(
        'keen\n"so-so", really\n'.encode("latin-1")
    )
    expected = [('"so-so", really', -1, False), ("keen", 1, True), ("naïve", 1, False)]
    assert collect_rows(intake.load_opinion_lexicon(spark, tables.path)) == expected


def test_loads_word_vectors_from_text_file(spark, tables, output):
    lines = [
        "café" + " 1" * 100,
        "",
        "café" + " 2e0" * 100,
        "café" + " 3" * 99 + " nan",
        "hex" + " 0x1p3" * 100,
    ]
    (tables.root / "vectors.txt").write_text(
        "\n".join([*lines, "suffix" + " 1f" * 100]), encoding="utf-8"
    )
    assert collect_rows(intake.load_word_vectors(spark, tables.path, str(output))) == [
        ("café", 3, [2.0] * 100)
    ]
    assert collect_values(
        spark.read.parquet(str(output / "rejected_lines")), "line_no"
    ) == [2, 4, 5, 6]


def test_frequency_dictionary_output_is_readable_as_spelling_terms(
    spark, tables, output
):
    tables.add("reviews", "text", ["Zelax bank, zelax 24", None])
    tables.add(
        "spelling_terms",
        "term frequency",
        [("bank", 10), ('"odd', 2), ("#tag", 3), ("two words", 5), ("", 1)],
    )
    language.build_frequency_dictionary(spark, tables.path, str(output))
    dictionary_df = Tables(spark, output).read("spelling_terms")
    assert collect_rows(dictionary_df) == [
        ('"odd', 2),
        ("#tag", 3),
        ("bank", 11),
        ("zelax", 2),
    ]


def test_overwrite_replaces_dataset_and_archives_previous_version(spark, output):
    folder = Folder(spark, output)
    folder.write_table("numbers", spark.range(3))
    assert collect_values(folder.write_table("numbers", spark.range(5, 7)), "id") == [
        5,
        6,
    ]
    [archived_path] = (output / "_replaced").iterdir()
    assert collect_values(spark.read.parquet(str(archived_path)), "id") == [0, 1, 2]


def test_failed_overwrite_preserves_existing_dataset(spark, output):
    folder = Folder(spark, output)
    folder.write_csv("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        folder.write_csv(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
        )
    assert [row["id"] for row in read_csv_rows(output / "numbers")] == ["0", "1", "2"]


def test_generated_review_ids_are_independent_of_partitioning(
    spark, tables, set_file_partitions
):
    (tables.root / "reviews.csv").mkdir()
    for file_no, n_rows in enumerate([3, 20, 1, 9]):
        csv_body = "".join(
            f'"file {file_no}\nrow {row_no}"\n' for row_no in range(n_rows)
        )
        (tables.root / "reviews.csv" / f"part-{file_no}.csv").write_text(
            "text\n" + csv_body
        )
    for n_partitions in (1, 4):
        set_file_partitions(n_partitions)
        reviews = collect_rows(Tables(spark, tables.path).read("reviews"))
        assert len(reviews) == 33
        assert all(
            text == "file {}\nrow {}".format(*divmod(review_id, 10**10))
            for review_id, text in reviews
        )


def make_totals_table(spark, output) -> StoredTable:
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return StoredTable(Folder(spark, output), sum_by_id, "id bigint, n bigint")


def test_stored_table_merge_is_idempotent_and_does_not_rewrite_large_files(
    spark, output
):
    table = make_totals_table(spark, output)
    assert table.read().count() == 0
    table.merge(spark.range(50_000).withColumn("n", lit(1)), batch_id=0)
    large_files = set(table.read().inputFiles())
    for batch_id in (1, 1, 2, 3):
        make_totals_table(spark, output).merge(
            spark.range(-1, 1).withColumn("n", lit(10)), batch_id
        )
    table = make_totals_table(spark, output)
    assert collect_rows(table.look_up(spark.range(-2, 2))) == [
        (-1, 30),
        (0, 31),
        (1, 1),
    ]
    assert table.read().count() == 50_001
    assert large_files < set(table.read().inputFiles())


def test_failed_merge_leaves_table_unchanged(spark, output):
    make_totals_table(spark, output).merge(
        spark.range(2).withColumn("n", lit(1)), batch_id=0
    )
    failing_df = spark.range(100).withColumn(
        "n", when(col("id") < 99, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        make_totals_table(spark, output).merge(failing_df, batch_id=1)
    assert collect_rows(make_totals_table(spark, output).read()) == [(0, 1), (1, 1)]
    make_totals_table(spark, output).merge(
        spark.range(1).withColumn("n", lit(1)), batch_id=1
    )
    assert collect_rows(make_totals_table(spark, output).read()) == [(0, 2), (1, 1)]


def test_table_is_broadcast_only_within_size_limit(spark, limit_broadcasts, capsys):
    words_df = spark.range(10).withColumn("word", repeat(lit("x"), 1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(99).join(cluster.broadcast_if_small(words_df), "id"), capsys
    )
    limit_broadcasts(10_000)
    assert "Broadcast" not in get_physical_plan(
        spark.range(99).join(cluster.broadcast_if_small(words_df), "id"), capsys
    )
    assert cluster.collect_if_small(words_df) is None
    with pytest.raises(ValueError, match="word table is larger"):
        cluster.collect_small_table(words_df, "word table")


def test_checkpoint_dir_comes_from_session_config(spark):
    assert cluster.get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert cluster.get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_requires_checkpoint_dir_config(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(stub_session)
