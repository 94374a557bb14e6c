"""Tests for review collection and input validation, using synthetic pages and requests."""

import pyarrow.parquet as pq

from plaudit.functions.text import WHITE_SPACE
from plaudit.plans import collection, intake
from tests.awkward_rows import make_page
from tests.support import (
    assert_same_rows,
    timestamp_at_day,
    read_csv_rows,
    collect_rows,
)


def make_review(site_review_id: str, text: str, rating: int | None = 5) -> dict:
    return {"id": site_review_id, "title": "Title", "text": text, "rating": rating}


def add_mixed_pages(tables) -> None:
    valid_html = make_page(
        [
            make_review("a", "one"),
            make_review("b", "long enough", None),
            make_review("c", "long enough too"),
        ]
    )
    rows = [
        (200, valid_html),
        (500, valid_html),
        (200, "<p>gone</p>"),
        (200, valid_html.replace("}}}", "")),
        (200, make_page("none")),
    ]
    tables.add("review_pages", "status_code html", rows)
    tables.add("review_pages", "status_code html", rows)


def test_collect_reviews_writes_reviews_and_reports(spark, tables, output):
    add_mixed_pages(tables)
    reviews_df = collection.collect_reviews(spark, tables.path, str(output))
    assert collect_rows(reviews_df, "entry_no", "text") == [
        (1, "Title. long enough"),
        (2, "Title. long enough too"),
    ]
    skipped_pages = sorted(
        (row["fetch_id"], row["outcome"])
        for row in read_csv_rows(output / "skipped_pages")
    )
    assert skipped_pages == [
        ("2", "failed"),
        ("3", "no_state"),
        ("4", "bad_json"),
        ("5", "no_list"),
    ]
    [profile] = read_csv_rows(output / "profile")
    assert [
        profile[name]
        for name in ("n_reviews", "null_rating", "mean_words", "max_words")
    ] == ["2", "1", "3.5", "4"]
    assert read_csv_rows(output / "rating_counts") == [
        {"rating": "5", "n_reviews": "1"}
    ]


def test_invalid_pages_are_quarantined_with_raw_html(spark, tables, output):
    add_mixed_pages(tables)
    audit_df = collection.audit_page_fetches(spark, tables.path, str(output))
    assert collect_rows(audit_df, "n_entries", "n_usable") == [
        (3, 2),
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
    quarantined_rows = collect_rows(
        spark.read.parquet(str(output / "quarantine")), "fetch_id", "outcome", "html"
    )
    assert len(quarantined_rows) == 4 and quarantined_rows[1] == (
        3,
        "no_state",
        "<p>gone</p>",
    )


def test_upsert_keeps_latest_version_regardless_of_batching(spark, tables, output):
    pages = [
        (timestamp_at_day(2), make_page([make_review("a", "first")])),
        (
            timestamp_at_day(5),
            make_page([make_review("a", "edited", 1), make_review("b", "new")]),
        ),
    ]
    tables.add(
        "review_pages",
        "fetched_at html",
        [*pages, (timestamp_at_day(1), make_page([make_review("a", "late and old")]))],
    )
    upserted_df = collection.upsert_edited_reviews(
        spark, tables.path, str(output), loads=3
    )
    expected = [
        ("a", 1, "Title. edited", timestamp_at_day(1), timestamp_at_day(5)),
        ("b", 5, "Title. new", timestamp_at_day(5), timestamp_at_day(5)),
    ]
    assert (
        collect_rows(
            upserted_df,
            "site_review_id",
            "rating",
            "text",
            "first_seen_at",
            "last_seen_at",
        )
        == expected
    )
    assert_same_rows(
        collection.upsert_edited_reviews(spark, tables.path, str(output), loads=1),
        upserted_df,
    )
    assert_same_rows(collection.read_current_reviews(spark, str(output)), upserted_df)


def test_rejected_requests_are_written_with_raw_body(spark, tables, output):
    tables.add(
        "predict_requests", "body", ['{"text": " fine "}', '{"text": " "}', "text=fine"]
    )
    validated_df = intake.validate_predict_requests(spark, tables.path, str(output))
    assert collect_rows(validated_df) == [
        (1, 200, " fine "),
        (2, 400, None),
        (3, 422, None),
    ]
    assert collect_rows(spark.read.parquet(str(output / "refused"))) == [
        (2, '{"text": " "}', 400),
        (3, "text=fine", 422),
    ]


def test_length_quantile_rank_error_is_within_half_a_percent(spark, samples):
    data_dir = samples / "sf0.1"
    lengths_by_business = {}
    whitespace_to_space = str.maketrans(WHITE_SPACE, " " * len(WHITE_SPACE))
    for row in pq.read_table(
        data_dir / "reviews.parquet", columns=["business_id", "text"]
    ).to_pylist():
        lengths_by_business.setdefault(row["business_id"], []).append(
            len((row["text"] or "").translate(whitespace_to_space).split())
        )
    estimates = intake.approx_length_quantiles(spark, str(data_dir)).collect()
    assert len(estimates) == len(lengths_by_business)
    for row in estimates:
        lengths = lengths_by_business[row.business_id]
        assert (row.n_reviews, row.n_over_limit) == (
            len(lengths),
            sum(length > 512 for length in lengths),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in lengths
            assert sum(length < estimate for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= estimate for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)
