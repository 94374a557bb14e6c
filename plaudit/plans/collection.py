"""Jobs that ingest reviews from fetched listing pages."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from plaudit.cluster import checkpoint
from plaudit.operators import pages, profiling
from plaudit.plans.inputs import Inputs
from plaudit.sources.folders import Folder
from plaudit.sources.stored_table import StoredTable
from plaudit.sources.text_files import read_csv, write_csv

log = logging.getLogger(__name__)

_VERSION_SCHEMA = (
    "source string, site_review_id string, first_seen_at timestamp, last_seen_at timestamp, fetch_id bigint, "
    "entry_no int, business_id bigint, rating int, text string"
)


def collect_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw reviews from fetched pages, concatenating title and body and dropping short or duplicate texts.

    Writes ``reviews``, a ``skipped_pages`` log with the reason for each, and two data quality reports on the output:
    ``profile`` and ``rating_counts``.
    """
    output = Folder.for_output(spark, output_dir)
    parsed = checkpoint(Inputs(spark, data_dir).parsed_pages().drop("html"))
    reviews = output.write_csv(
        "reviews",
        pages.one_row_per_text(pages.extract_text_occurrences(parsed)).drop(
            "last_seen_at"
        ),
    )
    skipped = (
        parsed.filter(col("outcome") != pages.OK)
        .select("fetch_id", "url", "status_code", "outcome")
        .distinct()
    )
    reports = output.write_csvs(
        skipped_pages=skipped,
        profile=profiling.profile(reviews, reviews.columns),
        rating_counts=profiling.value_counts(reviews, "rating").orderBy("rating"),
    )
    log.info(
        "Collected %s; skipped pages are listed in %s",
        reports["profile"].first(),
        output.path("skipped_pages"),
    )
    return reviews


def audit_page_fetches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outcome and review counts of each fetch, and write pages that need refetching to ``quarantine``."""
    audited = checkpoint(pages.audit_pages(Inputs(spark, data_dir).parsed_pages()))
    failed_pages = audited.filter(col("outcome") != pages.OK).drop(
        "n_entries", "n_usable"
    )
    Folder.for_output(spark, output_dir).write_table("quarantine", failed_pages)
    return audited.select("fetch_id", "url", "outcome", "n_entries", "n_usable")


def upsert_edited_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert a crawl into the ``current_reviews`` table, inserting new reviews and updating edited ones.

    The crawl is split into ``loads`` batches by ``fetch_id`` range, each committed separately. The latest version of a
    review is kept regardless of arrival order, so the upsert is idempotent and handles late-arriving crawls.
    """
    inputs = Inputs(spark, data_dir)
    versions = pages.extract_review_versions(inputs.parsed_pages())
    output = Folder.for_output(spark, output_dir)
    table = _current_reviews_table(output)
    quantiles = [batch_number / loads for batch_number in range(1, loads + 1)]
    upper_bounds = (
        inputs.read("review_pages")
        .agg(percentile_approx("fetch_id", quantiles))
        .first()[0]
        or []
    )
    for upper_bound in upper_bounds[:-1]:
        table.merge(versions.filter(col("fetch_id") <= upper_bound))
        versions = versions.filter(col("fetch_id") > upper_bound)
    table.merge(versions)
    return read_current_reviews(spark, output.root)


def read_current_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current snapshot of the reviews that :func:`upsert_edited_reviews` has written to ``output_dir``."""
    snapshot = _current_reviews_table(Folder(spark, output_dir)).read()
    review_columns = ["business_id", "rating", "text"]
    return snapshot.select(
        "source", "site_review_id", *review_columns, "first_seen_at", "last_seen_at"
    )


def review_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reviews in the CSV format used between stages and read them back. Empty strings become null."""
    reviews = (
        Inputs(spark, data_dir)
        .read("reviews")
        .select("review_id", "source", "rating", "text")
    )
    path = Folder.for_output(spark, output_dir).publish(
        "reviews", partial(write_csv, reviews)
    )
    return read_csv(spark, path, reviews.schema)


def _current_reviews_table(output: Folder) -> StoredTable:
    return StoredTable(
        output.subfolder("current_reviews"), pages.latest_versions, _VERSION_SCHEMA
    )
