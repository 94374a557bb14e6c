"""Review extraction from fetched listing pages, which embed the reviews as JSON in a script element."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from plaudit.functions.evaluation import with_pushdown_barrier
from plaudit.functions.markup import STRICT_JSON, is_strict_json, script_content
from plaudit.functions.text import null_to_empty, trim

# The id of the script element that holds the page state, and the schema of the part that contains the reviews.
STATE_SCRIPT_ID = "__NEXT_DATA__"
PAGE_STATE_SCHEMA = "props struct<pageProps: struct<reviews: array<struct<id: string, title: string, text: string, rating: int>>>>"
MAX_UNUSABLE_TEXT_LENGTH = 10
OK = "ok"


def compose_text(title: Column, body: Column) -> Column:
    """Concatenate a review's title and body and trim the result, treating nulls as empty strings."""
    return trim(concat(null_to_empty(title), lit(". "), null_to_empty(body)))


def is_usable(text: Column | str) -> Column:
    """Return whether the text is long enough to be meaningful."""
    return length(text) > MAX_UNUSABLE_TEXT_LENGTH


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``entries`` (id, rating, text) and an ``outcome``, either ``OK`` or the failure reason."""
    fetch_succeeded = col("status_code").eqNullSafe(200)
    state = col("state")
    raw_entries = col("listed")
    outcome = (
        when(~fetch_succeeded, "failed")
        .when(state.isNull(), "no_state")
        .when(~col("valid"), "bad_json")
        .when(raw_entries.isNull(), "no_list")
        .otherwise(OK)
    )
    return (
        pages.withColumn(
            "state",
            with_pushdown_barrier(
                when(fetch_succeeded, script_content("html", STATE_SCRIPT_ID))
            ),
        )
        .withColumn("valid", is_strict_json(state))
        .withColumn(
            "parsed",
            when(col("valid"), from_json(state, PAGE_STATE_SCHEMA, STRICT_JSON)),
        )
        .withColumn("listed", col("parsed.props.pageProps.reviews"))
        .select(
            *pages.columns,
            outcome.alias("outcome"),
            with_pushdown_barrier(
                transform(coalesce(raw_entries, array()), _parse_entry)
            ).alias("entries"),
        )
    )


def _parse_entry(listed: Column) -> Column:
    text = compose_text(listed["title"], listed["text"])
    return struct(
        listed["id"].alias("site_review_id"),
        listed["rating"].alias("rating"),
        text.alias("text"),
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry, with its position in the page as ``entry_no``."""
    page_cols = ["fetch_id", "business_id", "source", "fetched_at"]
    return parsed.select(
        *page_cols, posexplode("entries").alias("entry_no", "entry")
    ).select(*page_cols, "entry_no", "entry.*")


def audit_pages(parsed: DataFrame) -> DataFrame:
    """Return one row per fetch with its outcome and entry counts. ``html`` is kept only for failed pages."""
    audited = parsed.withColumns(
        {
            "html": when(col("outcome") != OK, col("html")),
            "n_entries": size("entries"),
            "n_usable": size(
                F.filter("entries", lambda entry: is_usable(entry["text"]))
            ),
        }
    )
    return audited.drop("entries").dropDuplicates(["fetch_id"])


def extract_text_occurrences(parsed: DataFrame) -> DataFrame:
    """Return every occurrence of a usable text, in the schema that :func:`one_row_per_text` expects."""
    usable = explode_entries(parsed).filter(is_usable("text"))
    last_seen_at = col("fetched_at").alias("last_seen_at")
    return usable.select(
        "fetch_id", "entry_no", "business_id", "source", "rating", "text", last_seen_at
    )


def one_row_per_text(rows: DataFrame, text: str = "text") -> DataFrame:
    """Deduplicate by text or digest, keeping the first occurrence and the latest ``last_seen_at``.

    Can be reapplied to already deduplicated rows.
    """
    first_occurrence = F.min(
        struct("fetch_id", "entry_no", "business_id", "source", "rating")
    )
    deduplicated = rows.groupBy(text).agg(
        first_occurrence.alias("first"), F.max("last_seen_at").alias("last_seen_at")
    )
    return deduplicated.select("first.*", text, "last_seen_at")


def extract_review_versions(parsed: DataFrame) -> DataFrame:
    """Return every occurrence of a review with a site id, in the schema that :func:`latest_versions` expects."""
    return (
        explode_entries(parsed)
        .filter(col("site_review_id").isNotNull())
        .select(
            "source",
            "site_review_id",
            col("fetched_at").alias("first_seen_at"),
            col("fetched_at").alias("last_seen_at"),
            "fetch_id",
            "entry_no",
            "business_id",
            "rating",
            "text",
        )
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest version of each review with its earliest ``first_seen_at``.

    Can be reapplied to already deduplicated rows.
    """
    latest = F.max(
        struct("last_seen_at", "fetch_id", "entry_no", "business_id", "rating", "text")
    )
    return (
        rows.groupBy("source", "site_review_id")
        .agg(F.min("first_seen_at").alias("first_seen_at"), latest.alias("latest"))
        .select("source", "site_review_id", "first_seen_at", "latest.*")
    )
