"""Input table schemas and readers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, struct

from plaudit.cluster import broadcast_if_small, checkpoint, spread
from plaudit.sources import text_files
from plaudit.sources.folders import Folder

SCHEMAS = {
    "reviews": (
        "review_id bigint, business_id bigint, source string, rating int, text string, gold_label string, "
        "posted_at timestamp, landed_at timestamp"
    ),
    "review_pages": (
        "fetch_id bigint, business_id bigint, source string, url string, page_no int, status_code int, "
        "fetched_at timestamp, html string"
    ),
    "annotator_replies": (
        "reply_id bigint, review_id bigint, prompt_version int, reply string, error_message string, "
        "replied_at timestamp"
    ),
    "model_scores": (
        "score_id bigint, review_id bigint, model string, scores array<struct<label: string, score: double>>, "
        "scored_at timestamp"
    ),
    "predict_requests": "request_id bigint, business_id bigint, received_at timestamp, body string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<token: string, pos_tag: string>>",
    "opinion_lines": "line_no bigint, list_name string, line string",
    "vector_lines": "line_no bigint, line string",
    "spelling_terms": "term string, frequency bigint",
    "word_forms": "form string, pos_tag string, lemma string, tag_count bigint",
    "word_senses": "lemma string, word_class string, sense_no int, pos_score double, neg_score double",
    "emoji_names": "emoji string, emoji_name string",
    "topic_rules": "rule_no bigint, topic string, keyword string",
}
# The other large tables may contain duplicate rows.
UNIQUE_KEYS = {"reviews": ("review_id",), "vector_lines": ("line_no",)}
# Approximate micro-batch size per core when processing a backlog.
STREAM_BYTES_PER_CORE = 128 * 1024 * 1024
# Size of the review ID range reserved for each fetched page and each file.
IDS_PER_PAGE, IDS_PER_FILE = 10**6, 10**10


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from CSV, generating a deterministic ``review_id`` if the column is missing.

    IDs of collected reviews are derived from ``fetch_id`` and ``entry_no``. Other IDs are derived from the file's index
    in name order and the row's position in the file, so new files should sort after existing ones.
    """
    reviews = text_files.read_csv_by_header(
        spark, Folder(spark, path).require(), SCHEMAS["reviews"]
    )
    if "review_id" in reviews.columns:
        return reviews
    if {"fetch_id", "entry_no"} <= set(reviews.columns):
        return reviews.selectExpr(
            f"bigint(fetch_id) * {IDS_PER_PAGE} + bigint(entry_no) AS review_id", "*"
        )
    # A multiline CSV file is read by a single task, so its rows get consecutive numbers.
    position_cols = [
        col("_metadata.file_path").alias("file"),
        monotonically_increasing_id().alias("number"),
    ]
    rows = checkpoint(reviews.select(struct("*").alias("row"), *position_cols))
    files = rows.groupBy("file").agg(F.min("number").alias("first_number"))
    files = checkpoint(
        files.withColumn("file_no", row_number().over(Window.orderBy("file")) - 1)
    )
    review_id_expr = f"file_no * {IDS_PER_FILE} + number - first_number AS review_id"
    return rows.join(broadcast_if_small(files), "file").selectExpr(
        review_id_expr, "row.*"
    )


# Reader and file names for each table that can be supplied as text instead of Parquet.
TEXT_SOURCES = {
    "reviews": (read_review_csv, ["reviews.csv"]),
    "opinion_lines": (text_files.read_opinion_files, ["positive.txt", "negative.txt"]),
    "vector_lines": (text_files.read_vector_file, ["vectors.txt"]),
    "spelling_terms": (text_files.read_frequency_dictionary, ["spelling_terms.txt"]),
}


class Tables:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory, or as text files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    def require(self, *names: str) -> None:
        """Raise a descriptive error if any of the tables is missing."""
        for name in names:
            if not self._comes_as_text(name):
                self.folder.require(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if self._comes_as_text(name):
            reader, files = TEXT_SOURCES[name]
            return reader(self.spark, *map(self.folder.path, files))
        return self.folder.read_table(f"{name}.parquet", SCHEMAS[name])

    def spread(self, name: str) -> DataFrame:
        """Read a table, partitioned so that expensive per-row work uses all cores even with few input files."""
        return spread(self.read(name), *UNIQUE_KEYS.get(name, ()))

    def stream(self, name: str) -> DataFrame:
        """Read a Parquet table as a streaming file source."""
        self.folder.require(f"{name}.parquet")
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source requires a directory or a glob. Use a glob so that a single file also works.
        return reader.parquet(self.folder.path(f"{{{name}}}.parquet"))

    def _comes_as_text(self, name: str) -> bool:
        if name not in TEXT_SOURCES or self.folder.has(f"{name}.parquet"):
            return False
        return all(map(self.folder.has, TEXT_SOURCES[name][1]))
