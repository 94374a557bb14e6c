"""Queries that run each operator on a full table with production settings, given a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    crc32,
    floor,
    lower,
    lpad,
    size,
    transform,
)

from plaudit.cluster import create_summary_df, spread
from plaudit.llm import (
    boilerplate,
    licenses,
    nn_descent,
    packing,
    piece_transducer,
    simhash,
    top_k,
    toxicity,
    url_filter,
    warc,
)
from plaudit.llm.license_templates import NAMES, NOTICES
from plaudit.llm.vectors import is_finite
from plaudit.sources.folders import Folder

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2,048-token training sequences and a checksum of its token ids."""
    chunks = checksummed_pieces(
        spread(read(spark, data_dir, "documents")), tokenizer_dir
    )
    return packing.pack_pieces(chunks.drop("token_ids"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document.

    The base columns cover only licence name matches. ``score`` is the fraction of words covered by licence matches.
    """
    scanned_df = licenses.scan_licenses(
        spread(read(spark, data_dir, "documents")), NAMES + NOTICES
    )
    name_matches = F.filter("matches", lambda match: match.template < len(NAMES))
    return (
        scanned_df.select("doc_id", "licenses.*")
        .withColumn("names", name_matches)
        .select(
            "doc_id",
            "n_words",
            size("names").cast("long").alias("n_base"),
            array_min("names.first_word").alias("first_word"),
            array_max("names.first_word").alias("last_word"),
            _join_sorted_labels("names.label").alias("base_labels"),
            _join_sorted_labels("matches.label").alias("labels"),
            col("coverage").alias("score"),
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisits, and read each record back via the index."""
    index = warc.write_archives(
        read(spark, data_dir, "pages"), Folder.for_output(spark, output_dir).root
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        spread(read(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quantised_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of every 20th vector, quantised to integer units of 1/64."""
    vectors = read(spark, data_dir, "embeddings").filter(is_finite(col("embedding")))
    quantised_df = vectors.withColumn(
        "embedding", transform("embedding", lambda x: floor(64 * x.cast("double")))
    )
    neighbours = top_k.search_top_k(
        quantised_df.filter(col("vec_id") % 20 == 0), quantised_df, k=20
    )
    return neighbours.withColumn("score", floor("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, the matching rule, and its host's trust and distrust scores."""
    return url_filter.classify_urls(
        read(spark, data_dir, "pages"),
        create_summary_df(spark, URL_RULES, url_filter.RULE_SCHEMA),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine similarity >= 0.9), its group, and whether deduplication keeps it."""
    groups = nn_descent.find_near_duplicates(read(spark, data_dir, "embeddings")).groups
    return groups.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources and return each document's cleaned text and removed line count."""
    cleaned_df = boilerplate.remove_boilerplate(read(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them reproduces the original text."""
    model_file = _tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded_df = piece_transducer.encode_and_decode(
        spread(read(spark, data_dir, "documents")), model_file
    )
    return decoded_df.selectExpr(
        "doc_id",
        "ids",
        "size(ids) AS n_ids",
        "decoded = coalesce(text, '') AS round_trip",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the 25% holdout set."""
    scored_df = toxicity.score_toxicity(
        spread(read(spark, data_dir, "documents")),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks for packing and add the CRC-32 of each chunk's token ids."""
    chunks = packing.chunk_documents(
        docs, _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return chunks.withColumn("ids_crc32", crc32("token_ids"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(Folder(spark, data_dir).require(f"{table}.parquet"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _join_sorted_labels(labels_col: str) -> Column:
    return array_join(array_sort(array_distinct(labels_col)), ",")
