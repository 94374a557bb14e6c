"""Pipeline from raw documents to training sequences: toxicity filtering, boilerplate removal, deduplication, packing.

Each stage takes a SparkSession, the previous stage's documents and the input table directory. All stages but the last
preserve the input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from plaudit.cluster import spread
from plaudit.llm import boilerplate, packing, queries, simhash, toxicity
from plaudit.sources.folders import Folder


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep all rows if no labels are usable."""
    return toxicity.drop_toxic(
        spread(docs),
        queries.train_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and update ``n_chars``."""
    original_row = struct("*").alias("given")
    nested_df = docs.select("doc_id", "text", "source", original_row).withColumn(
        "given", col("given").dropFields("text")
    )
    cleaned_df = boilerplate.remove_boilerplate(nested_df, keep_first=True)
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("given.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return cleaned_df.select(
        *(
            updated_columns.get(name, col("given")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(spread(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    packed_df = packing.pack_pieces(queries.checksummed_pieces(spread(docs)))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet under the stage name."""
    output = Folder.for_output(spark, output_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs
