"""Readers and writers for text formats: CSV, word lists, word vectors and spelling dictionaries."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, decode, lit
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
CSV_ROWS_PER_FILE = 500_000


def write_csv(frame: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write CSV files with a header. The output directory must not already exist."""
    writer = frame.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.save(path, format="csv", partitionBy=partition_by)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read multiline CSV. Empty fields become null unless they are quoted and ``keep_empty_strings`` is set."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine="true", enforceSchema="false"
    )
    if keep_empty_strings:
        # Spark reads "" as null only because nullValue defaults to the empty string.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(path)


def read_csv_by_header(
    spark: SparkSession, path: str, schema_ddl: str, keep_empty_strings: bool = False
) -> DataFrame:
    """Read CSV containing any subset of the schema's columns in any order. Extra columns are read as strings."""
    column_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema_ddl)
    }
    header = spark.read.options(**CSV_DIALECT, multiLine="true").csv(path).columns
    schema = ", ".join(
        f"`{name}` {column_types.get(name, 'string')}" for name in header
    )
    return read_csv(spark, path, schema, keep_empty_strings)


def read_opinion_files(
    spark: SparkSession, positive_path: str, negative_path: str
) -> DataFrame:
    """Read the positive and negative Latin-1 word lists as ``(list_name, line)`` rows."""
    line = decode(col("value").cast("binary"), "ISO-8859-1").alias("line")
    positive = spark.read.text(positive_path).select(
        lit("positive").alias("list_name"), line
    )
    negative = spark.read.text(negative_path).select(
        lit("negative").alias("list_name"), line
    )
    return positive.unionByName(negative)


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 word-vector file as ``(line_no, line)`` rows, numbered from 1 across all input splits."""
    indexed_lines = (
        spark.sparkContext.textFile(path)
        .zipWithIndex()
        .toDF("line string, position bigint")
    )
    return indexed_lines.select((col("position") + 1).alias("line_no"), "line")


def write_frequency_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``(term, frequency)`` rows as space-delimited text."""
    dictionary.select(concat_ws(" ", "term", "frequency")).write.text(path)


def read_frequency_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read space-delimited ``(term, frequency)`` rows. Quotes are treated as part of the term."""
    return spark.read.csv(
        path, schema="term string, frequency bigint", sep=" ", quote=""
    )
