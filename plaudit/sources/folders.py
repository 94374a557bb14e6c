"""Access to input and job output folders on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaudit.cluster import run_concurrently, get_shared_dir
from plaudit.sources.text_files import read_csv, write_csv

REPLACED, DRAFTS = "_replaced", "_drafts"


class Folder:
    """A folder of named datasets. Writing to an existing name replaces the dataset without deleting any data.

    The previous version is archived in ``_replaced``, which Spark readers ignore and which can be emptied at any time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> "Folder":
        """Return the folder at ``output_dir``, defaulting to a new run folder in the cluster's shared directory."""
        return cls(
            spark,
            output_dir
            or posixpath.join(get_shared_dir(spark), "runs", uuid.uuid4().hex),
        )

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._files.makeQualified(self._located(name)).toUri().toASCIIString()

    def subfolder(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return self._files.exists(self._located(name))

    def require(self, name: str = "") -> str:
        """Return the path of ``name`` (by default the folder itself), raising ``FileNotFoundError`` if missing."""
        if not self.has(name):
            raise FileNotFoundError(f"Required input is missing: {self.path(name)}")
        return self.path(name)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files.globStatus(self._located(pattern)) or []
        )

    def size_in_bytes(self, name: str) -> int:
        return self._files.getContentSummary(self._located(name)).getLength()

    def make_room(self, name: str) -> str:
        """Archive any existing data at ``name`` and return the vacated path."""
        if self.has(name):
            self._files.mkdirs(self._located(REPLACED))
            self._rename(
                name, f"{REPLACED}/{posixpath.basename(name)}-{uuid.uuid4().hex}"
            )
        return self.path(name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a dataset by calling ``write_fn`` with an unused path, and return the dataset's final path.

        If ``name`` already exists, the write is staged and the old dataset stays in place until it completes.
        """
        if not self.has(name):
            write_fn(self.path(name))
        else:
            staging_name = f"{DRAFTS}/{uuid.uuid4().hex}"
            write_fn(self.path(staging_name))
            self.make_room(name)
            self._rename(staging_name, name)
        return self.path(name)

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet dataset, raising ``FileNotFoundError`` if it is missing."""
        return self.spark.read.schema(schema).parquet(self.require(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write the DataFrame as Parquet and read it back."""
        self.publish(name, partial(df.write.parquet, partitionBy=partition_by))
        return self.read_table(name, df.schema).select(*df.columns)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write the DataFrame as CSV with a header and read it back."""
        path = self.publish(name, partial(write_csv, df))
        return read_csv(self.spark, path, df.schema, keep_empty_strings=True)

    def write_csvs(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write independent DataFrames as CSV concurrently, using each keyword as the dataset name."""
        write_tasks = [partial(self.write_csv, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, write_tasks)))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON document atomically, so it can serve as a commit marker."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._located(staging_name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.make_room(name)
        self._rename(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self.require(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _located(self, name: str):
        return self._hadoop_path(self.path(name))

    def _rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._located(name), self._located(new_name)):
            raise OSError(f"Could not move {self.path(name)} to {self.path(new_name)}")
