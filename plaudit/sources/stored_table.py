"""A Parquet table with one row per key, maintained by incremental upserts."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from plaudit.sources.folders import Folder


class StoredTable:
    """A merge-on-read table on plain Parquet whose upsert cost scales with batch size rather than table size.

    ``combine`` reduces rows to one per key and preserves the schema. It must be associative and commutative, like
    sum, min and max. Each batch is written as a separate part, parts of similar size are compacted, and the few
    remaining parts are merged on read.

    A batch is committed once the version file listing its parts exists, so an interrupted write has no effect.
    Concurrent writers are not supported. Setting ``sorted_by`` enables data skipping for lookups on that column.
    """

    def __init__(
        self,
        folder: Folder,
        combine: Callable[[DataFrame], DataFrame],
        schema: StructType | str,
        sorted_by: str | None = None,
    ):
        self._folder = folder
        self._versions = folder.subfolder("versions")
        self._combine = combine
        self._schema = schema
        self._sorted_by = sorted_by
        version_files = self._versions.names("*.json")
        initial_version = {"number": 0, "batch_id": None, "parts": []}
        self._version = (
            self._versions.read_json(version_files[-1])
            if version_files
            else initial_version
        )

    def read(self) -> DataFrame:
        """Read the current version of the table, with one row per key."""
        parts = self._version["parts"]
        return self._combine(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def look_up(self, keys: DataFrame, predicate: Column | str = "true") -> DataFrame:
        """Return the rows matching ``keys`` and ``predicate``. Both filters are applied before rows are combined."""
        return self._combine(
            self._rows(self._version["parts"])
            .filter(predicate)
            .join(keys, keys.columns, "left_semi")
        )

    def has_merged(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch was the last one merged, which indicates a replay after a restart."""
        return batch_id is not None and batch_id == self._version["batch_id"]

    def merge(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows into the table, skipping a replayed micro-batch."""
        if self.has_merged(batch_id):
            return
        parts = [*self._version["parts"], self._write_part(df)]
        while len(parts) > 1 and parts[-2]["bytes"] <= 2 * parts[-1]["bytes"]:
            parts[-2:] = [self._write_part(self._rows(parts[-2:]))]
        version = {
            "number": self._version["number"] + 1,
            "batch_id": batch_id,
            "parts": parts,
        }
        self._versions.write_json(f"{version['number']:012d}.json", version)
        self._version = version

    def _rows(self, parts: list[dict]) -> DataFrame:
        spark = self._folder.spark
        if not parts:
            return spark.createDataFrame([], self._schema).limit(0)
        return spark.read.schema(self._schema).parquet(
            *(self._folder.path(part["name"]) for part in parts)
        )

    def _write_part(self, df: DataFrame) -> dict:
        name = f"parts/{uuid.uuid4().hex}"
        df = self._combine(df)
        if self._sorted_by:
            df = df.repartitionByRange(self._sorted_by).sortWithinPartitions(
                self._sorted_by
            )
        df.write.parquet(self._folder.path(name))
        return {"name": name, "bytes": self._folder.size_in_bytes(name)}
