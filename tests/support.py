"""Building small input folders, and comparing results with DuckDB or with each other."""

import csv
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.sources.tables import SCHEMAS


def timestamp_at_day(days: float) -> datetime:
    """A moment so many days into 2025."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=days)


# Values for the columns that are never null, where a test does not care about them.
DEFAULTS = {
    "reviews": {"business_id": 1, "landed_at": timestamp_at_day(0)},
    "review_pages": {
        "business_id": 1,
        "source": "site",
        "url": "https://site.example/listing",
        "page_no": 1,
        "status_code": 200,
        "fetched_at": timestamp_at_day(0),
    },
    "annotator_replies": {"prompt_version": 1, "replied_at": timestamp_at_day(0)},
    "model_scores": {"model": "large", "scored_at": timestamp_at_day(0)},
    "predict_requests": {"received_at": timestamp_at_day(0)},
}


class TableFolder:
    """An input folder. Each call of :meth:`add` lands one more file in a table."""

    def __init__(self, root: Path):
        root.mkdir()
        self.root = root
        self.path = str(root)

    def add(self, name: str, columns: str, rows: list) -> None:
        """Add rows of the named columns. The table's first column counts from 1 unless it is among them."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        names = columns.split()
        records = [
            {
                schema.names[0]: number,
                **DEFAULTS.get(name, {}),
                **dict(zip(names, row if len(names) > 1 else [row])),
            }
            for number, row in enumerate(rows, start=1)
        ]
        self.land(name, pa.Table.from_pylist(records, schema))

    def land(self, name: str, rows: pa.Table) -> None:
        """The file appears whole, so that a running stream never sees half of it."""
        folder = self.root / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(rows, self.root / "landing")
        (self.root / "landing").rename(
            folder / f"part-{len(list(folder.iterdir()))}.parquet"
        )

    def copy(self, source: Path, *names: str) -> None:
        for name in names:
            self.land(name, pq.read_table(source / f"{name}.parquet"))


def run_sql(sql: str, folder: Path) -> pa.Table:
    """The result of DuckDB SQL over the tables of a folder."""
    with duckdb.connect() as connection:
        for table in folder.glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The frame's rows, or some of their columns, as tuples in the order of the whole rows."""
    ordered = sorted(
        frame.toArrow().to_pylist(), key=lambda row: _sort_key(row.values())
    )
    return [
        tuple(row[column] for column in columns or frame.columns) for row in ordered
    ]


def collect_values(frame: DataFrame, column: str) -> list:
    """One column's values in the order of the whole rows."""
    return [value for (value,) in collect_rows(frame, column)]


def read_csv_rows(folder: Path) -> list[dict]:
    """The rows of a folder of CSV files, as another program would read them."""
    csv.field_size_limit(10**8)
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows.extend(csv.DictReader(file))
    return rows


def get_physical_plan(frame: DataFrame, capsys) -> str:
    """The frame's physical plan as text."""
    frame.explain()
    return capsys.readouterr().out


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Both have the same columns and, in any order, the same rows."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    ordered = (
        sorted((list(row.values()) for row in rows.to_pylist()), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(*ordered):
        assert _values_match(got, wanted, tolerance), f"{got} != {wanted}"


def _sort_key(values) -> list:
    return [
        (value is not None, value)
        for value in values
        if not isinstance(value, (float, list))
    ]


def _values_match(got, wanted, tolerance: float) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list):
        return len(got) == len(wanted) and all(
            _values_match(one, other, tolerance) for one, other in zip(got, wanted)
        )
    if isinstance(got, float):
        return math.isclose(got, wanted, abs_tol=tolerance)
    if isinstance(got, datetime):
        return _assume_utc(got) == _assume_utc(wanted)
    return got == wanted


def _assume_utc(moment: datetime) -> datetime:
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
