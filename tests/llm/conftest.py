"""Fixtures providing small corpora for the training-data operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plaudit.cluster import create_summary_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(samples) -> dict[int, str]:
    """Return the texts of the smallest sample dataset, keyed by document ID."""
    table = pq.read_table(samples / "sf0.001" / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory for three-partition DataFrames. ``clashing`` lists extra columns to test name collisions."""

    def create_df(rows, schema: str, clashing: str = ""):
        extra_cols = [f"'extra' AS {name}" for name in clashing.split()]
        return (
            create_summary_df(spark, list(rows), schema)
            .selectExpr("*", *extra_cols)
            .repartition(3)
        )

    return create_df
