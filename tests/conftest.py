"""Shared fixtures for the Spark session, sample data and small handwritten input tables."""

import os
from pathlib import Path

import pytest

from plaudit.cluster import BROADCAST_LIMIT_SETTING
from plaudit.session import build_session
from plaudit.sources.tables import SCHEMAS
from tests.awkward_rows import add_edge_case_rows
from tests.support import TableFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Fail on codegen compilation errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(samples, tmp_path_factory) -> Path:
    """Return the path to a copy of the smallest sample dataset with edge-case rows added."""
    folder = TableFolder(tmp_path_factory.mktemp("awkward") / "input")
    folder.copy(samples / "sf0.001", *SCHEMAS)
    add_edge_case_rows(folder)
    return folder.root


@pytest.fixture
def tables(tmp_path) -> TableFolder:
    """Return an empty input directory for the test to populate."""
    return TableFolder(tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def limit_broadcasts(spark):
    """Yield a function that sets the broadcast limit for the rest of the test."""
    yield lambda limit: spark.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, limit_broadcasts):
    """Run a test twice: with broadcast joins on the word lookup tables, and with shuffle joins."""
    if request.param == "shuffled":
        limit_broadcasts(0)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def set_file_partitions(spark):
    """Yield a function that sets the minimum partition count for file scans, to simulate different cluster sizes."""
    yield lambda count: spark.conf.set("spark.sql.files.minPartitionNum", str(count))
    spark.conf.unset("spark.sql.files.minPartitionNum")
