"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from fleetmart import Warehouse, build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_source_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone where DST skips midnight in March, to expose time zone bugs."""
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Havana",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the directory of sample extracts: one year of flights for about sixty aircraft."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small extracts in which nearly every row is an edge case."""
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty extracts."""
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    """Return a warehouse root path that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, output):
    """Return an empty warehouse."""
    return Warehouse(spark, output)
