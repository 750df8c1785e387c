"""Fixtures for the training-data operators."""

import pytest

from fleetmart.llm.queries import read_table


@pytest.fixture(scope="session")
def documents(spark, sample):
    """Return the sample corpus."""
    return read_table(spark, sample, "documents")


@pytest.fixture
def no_documents(spark):
    """Return an empty corpus."""
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture
def eager_salting(monkeypatch):
    """Lower the salting threshold so that any key with more than three rows is a hot key."""
    monkeypatch.setattr("fleetmart.llm.skew.ROWS_PER_SALT", 3)
