"""Helpers for generating synthetic text and comparing results."""

import random
import re

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "variant",
    "row",
    "count",
    "digest",
    "root",
    "score",
    "kept",
    "lines",
    "_salt",
]


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, including capitalized, accented and long (over eight bytes) ones."""
    rng = random.Random(seed)
    stems = ("w", "Word", "größe", "averyverylongstem")
    word_ids = (rng.randrange(vocab_size) for _ in range(length))
    return [f"{stems[word_id % len(stems)]}{word_id}" for word_id in word_ids]


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(spark, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(docs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def sorted_rows(rows) -> list[tuple]:
    """Return a DataFrame or iterable of rows as a list of tuples in a null-safe sort order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=repr)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str, table: str) -> None:
    """Assert that ``result`` matches a DuckDB query on ``table``, comparing only the query's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert sorted_rows(result.select(expected.columns)) == sorted_rows(
            expected.fetchall()
        )
