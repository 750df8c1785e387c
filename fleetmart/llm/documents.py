"""Helpers for selecting the text operators' input columns and building a document key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY_COLUMNS = ["key", "variant"]
KEY_SCHEMA = "key long, variant int"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS`` for each row of ``docs``, with the original row as the struct ``row``.

    The key is never null and sorts documents by id. Rows with the same id differ in ``variant``
    unless their texts are also equal. Rows with a null id are keyed by the hash of their text.
    """
    doc_id = col("doc_id").cast("long")
    text = col("text")
    return docs.select(
        coalesce(doc_id, xxhash64(text)).alias("key"),
        F.hash(text, doc_id.isNull()).alias("variant"),
        struct("*").alias("row"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS`` and ``text`` for each document."""
    return with_document_key(docs).select(*KEY_COLUMNS, "row.text")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only ASCII whitespace."""
    return ~coalesce(text.rlike(r"\S"), lit(False))
