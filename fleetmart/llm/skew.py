"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from fleetmart.session import shuffle_tasks

ROWS_PER_SALT = 1000
# Caps the size of the hot key broadcast. Any key past this limit has under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting hot keys to spread them across tasks.

    ``lookup_df`` should have few rows per key. ``counts`` defaults to ``lookup_df`` and is a
    materialized table with one row per key and its row ``count`` in ``skewed_df``. Rows with a hot
    key are salted by a hash of the ``salt_by`` column, and the matching lookup rows are replicated
    for every salt. The result is the same as that of an unsalted join.
    """
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(shuffle_tasks(skewed_df.sparkSession))
    )
    hot_keys = broadcast(
        (lookup_df if counts is None else counts)
        .filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(*keys, n_salts.cast("int").alias("_salts"))
    )
    left, right = (
        side.join(hot_keys, list(keys), "left") for side in (skewed_df, lookup_df)
    )
    salt_factor = coalesce("_salts", lit(1))
    left = left.withColumn("_salt", pmod(F.hash(salt_by), salt_factor))
    right = right.withColumn("_salt", explode(sequence(lit(0), salt_factor - 1)))
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the values of ``keys`` that occur in more than one row, with their ``count``."""
    return df.groupBy(*keys).count().filter(col("count") > 1)
