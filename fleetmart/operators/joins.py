"""Equi-joins that handle data skew, where one key holds a large share of the rows.

No broadcast hints are used, because dimensions grow with the fleet. Spark broadcasts a side
whose measured size is under its threshold. Otherwise it shuffles, and these operators shape
the plan so that adaptive query execution (AQE) can split the partition of a hot key.

AQE detects skew by compressed size, so it misses large numbers of identical rows. Lookup joins
on raw event rows, which may contain such duplicates, can therefore also be salted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetmart.functions.columns import alias_columns
from fleetmart.operators.sets import union_with_label
from fleetmart.session import shuffle_tasks

Keys = str | Sequence[str]

# Keys with at least this share of the rows are salted. The frequent-items sketch holds 50 keys.
SALT_FREQUENCY_THRESHOLD = 0.02
# Maximum number of keys that skew_left_join splits. Any other key has under 0.1% of the rows.
MAX_SKEWED_KEYS = 1000
ROWS_PER_PART = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    *,
    salt: bool = False,
) -> DataFrame:
    """Join ``df`` many-to-one to ``lookup_df``, which has at most one row per key.

    The lookup table is usually an aggregate on the same key, so Spark would reuse its
    partitioning, but AQE only splits a skewed join whose sides are both plain shuffles. Adding
    the key's hash to the join key forces a shuffle of the lookup side without changing matches.

    ``salt`` spreads frequent keys over all tasks, at the cost of an extra scan of the key columns.
    """
    key_cols = _as_key_list(keys)
    key_hash = F.hash(
        *[col(name).try_cast(df.schema[name].dataType) for name in key_cols]
    )
    left, right = (side.withColumn("_hash", key_hash) for side in (df, lookup_df))
    if salt:
        left, right = _salt_skewed_keys(left, right)
    return left.join(right, [*key_cols, "_hash"], how).drop("_hash")


def star_join(fact_df: DataFrame, *dimensions: tuple[DataFrame, Keys]) -> DataFrame:
    """Inner-join a fact table to each dimension in order, dropping unmatched rows.

    A join key may come from an earlier dimension, which supports snowflake schemas.
    """
    for dim_df, keys in dimensions:
        fact_df = lookup_join(fact_df, dim_df, keys)
    return fact_df


def flag_key_exists(
    df: DataFrame, other_df: DataFrame, keys: Keys, flag_col: str, *, salt: bool = False
) -> DataFrame:
    """Add the boolean ``flag_col``, true if the row's key occurs at least once in ``other_df``."""
    keys_df = (
        other_df.select(_as_key_list(keys)).distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, keys_df, keys, "left", salt=salt).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Keys, *, salt: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup_join(
        df, other_df.select(_as_key_list(keys)).distinct(), keys, "left_semi", salt=salt
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``other_df``."""
    return lookup_join(
        df, other_df.select(_as_key_list(keys)).distinct(), keys, "left_anti"
    )


def skew_left_join(left_df: DataFrame, right_df: DataFrame, keys: Keys) -> DataFrame:
    """Left-join two tables many-to-many and add the boolean column ``matched``.

    AQE can split an outer join only on its preserved side, so skewed keys are split explicitly.
    Each side salts its rows of such a key and replicates them for every split of the other side.
    """
    key_cols = _as_key_list(keys)
    key_hash = xxhash64(
        *[col(name).try_cast(left_df.schema[name].dataType) for name in key_cols]
    )
    sides = {"_row_part": left_df, "_partner_part": right_df.dropna(subset=key_cols)}
    skewed_keys = _compute_skew_splits(sides, key_hash)

    def num_splits(side: str) -> Column:
        entries = [
            lit(value) for key in skewed_keys for value in (key.key_hash, key[side])
        ]
        # Without the cast, a small hash, such as that of a null key, would give 32-bit map keys.
        return coalesce(create_map(entries).cast("map<long,int>")[key_hash], lit(1))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salted_df = sides[side].withColumn(
            side, spark_partition_id() % num_splits(side)
        )
        return salted_df.withColumn(
            other_side, explode(sequence(lit(0), num_splits(other_side) - 1))
        )

    def join_with_match_flag(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        joined_df = left.join(right.withColumn("matched", lit(True)), on, "left")
        return joined_df.withColumn("matched", col("matched").isNotNull())

    if not skewed_keys:
        return join_with_match_flag(left_df, right_df, key_cols)
    joined_df = join_with_match_flag(
        salt_and_replicate(*sides),
        salt_and_replicate(*reversed(sides)),
        [*key_cols, *sides],
    )
    # A key with several right-side splits always has a match, so drop the rows from empty splits.
    return joined_df.filter(col("matched") | (num_splits("_partner_part") == 1)).drop(
        *sides
    )


def _compute_skew_splits(sides: Mapping[str, DataFrame], key_hash: Column) -> list[Row]:
    """Return the ``key_hash`` of the most skewed keys and the number of splits for each side."""
    num_tasks = shuffle_tasks(next(iter(sides.values())).sparkSession)
    hash_dfs = {
        side: df.select(key_hash.alias("key_hash")) for side, df in sides.items()
    }
    row_counts = {side: count_if(col("side") == side) for side in sides}
    split_counts = {
        side: least(floor(row_count / ROWS_PER_PART) + 1, lit(num_tasks))
        for side, row_count in row_counts.items()
    }
    grouped = union_with_label(hash_dfs, "side").groupBy("key_hash")
    key_stats_df = grouped.agg(count("*").alias("size"), *alias_columns(split_counts))
    return (
        key_stats_df.filter(col("size") >= ROWS_PER_PART)
        .orderBy(desc("size"))
        .take(MAX_SKEWED_KEYS)
    )


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the hash of each frequent key, and replicate its lookup row for every salt value.

    The salt is derived from the partition ID. Unlike a row hash it can differ between duplicate
    rows, and unlike a random number it stays the same when a failed task is retried.
    """
    (frequent_hashes,) = df.stat.freqItems(["_hash"], SALT_FREQUENCY_THRESHOLD).first()
    key_hash = col("_hash").cast("long")
    num_salts = when(
        key_hash.isin(frequent_hashes), shuffle_tasks(df.sparkSession)
    ).otherwise(1)
    return (
        df.withColumn("_hash", key_hash + spark_partition_id() % num_salts),
        lookup_df.withColumn(
            "_hash", explode(sequence(key_hash, key_hash + num_salts - 1))
        ),
    )


def _as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
