"""Dimension maintenance for roll-ups: summarizability, inferred members and surrogate keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from fleetmart.functions.columns import zero_if_null
from fleetmart.operators.joins import lookup_join, anti_join
from fleetmart.operators.sets import union_all

UNKNOWN = "UNKNOWN"
KEY_BUCKETS = 1 << 20


def check_hierarchy_step(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Find children a roll-up would double-count (``not_disjoint``) or drop (``not_complete``).

    ``parent_count`` is a child's number of distinct non-null parents.
    """
    parent_counts = (
        df.filter(col(child).isNotNull())
        .groupBy(child)
        .agg(count_distinct(parent).alias("parent_count"))
    )
    parent_count = col("parent_count")
    return parent_counts.filter(parent_count != 1).select(
        col(child).cast("string").alias("child"),
        parent_count,
        when(parent_count == 0, "not_complete")
        .otherwise("not_disjoint")
        .alias("problem"),
    )


def check_additivity(
    spark: SparkSession, summed: Iterable[str], non_additive: Iterable[str]
) -> DataFrame:
    """Return an ``incompatible`` violation for each non-additive measure in ``summed``."""
    invalid_measures = sorted(set(summed) & set(non_additive))
    measure = explode(lit(invalid_measures).cast("array<string>"))
    return spark.range(1).select(
        measure.alias("child"), lit("incompatible").alias("problem")
    )


def fill_unknown_attributes(
    dimension: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Fill null string ``attributes`` with ``UNKNOWN``, so that every member has a parent."""
    return dimension.fillna(UNKNOWN, list(attributes))


def add_inferred_members(
    dimension: DataFrame, facts: Iterable[DataFrame], key: str
) -> DataFrame:
    """Add an inferred member for every fact key that is missing from the dimension.

    Null string attributes become ``UNKNOWN``. ``is_phantom`` flags the inferred members, and
    ``fact_rows`` is the number of fact rows that reference each member.
    """
    fact_key_counts = (
        union_all(fact.select(key) for fact in facts).dropna().groupBy(key).count()
    )
    members = dimension.withColumn("_listed", lit(True)).join(
        fact_key_counts, key, "full"
    )
    return fill_unknown_attributes(members, dimension.columns).select(
        *dimension.columns,
        col("_listed").isNull().alias("is_phantom"),
        zero_if_null("count").alias("fact_rows"),
    )


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Map each distinct non-null natural key to a unique positive integer.

    Keys are numbered within hash buckets, and each bucket uses its own residue class modulo
    ``KEY_BUCKETS``. This avoids a global sort and does not depend on row order. The mappings in
    ``existing_keys``, the result of an earlier call, are preserved, so stored facts stay valid.
    """
    distinct_keys = members.select(natural_key).dropna().distinct()
    if existing_keys is None:
        existing_keys = distinct_keys.withColumn(
            surrogate_key, lit(None).cast("long")
        ).limit(0)
    existing_keys = existing_keys.select(natural_key, surrogate_key)
    max_key_per_bucket = existing_keys.groupBy(
        ((col(surrogate_key) - 1) % KEY_BUCKETS).alias("bucket")
    ).agg(F.max(surrogate_key).alias("highest"))
    bucketed = anti_join(distinct_keys, existing_keys, natural_key).withColumn(
        "bucket", pmod(xxhash64(natural_key), lit(KEY_BUCKETS))
    )
    last_used_key = coalesce("highest", col("bucket") + 1 - KEY_BUCKETS)
    row_number = (
        F.row_number()
        .over(Window.partitionBy("bucket").orderBy(natural_key))
        .cast("long")
    )
    new_keys = bucketed.join(max_key_per_bucket, "bucket", "left").select(
        natural_key, (last_used_key + row_number * KEY_BUCKETS).alias(surrogate_key)
    )
    return new_keys.unionByName(existing_keys)


def replace_natural_key(
    fact: DataFrame, keys: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Replace a fact's natural key with its surrogate key, which is null for unknown members."""
    joined = lookup_join(
        fact, keys.select(natural_key, surrogate_key), natural_key, "left", salt=True
    )
    return joined.select(
        [surrogate_key if name == natural_key else name for name in fact.columns]
    )
