"""Deduplication and merging of multiple versions of a record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, lit, max_by, struct, when

from fleetmart.operators.sets import union_all


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, nulls lowest. Ties must be exact duplicates.

    Uses an aggregate rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*")


def merge_by_priority(
    sources: Mapping[str, DataFrame], key: str, attributes: Sequence[str], recency: str
) -> DataFrame:
    """Merge ``sources``, given in priority order, into one record per ``key``.

    Each attribute takes the most recent non-null value of the first source that has one, and
    ``<attribute>_source`` names that source. Schemas may differ, so a source may lack an
    attribute. ``source_count`` is the number of sources that contain the key.
    """
    records_df = union_all(
        df.withColumns({"source": lit(name), "rank": lit(rank), "bit": lit(1 << rank)})
        for rank, (name, df) in enumerate(sources.items())
    )
    priority = struct(-col("rank"), recency)
    preferred_values = [
        max_by(
            struct(col(name).alias("value"), "source"),
            when(col(name).isNotNull(), priority),
        ).alias(name)
        for name in attributes
    ]
    merged_df = records_df.groupBy(key).agg(
        *preferred_values, bit_count(bit_or("bit")).alias("source_count")
    )
    return merged_df.select(
        key,
        *[col(f"{name}.value").alias(name) for name in attributes],
        *[col(f"{name}.source").alias(f"{name}_source") for name in attributes],
        "source_count",
    )
