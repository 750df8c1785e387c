"""Dealing records over weighted shards by rendezvous hashing, with built-in functions only.

See Thaler and Ravishankar, "Using Name-Based Mappings to Increase Hit Rates" (1998), and for the
weights Schindelhauer and Schomaker, "Weighted Distributed Hash Tables" (SPAA 2005).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fleetmart.functions.columns import ColumnOrName, as_column
from fleetmart.session import shuffle_tasks

UNIFORM_BITS = 52
# The bound of the table of offsets that is broadcast, apart from one row per shard.
MAX_RANGES = 1 << 18
COPIES_AT_ONCE = 1 << 16


def assign_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that wins ``key``; its chance is its share of ``weights``.

    Each shard draws a time from the key and its own number, exponentially distributed with its
    weight as the rate, and the earliest wins. So adding a shard or raising its weight moves
    records only into it, and a weight of 0 retires a shard and moves only its own records. A key
    is hashed as text, so that widening its type moves nothing. Null is a key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be positive")
    seed = xxhash64(as_column(key).cast("string"))

    def bid(weight: Column, shard: Column) -> Column:
        draw = shiftrightunsigned(xxhash64(seed, shard), 64 - UNIFORM_BITS)
        time = try_divide(-log((draw + 0.5) / 2**UNIFORM_BITS), weight)
        return when(weight > 0, struct(time.alias("time"), shard.alias("shard")))

    return array_min(transform(lit([float(weight) for weight in weights]), bid)).shard


def build_shard_manifest(
    records: DataFrame, key: str, weights: Sequence[float]
) -> DataFrame:
    """Each row of ``records`` as the struct ``record``, with its ``shard`` and its ``slot`` there.

    Slots count from 0 without gaps, in the order of the records' hashes, and do not depend on
    partitioning. They are numbered within ranges of that hash and then shifted by the sizes of the
    ranges before, so no task holds a whole shard, nor all records of one key.

    Rows with the same key, null included, share a shard. Repeated rows are counted before the
    shuffle and get a slot each. All columns are kept whole, maps too, and no rows give no rows.
    """
    wanted = min(4 * shuffle_tasks(records.sparkSession), MAX_RANGES) // len(weights)
    range_bits = max(wanted.bit_length() - 1, 1)
    # Maps can be neither hashed nor sorted, so records that hold any are compared as JSON.
    has_maps = "map<" in records.schema.simpleString()
    content = to_json("record") if has_maps else col("record")
    placed = records.select(
        struct("*").alias("record"), assign_shard(key, weights).alias("shard")
    ).withColumn("order", xxhash64(content))
    placed = placed.withColumn("range", shiftright("order", 64 - range_bits))

    sizes = placed.groupBy("shard", "range").count()
    before_range = _exclusive_running_count(
        Window.partitionBy("shard").orderBy("range")
    )
    offsets = sizes.select("shard", "range", before_range.alias("offset"))
    before_record = _exclusive_running_count(
        Window.partitionBy("shard", "range").orderBy("order", content)
    )
    first, last = col("first"), col("last")
    return (
        placed.groupBy("shard", "range", "order", "record")
        .count()
        .join(broadcast(offsets), ["shard", "range"])
        .withColumn("first", col("offset") + before_record)
        .withColumn("last", first + col("count") - 1)
        .withColumn("first", explode(sequence(first, last, lit(COPIES_AT_ONCE))))
        .select(
            "record",
            "shard",
            explode(sequence(first, least(first + COPIES_AT_ONCE - 1, last))).alias(
                "slot"
            ),
        )
    )


def write_shards(
    records: DataFrame, key: str, weights: Sequence[float], folder: str
) -> None:
    """Write ``records`` as Parquet into a new ``folder``, with a subfolder ``shard=N`` per shard.

    Large shards are split over several files. A column called ``shard``, as left by an earlier
    deal, is replaced.
    """
    dealt = records.withColumn("shard", assign_shard(key, weights))
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _exclusive_running_count(window: Window) -> Column:
    running = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running - col("count")
