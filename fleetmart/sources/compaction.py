"""Compaction of the small files produced by repeated appends to a table."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    input_file_name,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from fleetmart.operators.constraints import ConstraintError
from fleetmart.sources.warehouse import (
    TableLayout,
    PartitionFilter,
    Snapshot,
    Transaction,
    Warehouse,
)

ROWS_PER_FILE = 5_000_000
# Number of writes to a partition at which an appending job compacts it.
CROWDED_WRITES = 16


def compact(
    update: Transaction,
    table: str,
    layout: TableLayout,
    rows_per_file: int = ROWS_PER_FILE,
    partitions: PartitionFilter = None,
) -> None:
    """Rewrite the ``partitions`` (default: all) that have more files than their row count needs.

    The new files are read back for validation. Nothing is committed unless each partition's row
    count and checksum over all columns are unchanged.
    """
    partition_stats = count_partition_files(update, table, layout, partitions).collect()
    file_counts = {
        name: (ceil(num_rows / rows_per_file), num_files)
        for name, num_rows, num_files in partition_stats
    }
    target_counts = {
        name: target
        for name, (target, num_files) in file_counts.items()
        if num_files > target
    }
    if not target_counts:
        return

    def read_partitions() -> DataFrame:
        return update.read_with_quarantined(table, target_counts).select(
            update.schema(table).names
        )

    original_df = read_partitions()
    file_offset = _lookup_by_partition(
        layout, dict(zip(target_counts, accumulate(target_counts.values(), initial=0)))
    )
    file_id = file_offset + pmod(
        "_number", _lookup_by_partition(layout, target_counts)
    ).cast("int")
    numbered_df = original_df.withColumn("_number", monotonically_increasing_id())
    repartitioned_df = numbered_df.repartitionById(
        sum(target_counts.values()), file_id
    ).drop("_number")
    update.replace_partitions(
        table, repartitioned_df, layout._replace(gather=False), target_counts
    )
    if _compute_checksums(read_partitions(), layout) != _compute_checksums(
        original_df, layout
    ):
        raise ConstraintError(f"compacting {table} would change its rows")


def compact_if_fragmented(
    warehouse: Warehouse, table: str, layout: TableLayout
) -> None:
    """Compact partitions fragmented by many appends. This also bounds the manifest size."""
    write_counts = warehouse.writes_per_partition(table)
    if fragmented := {
        name for name, count in write_counts.items() if count >= CROWDED_WRITES
    }:
        with warehouse.update() as update:
            compact(update, table, layout, partitions=fragmented)


def count_partition_files(
    tables: Snapshot,
    table: str,
    layout: TableLayout,
    partitions: PartitionFilter = None,
) -> DataFrame:
    """Return the ``row_count`` and the number of ``files`` a reader opens for each partition."""
    df = tables.read(table, partitions).withColumn("file", input_file_name())
    return df.groupBy(layout.partition).agg(
        F.count("*").alias("row_count"), count_distinct("file").alias("files")
    )


def _lookup_by_partition(layout: TableLayout, values: dict[str, int]) -> Column:
    lookup_map = map_from_arrays(lit(list(values)), lit(list(values.values())))
    return lookup_map[col(layout.partition)]


def _compute_checksums(df: DataFrame, layout: TableLayout) -> set[tuple]:
    checksum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    return set(df.groupBy(layout.partition).agg(F.count("*"), checksum).collect())
