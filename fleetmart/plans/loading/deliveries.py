"""Incremental appends to the fact tables, and compaction of the resulting small files."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from fleetmart.model import facts
from fleetmart.model.measures import sum_amount
from fleetmart.operators.sets import union_with_label
from fleetmart.session import cut_lineage, map_concurrently
from fleetmart.sources.compaction import ROWS_PER_FILE, compact, count_partition_files
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.layouts import EVENT_FACT
from fleetmart.sources.star import FACTS
from fleetmart.sources.tallies import increment_counters, lookup_counter
from fleetmart.sources.warehouse import Snapshot, Transaction, Warehouse
from fleetmart.streaming.feed import process_available_by_load_time

# These tables include rows for unknown aircraft, which may be added to the lookup at any time.
INGESTED_FACTS = {fact: f"absorbed_{fact}" for fact in FACTS}
MAX_FILES_PER_BATCH = 10_000
INGESTED_BATCHES = "absorbed_batches"
UNSUMMARIZED_MONTHS = "unsummarized_months"


def compact_stored_facts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Append new data to the fact tables, one batch per load month, and compact small files.

    Partitions that are already compact are skipped, and the others are verified before commit.
    Superseded files written by this run are deleted; those from earlier runs are left for
    ``Warehouse.unused_folders``. Returns the row count, total amount, batch count and file counts
    per fact and month.
    """
    warehouse = Warehouse(spark, output)
    keys = ["fact_name", "month_id"]
    ingest_deliveries(warehouse, Extracts(spark, source))
    files_before = cut_lineage(
        _files(warehouse).select(*keys, col("files").alias("files_before"))
    )
    with warehouse.update() as update:
        compact_table = partial(
            compact, update, layout=EVENT_FACT, rows_per_file=rows_per_file
        )
        map_concurrently(spark, compact_table, INGESTED_FACTS.values())
    warehouse.remove_own_superseded()

    fact_dfs = {fact: warehouse.read(table) for fact, table in INGESTED_FACTS.items()}
    total_amount = sum_amount(coalesce("flight_hours", "dos")).alias("total_amount")
    amounts = union_with_label(fact_dfs, "fact_name").groupBy(keys).agg(total_amount)
    return (
        amounts.join(files_before, keys)
        .join(_files(warehouse), keys)
        .select(
            *keys,
            "row_count",
            "total_amount",
            lookup_counter(warehouse, INGESTED_BATCHES, *keys).alias("batch_count"),
            "files_before",
            col("files").alias("files_after"),
        )
    )


def ingest_deliveries(
    warehouse: Warehouse,
    extracts: Extracts,
    cutoffs: Sequence[str] | None = None,
    summarize: Callable[[Transaction, set[str]], None] | None = None,
) -> None:
    """Append rows from unprocessed files to the fact tables with exactly-once semantics.

    Batches end at the load times in ``cutoffs``, or at each month end by default. ``summarize`` is
    called within the batch's transaction with the months that received rows since it last ran.
    """

    def summarize_pending_months(update: Transaction) -> None:
        summarize(update, set(update.notes.pop(UNSUMMARIZED_MONTHS)))

    def process_batch(update: Transaction, batch_df: DataFrame) -> None:
        _append_facts(update, batch_df)
        if summarize:
            summarize_pending_months(update)

    streams = {
        table: extracts.stream(table, MAX_FILES_PER_BATCH)
        for table, _ in FACTS.values()
    }
    process_available_by_load_time(
        union_with_label(streams),
        warehouse,
        INGESTED_FACTS["flight"],
        process_batch,
        cutoffs,
    )
    if summarize and UNSUMMARIZED_MONTHS in warehouse.notes:
        with warehouse.update() as update:
            summarize_pending_months(update)


def _append_facts(update: Transaction, batch_df: DataFrame) -> None:
    def append_fact(fact: str) -> list[tuple[str, str]]:
        table, build_fact = FACTS[fact]
        fact_df = facts.with_month_id(
            build_fact(batch_df.filter(col("table_name") == table))
        )
        return [
            (fact, month)
            for month in update.append(INGESTED_FACTS[fact], fact_df, EVENT_FACT)
        ]

    updated_partitions = [
        key
        for keys in map_concurrently(update.spark, append_fact, FACTS)
        for key in keys
    ]
    increment_counters(update, INGESTED_BATCHES, dict.fromkeys(updated_partitions, 1))
    pending_months = update.notes.get(UNSUMMARIZED_MONTHS, [])
    update.notes[UNSUMMARIZED_MONTHS] = sorted(
        {*pending_months, *(month for _, month in updated_partitions)}
    )


def _files(snapshot: Snapshot) -> DataFrame:
    file_counts = {
        fact: count_partition_files(snapshot, table, EVENT_FACT)
        for fact, table in INGESTED_FACTS.items()
    }
    return union_with_label(file_counts, "fact_name")
