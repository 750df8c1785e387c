"""Maintain the latest state of each changed flight from a CDC log with out-of-order and duplicate entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmart.model.changes import get_latest_changes, is_delete
from fleetmart.model.flight_ids import ID_DAY, with_id_day
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import (
    TableLayout,
    Transaction,
    Warehouse,
    partitions_of,
)
from fleetmart.streaming.feed import process_available

FLIGHT_STATES = "flight_states"


def stream_flight_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Merge new change log entries into the stored state of each flight.

    Deleted flights are kept as tombstones, so a late-arriving older entry cannot restore them.
    """
    change_log = with_id_day(
        Extracts(spark, source).stream("flight_changes", files_per_batch)
    )
    warehouse = Warehouse(spark, output)
    process_available(change_log, warehouse, FLIGHT_STATES, merge_entries)
    return warehouse.read(FLIGHT_STATES).select(
        "flight_id",
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_delete().alias("is_deleted"),
        "aircraft_registration",
        "scheduled_departure",
        "actual_departure",
        "actual_arrival",
        "cancelled",
    )


def merge_entries(update: Transaction, entries: DataFrame) -> None:
    """Upsert change log entries, keeping the latest stored or incoming entry for each flight."""
    affected_days = partitions_of(entries, ID_DAY)
    if FLIGHT_STATES in update:
        entries = update.read(FLIGHT_STATES, affected_days).unionByName(entries)
    update.replace_partitions(
        FLIGHT_STATES, get_latest_changes(entries), TableLayout(ID_DAY), affected_days
    )
