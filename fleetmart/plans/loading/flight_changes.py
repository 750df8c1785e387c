"""Merge the change data capture (CDC) log into the stored flights table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fleetmart.model.changes import (
    DELETE_OP,
    apply_changes,
    get_upsert_rows,
    get_latest_changes,
    is_delete,
)
from fleetmart.model.flight_ids import ID_MONTH, with_id_month
from fleetmart.operators.constraints import REJECT_REASON, flag_rejects
from fleetmart.operators.sets import union_all
from fleetmart.plans.loading.ingest import slot_reject_conditions, with_departure_month
from fleetmart.session import cut_lineage, run_concurrently, small_shuffle_tasks
from fleetmart.sources import layouts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import APPLIED_CHANGES
from fleetmart.sources.warehouse import (
    TableLayout,
    Transaction,
    Warehouse,
    partitions_of,
)

FLIGHTS = "current_flights"
# The few flights in the extract whose id encodes a different month than their partition.
MISPARTITIONED_FLIGHTS = "misfiled_flights"
# Quarantine-only table for change records that fail the ingest validation rules.
REJECTED_CHANGES = "rejected_flight_changes"
# Metadata key that lists the changed months until a summary refresh consumes them.
CHANGED_MONTHS = "changed_flight_months"


def merge_flight_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the logged inserts, updates and deletes to the flights table and return the result.

    The first run initializes the table from the flights extract. The merge is idempotent.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    if FLIGHTS not in warehouse:
        with warehouse.update() as update:
            store_flights(update, extracts.read("flights"))
    with warehouse.update() as update:
        merge_change_log(
            update,
            extracts.read("flight_changes"),
            screened="flights" in extracts.stored,
        )
    return warehouse.read(FLIGHTS).select(
        "flight_id",
        "aircraft_registration",
        "scheduled_departure",
        "actual_departure",
        "actual_arrival",
        "cancelled",
        "delay_code",
        "passengers",
        "last_change_id",
    )


def store_flights(update: Transaction, flights: DataFrame) -> None:
    """Write ``flights`` as the target table for later merges."""
    if "last_change_id" not in flights.columns:
        flights = flights.withColumn("last_change_id", lit(None).cast("long"))
    with_month = with_departure_month(flights)
    mispartitioned = with_id_month(with_month).filter(
        ~col("month_id").endswith(col(ID_MONTH))
    )
    tables = {
        FLIGHTS: with_month,
        MISPARTITIONED_FLIGHTS: mispartitioned.select(
            "flight_id", "month_id"
        ).distinct(),
    }
    update.replace_all(tables, {FLIGHTS: layouts.SLOTS})


def merge_change_log(
    update: Transaction, change_log: DataFrame, *, screened: bool = False
) -> None:
    """Merge ``change_log`` into the flights table, rewriting only the affected month partitions.

    The latest change per flight is persisted, so a log that arrives out of order cannot revert
    an update or restore a deleted flight. Flights are read only when there are new changes, and
    only from the partitions that could contain the changed flights.

    If ``screened`` is true, the flights were validated on ingest and new changes must pass the
    same rules.
    """
    changes = with_id_month(get_latest_changes(change_log))
    if APPLIED_CHANGES in update:
        applied = update.read(
            APPLIED_CHANGES, partitions_of(with_id_month(change_log), ID_MONTH)
        )
        changes = _filter_newer_changes(changes, applied)
    changes = cut_lineage(changes)
    id_months = partitions_of(changes, ID_MONTH)
    if not id_months:
        return
    if screened:
        changes = _quarantine_invalid_changes(update, changes)
    is_first_merge = APPLIED_CHANGES not in update
    earlier = (
        changes.limit(0) if is_first_merge else update.read(APPLIED_CHANGES, id_months)
    )
    latest = changes.unionByName(earlier.join(changes, "flight_id", "left_anti"))
    run_concurrently(
        update.spark,
        partial(
            update.replace_partitions,
            APPLIED_CHANGES,
            latest,
            TableLayout(ID_MONTH),
            id_months,
        ),
        partial(_rewrite_months, update, changes, earlier, id_months),
    )


def _quarantine_invalid_changes(update: Transaction, changes: DataFrame) -> DataFrame:
    """Quarantine invalid changes and convert them to deletes.

    This matches a full ingest of the updated source, which would reject those rows.
    """
    conditions = {
        reason: cond & ~is_delete()
        for reason, cond in slot_reject_conditions("flights").items()
    }
    flagged = flag_rejects(changes, conditions)
    is_invalid = col(REJECT_REASON).isNotNull()
    if not (invalid_changes := flagged.filter(is_invalid)).isEmpty():
        update.append(REJECTED_CHANGES, invalid_changes.drop(ID_MONTH))
    change_kind = when(is_invalid, DELETE_OP).otherwise(col("change_kind"))
    return flagged.withColumn("change_kind", change_kind).drop(REJECT_REASON)


def _rewrite_months(
    update: Transaction, changes: DataFrame, earlier: DataFrame, id_months: set[str]
) -> None:
    """Apply ``changes`` to the affected month partitions and record them as changed.

    A partition is scanned for changed flights only if it is not already known to be affected.
    If the changes are too large to broadcast, all flights in the affected months are shuffled.
    """
    months = _get_known_changed_months(update, changes, earlier)
    candidate_months = {
        month
        for month in update.partitions(FLIGHTS)
        if month.endswith(tuple(id_months))
    }
    if months_to_scan := candidate_months - months:
        scan_id_months = [
            suffix
            for suffix in id_months
            if any(month.endswith(suffix) for month in months_to_scan)
        ]
        months |= _find_months_with_changes(
            update.read(FLIGHTS, months_to_scan), changes, scan_id_months
        )
    if months:
        existing = update.read(FLIGHTS, months)
        with small_shuffle_tasks(existing):
            merged = apply_changes(existing, changes)
            update.replace_partitions(
                FLIGHTS, with_departure_month(merged), layouts.SLOTS, months
            )
        update.notes[CHANGED_MONTHS] = sorted(
            months.union(update.notes.get(CHANGED_MONTHS, []))
        )


def _get_known_changed_months(
    update: Transaction, changes: DataFrame, earlier: DataFrame
) -> set[str]:
    """Return the months that gain a row, or lose a mispartitioned or previously changed one.

    This does not read the flights table. Any other removed row is in the month its id encodes.
    """
    still_mispartitioned = update.read(MISPARTITIONED_FLIGHTS).join(
        earlier, "flight_id", "left_anti"
    )
    flight_months = union_all(
        [still_mispartitioned, _get_target_months(earlier)]
    ).dropna()
    old_months = flight_months.join(changes, "flight_id", "left_semi")
    return partitions_of(
        union_all([old_months, _get_target_months(changes)]), "month_id"
    )


def _get_target_months(changes: DataFrame) -> DataFrame:
    """Return the target month partition of each upserted flight."""
    upserts = with_departure_month(get_upsert_rows(changes))
    return upserts.select("flight_id", "month_id").dropna(subset="flight_id")


def _find_months_with_changes(
    flights: DataFrame, changes: DataFrame, id_months: list[str]
) -> set[str]:
    """Return the months that contain a changed flight whose id encodes one of ``id_months``."""
    flight_months = flights.select("flight_id", "month_id").distinct()
    relevant_changes = changes.filter(col(ID_MONTH).isin(id_months))
    with small_shuffle_tasks(flights):
        return partitions_of(
            flight_months.join(relevant_changes, "flight_id", "left_semi"), "month_id"
        )


def _filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    applied_ids = applied.select("flight_id", col("change_id").alias("applied_id"))
    is_newer = col("applied_id").isNull() | (col("change_id") > col("applied_id"))
    return (
        changes.join(applied_ids, "flight_id", "left")
        .filter(is_newer)
        .drop("applied_id")
    )
