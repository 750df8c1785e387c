"""Refresh the summaries incrementally by recomputing only the changed month partitions.

Each refresh commits its data and its progress in a single warehouse transaction, so an
interrupted refresh can safely be rerun.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleetmart.functions.columns import zero_if_null
from fleetmart.model import summaries
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import kpi
from fleetmart.model.measures import MONTHLY_COLUMN_MAP, rename_to_measures
from fleetmart.plans.kpis.reports import YEARLY_REPORT, compute_stored_yearly_kpis
from fleetmart.plans.loading import aggregate_warehouse, event_warehouse
from fleetmart.plans.loading.deliveries import INGESTED_FACTS, ingest_deliveries
from fleetmart.plans.loading.flight_changes import (
    CHANGED_MONTHS,
    FLIGHTS,
    merge_change_log,
)
from fleetmart.plans.summaries import build
from fleetmart.plans.summaries.build import (
    AIRPORT_SUMMARY_TABLE,
    DAILY_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
    SUMMARIZED_AIRCRAFT,
)
from fleetmart.sources import layouts
from fleetmart.sources.compaction import compact_if_fragmented
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.months import MonthFilter
from fleetmart.sources.star import FACT_TABLES, Star
from fleetmart.sources.warehouse import Transaction, Warehouse


def refresh_all_summaries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    changes: str | None = None,
) -> DataFrame:
    """Propagate flight corrections to all three summaries and the KPIs derived from them.

    The change log is read from the ``flight_changes`` table in the ``changes`` directory, which
    defaults to ``source``. Returns metrics from each stored summary per aircraft and month.
    """
    warehouse = Warehouse(spark, output)
    _apply_change_log(warehouse, source, changes, build.ALL_SUMMARIES)
    month_keys = list(summaries.AIRCRAFT_MONTH_KEYS)
    flight_days_df = (
        warehouse.read(DAILY_SUMMARY_TABLE)
        .groupBy(month_keys)
        .agg(count("*").alias("flight_days"))
    )
    total_departures_df = (
        warehouse.read(AIRPORT_SUMMARY_TABLE)
        .select(REGISTRATION, "total_departures")
        .distinct()
    )
    return (
        rename_to_measures(warehouse.read(MONTHLY_SUMMARY_TABLE), MONTHLY_COLUMN_MAP)
        .join(flight_days_df, month_keys, "left")
        .join(total_departures_df, REGISTRATION, "left")
        .select(
            *month_keys,
            zero_if_null("flight_days").alias("flight_days"),
            col("cycles").alias("total_operations"),
            kpi("tdr").alias("tdr"),
            "total_departures",
        )
    )


def refresh_daily_incremental(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    changes: str | None = None,
) -> DataFrame:
    """Incrementally refresh the daily summary from the flight change log.

    Use this instead of ``refresh_all_summaries`` when the warehouse needs only the daily summary.
    """
    warehouse = Warehouse(spark, output)
    _apply_change_log(warehouse, source, changes, [DAILY_SUMMARY_TABLE])
    return summaries.key_by_flight_date(warehouse.read(DAILY_SUMMARY_TABLE))


def refresh_monthly_late_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = ("2024-06-01", "2024-07-01"),
) -> DataFrame:
    """Ingest new and late-arriving flights, outages and reports into the monthly summary.

    New rows are detected by file, regardless of load time or event time, so delivered files must
    be immutable. A backlog is processed in batches ending at the load times in ``cutoffs``. Each
    batch rewrites the months it affects; a change to the aircraft dimension rewrites all months.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    get_aircraft = Star.derived(extracts).aircraft

    def refresh_months(update: Transaction, months: MonthFilter) -> None:
        star = replace(Star.stored(update, INGESTED_FACTS), aircraft=get_aircraft)
        target_tables = (
            build.MONTHLY_TOTALS,
            MONTHLY_SUMMARY_TABLE,
            SUMMARIZED_AIRCRAFT,
        )
        build.write_summaries(update, star, target_tables, months)

    with warehouse.update() as update:
        update.claim(DAILY_SUMMARY_TABLE, "absorbing new rows")
        if INGESTED_FACTS["flight"] in update and build.has_aircraft_changed(
            get_aircraft(), update
        ):
            refresh_months(update, None)
    ingest_deliveries(warehouse, extracts, cutoffs, refresh_months)
    for table in INGESTED_FACTS.values():
        compact_if_fragmented(warehouse, table, layouts.EVENT_FACT)
    measure_cols = ("total_operations", "total_logbook_count", "ados")
    return warehouse.read(MONTHLY_SUMMARY_TABLE).select(
        REGISTRATION, "month_id", *measure_cols
    )


def _apply_change_log(
    warehouse: Warehouse,
    source: str,
    changes: str | None,
    target_tables: Collection[str],
) -> None:
    """Merge the change log into the stored flights and recompute the affected months.

    A full refresh runs first if no flights are stored yet, the log is missing or empty, or the
    aircraft have changed. If every log entry has already been applied, no flights are read.
    """
    extracts = Extracts(warehouse.spark, source)
    star = Star.of(extracts)
    change_log_df = _read_change_log(Extracts(warehouse.spark, changes or source))
    needs_full_refresh = (
        change_log_df is None
        or FLIGHTS not in warehouse
        or build.has_aircraft_changed(star.aircraft(), warehouse)
    )
    if needs_full_refresh:
        with warehouse.update() as update:
            build.rebuild_summaries(
                update, extracts, star, [*target_tables, FLIGHTS, SUMMARIZED_AIRCRAFT]
            )
    with warehouse.update() as update:
        update.claim(DAILY_SUMMARY_TABLE, build.BATCH_REFRESH_WRITER)
        if change_log_df is not None:
            merge_change_log(
                update, change_log_df, screened="flights" in extracts.stored
            )
        changed_months = set(update.notes.pop(CHANGED_MONTHS, []))
        corrected_star = star.with_flights(partial(update.read, FLIGHTS))
        build.write_summaries(
            update,
            corrected_star,
            target_tables,
            changed_months,
            flights_only=needs_full_refresh,
        )
        if changed_months:
            _reload_affected_facts(update, corrected_star, changed_months)


def _read_change_log(extracts: Extracts) -> DataFrame | None:
    if (
        extracts.has("flight_changes")
        and not (change_log_df := extracts.read("flight_changes")).isEmpty()
    ):
        return change_log_df
    return None


def _reload_affected_facts(update: Transaction, star: Star, months: set[str]) -> None:
    """Propagate the changes to existing tables written by the event and aggregate loads."""
    if FACT_TABLES["flight"] in update:
        event_warehouse.reload_flights(update, star, months)
    if aggregate_warehouse.UTILIZATION in update:
        aggregate_warehouse.reload_utilization(update, star, months)
        if YEARLY_REPORT in update:
            update.replace(YEARLY_REPORT, compute_stored_yearly_kpis(update))
