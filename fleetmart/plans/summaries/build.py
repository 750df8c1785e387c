"""Compute and write the summary tables.

Every job that writes the daily summary also rewrites its downstream tables, so stored summaries
and reports stay in sync. Given a month range, a job recomputes only those month partitions,
provided the summary tables already exist.
"""

from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.model import dimensions, summaries
from fleetmart.model.measures import DEPARTURE_MEASURES
from fleetmart.plans.loading.flight_changes import FLIGHTS, store_flights
from fleetmart.session import run_concurrently, small_shuffle_tasks
from fleetmart.sources import layouts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import CorrectedSource, Source
from fleetmart.sources.months import MonthFilter, month_range
from fleetmart.sources.star import Star
from fleetmart.sources.warehouse import Snapshot, Transaction, Warehouse

DAILY_SUMMARY_TABLE = "daily_summary"
MONTHLY_SUMMARY_TABLE = "monthly_summary"
AIRPORT_SUMMARY_TABLE = "marep_rate_summary"
MONTHLY_TOTALS = "monthly_totals"
MONTHLY_REPORT = "monthly_kpi_report"
SUMMARIZED_AIRCRAFT = "summarized_aircraft"
ALL_SUMMARIES = (
    DAILY_SUMMARY_TABLE,
    MONTHLY_TOTALS,
    MONTHLY_SUMMARY_TABLE,
    AIRPORT_SUMMARY_TABLE,
)
BATCH_REFRESH_WRITER = "refreshes"


def daily_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Write flight hours, cycles, cancellations and delays per aircraft and day."""
    return _build_summary(
        spark, source, output, DAILY_SUMMARY_TABLE, month_range(first_month, last_month)
    )


def monthly_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Write service days, flight totals and report counts per aircraft and month."""
    return _build_summary(
        spark,
        source,
        output,
        MONTHLY_SUMMARY_TABLE,
        month_range(first_month, last_month),
    )


def marep_rate_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write maintenance report counts per airport and aircraft, with aircraft-level totals."""
    return _build_summary(spark, source, output, AIRPORT_SUMMARY_TABLE)


def rebuild_summaries(
    update: Transaction,
    source: Source,
    star: Star,
    wanted: Collection[str],
    months: MonthFilter = None,
    report_months: MonthFilter = None,
) -> None:
    """Run a full refresh of ``months`` from ``star``, the star schema of ``source``.

    If the current flights table exists or is requested, it is rewritten from the source with all
    previously merged changes reapplied, so neither new extracts nor earlier corrections are lost.
    """
    update.claim(DAILY_SUMMARY_TABLE, BATCH_REFRESH_WRITER)
    flight_tasks, shuffle_context = [], nullcontext()
    if FLIGHTS in wanted or FLIGHTS in update:
        flights_df = CorrectedSource(source, update).read("flights")
        star = star.with_flights(lambda _: flights_df)
        flight_tasks.append(partial(store_flights, update, flights_df))
        shuffle_context = small_shuffle_tasks(flights_df)
    summary_task = partial(write_summaries, update, star, wanted, months, report_months)
    with shuffle_context:
        run_concurrently(update.spark, summary_task, *flight_tasks)


def write_summaries(
    update: Transaction,
    star: Star,
    wanted: Collection[str],
    months: MonthFilter = None,
    report_months: MonthFilter = None,
    *,
    flights_only: bool = False,
) -> None:
    """Recompute ``months`` of the daily summary and of existing or ``wanted`` downstream tables.

    All months are computed if a requested table does not exist yet. The airport summary is not
    partitioned by month, and the KPI report is rebuilt from the stored totals of ``report_months``.

    Set ``flights_only`` only if the ``wanted`` tables were built from the same ``star``, apart from
    its flights. The stored aircraft and the monthly outage and report totals are then reused.
    """
    target_tables = {DAILY_SUMMARY_TABLE, *wanted, *update}
    if any(table not in update for table in target_tables):
        months = None
    if months == set():
        return
    if SUMMARIZED_AIRCRAFT in target_tables:
        if not flights_only:
            update.replace(SUMMARIZED_AIRCRAFT, star.aircraft())
        star = replace(star, aircraft=partial(update.read, SUMMARIZED_AIRCRAFT))
    daily_df = summaries.daily_summary(star.fact("flight", months), star.aircraft())
    update.replace_partitions(
        DAILY_SUMMARY_TABLE, daily_df, layouts.DAILY_SUMMARY, months
    )
    if target_tables & {MONTHLY_TOTALS, MONTHLY_SUMMARY_TABLE}:
        write_totals = MONTHLY_TOTALS in target_tables
        totals_df = _refresh_monthly_totals(
            update, star, months, write_totals, flights_only and write_totals
        )
    writers = {
        MONTHLY_SUMMARY_TABLE: lambda: update.replace_partitions(
            MONTHLY_SUMMARY_TABLE,
            summaries.monthly_summary(totals_df),
            layouts.BY_MONTH,
            months,
        ),
        MONTHLY_REPORT: lambda: update.replace(
            MONTHLY_REPORT,
            summaries.build_monthly_report(update.read(MONTHLY_TOTALS, report_months)),
        ),
        AIRPORT_SUMMARY_TABLE: lambda: update.replace(
            AIRPORT_SUMMARY_TABLE,
            summaries.marep_rate_summary(
                star.fact("logbook"), _read_flight_measures(update)
            ),
        ),
    }
    run_concurrently(
        update.spark,
        *[write for table, write in writers.items() if table in target_tables],
    )


def has_aircraft_changed(aircraft_df: DataFrame, snapshot: Snapshot) -> bool:
    """Return whether the aircraft differ from those used to build the stored summaries."""
    if SUMMARIZED_AIRCRAFT not in snapshot:
        return True
    return not dimensions.find_changed_aircraft(
        aircraft_df, snapshot.read(SUMMARIZED_AIRCRAFT)
    ).isEmpty()


def _refresh_monthly_totals(
    update: Transaction,
    star: Star,
    months: MonthFilter,
    write_totals: bool,
    flights_only: bool,
) -> DataFrame:
    daily_df = update.read(DAILY_SUMMARY_TABLE, months)
    if flights_only:
        existing_totals_df = update.read(MONTHLY_TOTALS, months)
        totals_df = summaries.corrected_monthly_totals(
            daily_df, existing_totals_df, star.aircraft()
        )
    else:
        fact_dfs = (star.fact(name, months) for name in ("maintenance", "logbook"))
        totals_df = summaries.monthly_totals(daily_df, *fact_dfs, star.aircraft())
    if not write_totals:
        return totals_df
    update.replace_partitions(MONTHLY_TOTALS, totals_df, layouts.BY_MONTH, months)
    return update.read(MONTHLY_TOTALS, months)


def _read_flight_measures(snapshot: Snapshot) -> DataFrame:
    """Read the full history of flight measures from the smallest table that contains them."""
    if MONTHLY_TOTALS in snapshot:
        return summaries.select_monthly_flight_totals(snapshot.read(MONTHLY_TOTALS))
    return snapshot.read(DAILY_SUMMARY_TABLE)


def _build_summary(
    spark: SparkSession,
    source: str,
    output: str | None,
    table: str,
    months: MonthFilter = None,
) -> DataFrame:
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    with warehouse.update() as update:
        rebuild_summaries(update, extracts, Star.of(extracts), [table], months)
    warehouse.create_views(table)
    return warehouse.read(table, months).drop("month_id", *DEPARTURE_MEASURES)
