"""The end-to-end warehouse pipeline as a single job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.model.summaries import AIRCRAFT_MONTH_KEYS, REPORTED_MEASURES
from fleetmart.plans.kpis.reports import YEARLY_REPORT, compute_stored_yearly_kpis
from fleetmart.plans.loading.aggregate_warehouse import load_aggregates
from fleetmart.plans.loading.event_warehouse import load_events
from fleetmart.plans.loading.ingest import ingest_extracts
from fleetmart.plans.summaries.build import (
    ALL_SUMMARIES,
    MONTHLY_REPORT,
    rebuild_summaries,
)
from fleetmart.session import run_concurrently
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import LandedSource
from fleetmart.sources.months import MonthFilter, month_range
from fleetmart.sources.star import Star
from fleetmart.sources.warehouse import Transaction, Warehouse

LANDED_TABLES = ("aircraft_lookup", "flights", "maintenance_events", "logbook_orders")


def run_warehouse_end_to_end(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Ingest, load both warehouses, build the summaries and write both KPI reports.

    Only ingestion reads ``source``. Each later stage reads the rows the previous one accepted, so
    quarantined rows never reach a report. All tables are committed atomically, and a restart with
    the same ``run_id`` reuses completed tables. The month range filters the monthly report,
    whose main columns are returned.
    """
    warehouse = Warehouse(spark, output)
    months = month_range(first_month, last_month)
    with warehouse.update(run_id) as update:
        ingest_extracts(update, Extracts(spark, source), LANDED_TABLES)
        run_concurrently(
            spark,
            partial(_build_event_reports, update, months),
            partial(_build_aggregate_report, update),
        )
    report_df = warehouse.read(MONTHLY_REPORT)
    return report_df.select(
        *AIRCRAFT_MONTH_KEYS, "adis", *REPORTED_MEASURES, "du", "rrc"
    )


def _build_event_reports(update: Transaction, report_months: MonthFilter) -> None:
    load_events(update, LandedSource(update))
    target_tables = (*ALL_SUMMARIES, MONTHLY_REPORT)
    star = Star.stored(update)
    rebuild_summaries(
        update, LandedSource(update), star, target_tables, report_months=report_months
    )


def _build_aggregate_report(update: Transaction) -> None:
    load_aggregates(update, LandedSource(update))
    update.replace(YEARLY_REPORT, compute_stored_yearly_kpis(update))
