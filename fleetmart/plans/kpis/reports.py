"""Materialized KPI reports per aircraft."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.model import dimensions
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import aggregate_kpis
from fleetmart.model.measures import (
    REPORTING_COLUMN_MAP,
    UTILIZATION_COLUMN_MAP,
    combine_totals,
    rename_to_measures,
)
from fleetmart.model.summaries import AIRCRAFT_MONTH_KEYS, MONTHLY_KPIS
from fleetmart.operators.constraints import accepted
from fleetmart.plans.loading.aggregate_warehouse import (
    REPORTING,
    UTILIZATION,
    build_validated_tables,
)
from fleetmart.plans.summaries import build
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import CorrectedSource
from fleetmart.sources.months import MonthFilter, month_range
from fleetmart.sources.star import Star
from fleetmart.sources.warehouse import Snapshot, Warehouse

YEARLY_REPORT = "yearly_kpi_report"
YEARLY_KPIS = ("adis", "du", "dc", "tdr", "rrh", "rrc")


def monthly_kpi_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Rebuild summaries from the extracts or loaded facts and return monthly KPIs per aircraft.

    The report and the monthly summary are built from the same stored totals, so an aircraft
    without a model keeps its measures in the report even though the summary blanks them.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    target_tables = (
        build.MONTHLY_TOTALS,
        build.MONTHLY_SUMMARY_TABLE,
        build.MONTHLY_REPORT,
    )
    months = month_range(first_month, last_month)
    with warehouse.update() as update:
        build.rebuild_summaries(
            update, extracts, Star.of(extracts), target_tables, months, months
        )
    return warehouse.read(build.MONTHLY_REPORT).select(
        *AIRCRAFT_MONTH_KEYS, *MONTHLY_KPIS
    )


def yearly_kpi_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Write and return yearly KPIs per aircraft from the two pre-aggregated fact tables.

    The facts are read from ``source`` if it is a warehouse containing them, and derived otherwise.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    months = month_range(first_month, last_month)
    if UTILIZATION in extracts.stored:
        report = compute_stored_yearly_kpis(extracts.stored, months)
    else:
        tables = build_validated_tables(CorrectedSource(extracts, warehouse), months)
        report = compute_yearly_kpis(
            accepted(tables[UTILIZATION]), accepted(tables[REPORTING])
        )
    with warehouse.update() as update:
        update.replace(YEARLY_REPORT, report)
    return warehouse.read(YEARLY_REPORT)


def compute_stored_yearly_kpis(
    snapshot: Snapshot, months: MonthFilter = None
) -> DataFrame:
    """Compute yearly KPIs from a snapshot of the pre-aggregated warehouse."""
    return compute_yearly_kpis(
        snapshot.read(UTILIZATION, months), snapshot.read(REPORTING, months)
    )


def aggregate_aircraft_months(
    utilization: DataFrame, reporting: DataFrame
) -> DataFrame:
    """Aggregate the utilization and reporting measures per aircraft and month."""
    totals = [
        rename_to_measures(utilization, UTILIZATION_COLUMN_MAP),
        rename_to_measures(reporting, REPORTING_COLUMN_MAP),
    ]
    return combine_totals(totals, *AIRCRAFT_MONTH_KEYS)


def compute_yearly_kpis(utilization: DataFrame, reporting: DataFrame) -> DataFrame:
    """Compute KPIs per aircraft and year. Only months with activity add days in service."""
    monthly_df = dimensions.with_year(aggregate_aircraft_months(utilization, reporting))
    return aggregate_kpis(monthly_df, [REGISTRATION, "year"], YEARLY_KPIS)
