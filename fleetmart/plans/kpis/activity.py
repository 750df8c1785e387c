"""KPIs at any grain, and the underlying measures per aircraft and month."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetmart.model import dimensions, summaries
from fleetmart.model.dimensions import AIRCRAFT_ATTRIBUTES, REGISTRATION
from fleetmart.model.kpis import KPI_FORMULAS, aggregate_kpis
from fleetmart.model.measures import combine_totals
from fleetmart.operators.hierarchies import fill_unknown_attributes
from fleetmart.plans.summaries.build import MONTHLY_TOTALS
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.months import MonthFilter, month_range
from fleetmart.sources.star import FACTS, Star
from fleetmart.sources.warehouse import Warehouse

MONTHLY_TOTALS_BUILDERS = {
    "flight": summaries.monthly_flights,
    "maintenance": summaries.monthly_maintenance,
    "logbook": summaries.monthly_logbook,
}
BASE_KPIS = (
    "flight_count",
    "take_offs",
    "dy_strict",
    "flight_hours",
    "cycles",
    "adoss",
    "adosu",
)


def fleet_kpis(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("manufacturer", "model", "year"),
    kpis: Sequence[str] = (*BASE_KPIS, *KPI_FORMULAS),
    warehouse: str | None = None,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Any KPIs, by any of registration, model, manufacturer, ``month_id`` and year.

    Given a ``warehouse`` with summaries, the answer comes from the monthly totals that every
    refresh keeps there, and ``source`` is not read at all.
    """
    months = month_range(first_month, last_month)
    if warehouse:
        totals = Warehouse(spark, warehouse).read(MONTHLY_TOTALS, months)
        activity = fill_unknown_attributes(totals, AIRCRAFT_ATTRIBUTES)
    else:
        activity = compute_fleet_activity(Extracts(spark, source), FACTS, months)
    return aggregate_kpis(dimensions.with_year(activity), by, kpis)


def compute_monthly_activity(
    star: Star, fact_names: Iterable[str], months: MonthFilter = None
) -> DataFrame:
    """Aggregate the given facts to one row per registration and month with activity."""
    totals = [
        MONTHLY_TOTALS_BUILDERS[fact](star.fact(fact, months)) for fact in fact_names
    ]
    return (
        totals[0]
        if len(totals) == 1
        else combine_totals(totals, *summaries.AIRCRAFT_MONTH_KEYS)
    )


def compute_fleet_activity(
    extracts: Extracts, fact_names: Iterable[str], months: MonthFilter = None
) -> DataFrame:
    """Return monthly activity inner-joined to the aircraft dimension for model and manufacturer."""
    star = Star.of(extracts)
    aircraft = fill_unknown_attributes(star.aircraft(), AIRCRAFT_ATTRIBUTES)
    return compute_monthly_activity(star, fact_names, months).join(
        aircraft, REGISTRATION
    )
