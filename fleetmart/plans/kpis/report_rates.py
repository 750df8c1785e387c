"""Fault report rates, normalized by flight hours and cycles."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, count, lit, stddev_samp, when

from fleetmart.functions import dates
from fleetmart.model import dimensions, summaries
from fleetmart.model.dimensions import AIRCRAFT_ATTRIBUTES, REGISTRATION
from fleetmart.model.kpis import aggregate_kpis, with_kpis
from fleetmart.model.measures import combine_totals, flight_totals
from fleetmart.operators.hierarchies import fill_unknown_attributes
from fleetmart.operators.joins import lookup_join, star_join
from fleetmart.plans.kpis.activity import (
    compute_fleet_activity,
    compute_monthly_activity,
)
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.months import MonthFilter, filter_by_months, month_range
from fleetmart.sources.star import Star

MIN_BASELINE_MONTHS = 3
# Tolerance that prevents floating-point error from triggering an alert.
ALERT_MARGIN = 1e-6


def kpi_report_rates(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute total and pilot reports per 1,000 hours and 100 cycles, by manufacturer and month."""
    period = month_range(first_month, last_month)
    monthly_df = compute_fleet_activity(
        Extracts(spark, source), ["flight", "logbook"], period
    )
    kpi_names = [
        "reports",
        "pireps",
        "flight_hours",
        "cycles",
        "rrh",
        "rrc",
        "prrh",
        "prrc",
    ]
    return aggregate_kpis(monthly_df, ["manufacturer", "month_id"], kpi_names)


def kpi_marep_rates_by_airport(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute maintenance reports per 1,000 hours and per 100 cycles, by airport and aircraft."""
    period = month_range(first_month, last_month)
    return _compute_marep_rates(
        Extracts(spark, source), summaries.mareps_by_airport, period
    )


def kpi_marep_rates_by_reporter(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute maintenance reports per 1,000 hours and per 100 cycles, by reporter and aircraft."""
    period = month_range(first_month, last_month)
    return _compute_marep_rates(
        Extracts(spark, source), summaries.mareps_by_reporter, period
    )


def kpi_marep_rates_by_station(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute maintenance report rates by model and the reporter's current base airport.

    The denominators are model-wide totals for the same months, so stations are comparable even
    though each handles only some of the model's aircraft.
    """
    extracts = Extracts(spark, source)
    period = month_range(first_month, last_month)
    star = Star.of(extracts)
    orders = extracts.read("logbook_orders")
    aircraft = fill_unknown_attributes(star.aircraft(), AIRCRAFT_ATTRIBUTES)
    mareps = summaries.mareps_by_reporter(star.fact("logbook", period))
    enriched_df = star_join(
        mareps.withColumnRenamed("reporteur_id", "person_id"),
        (aircraft, REGISTRATION),
        (dimensions.people_dimension(orders), "person_id"),
    )
    model_totals = summaries.aggregate_by_model(star.fact("flight", period), aircraft)
    joined_df = lookup_join(
        combine_totals([enriched_df], "airport", "model"), model_totals, "model", "left"
    )
    return with_kpis(joined_df, "mrrh", "mrrc").select(
        "airport", "model", "mareps", "mrrh", "mrrc"
    )


def report_rate_alerts(
    spark: SparkSession,
    source: str,
    baseline_months: int = 6,
    deviations: float = 2.0,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Flag months in which an aircraft's pilot report rate is high against its rolling baseline.

    The alert level is the mean over baseline months with flights, plus ``deviations`` standard
    deviations. The baseline window can include months before ``first_month``.
    """
    period = month_range(first_month, last_month)
    extended_period = period and period.extended_back(baseline_months)
    monthly_df = compute_monthly_activity(
        Star.of(Extracts(spark, source)), ["flight", "logbook"], extended_period
    )
    rates_df = with_kpis(monthly_df.filter(col("cycles") > 0), "prrc")
    baseline_window = (
        Window.partitionBy(REGISTRATION)
        .orderBy(dates.absolute_month_index(dates.first_day_of_month()))
        .rangeBetween(-baseline_months, -1)
    )
    baseline_count = count("prrc").over(baseline_window)
    threshold = avg("prrc").over(baseline_window) + deviations * stddev_samp(
        "prrc"
    ).over(baseline_window)
    thresholds_df = rates_df.select(
        *summaries.AIRCRAFT_MONTH_KEYS,
        "prrc",
        baseline_count.cast("int").alias("baseline_months"),
        when(baseline_count >= MIN_BASELINE_MONTHS, threshold).alias("alert_level"),
    )
    exceeds_threshold = col("prrc") - col("alert_level") > ALERT_MARGIN
    filtered_df = filter_by_months(thresholds_df, col("month_id"), period)
    return filtered_df.withColumn("is_alert", coalesce(exceeds_threshold, lit(False)))


def _compute_marep_rates(
    extracts: Extracts,
    count_mareps: Callable[[DataFrame], DataFrame],
    months: MonthFilter,
) -> DataFrame:
    """Divide counts by each aircraft's totals in ``months``, so its rows sum to its overall rate."""
    star = Star.of(extracts)
    mareps = count_mareps(star.fact("logbook", months))
    aircraft_totals = flight_totals(star.fact("flight", months), REGISTRATION)
    joined_df = lookup_join(
        mareps, aircraft_totals.join(star.aircraft(), REGISTRATION), REGISTRATION
    )
    return with_kpis(joined_df, "mrrh", "mrrc").select(*mareps.columns, "mrrh", "mrrc")
