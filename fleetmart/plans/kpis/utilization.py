"""Aircraft utilization and availability KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from fleetmart.functions import dates
from fleetmart.functions.columns import alias_columns, zero_if_null
from fleetmart.functions.durations import DAY, interval_to_rounded_units
from fleetmart.model import dimensions, facts, summaries
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import departure_kpis, kpi, aggregate_kpis, with_monthly_kpis
from fleetmart.model.measures import (
    AMOUNT_TYPE,
    combine_totals,
    sum_amount,
    flight_totals,
    report_totals,
)
from fleetmart.model.summaries import AIRCRAFT_MONTH_KEYS
from fleetmart.operators.periods import split_at_midnight
from fleetmart.operators.sets import union_all
from fleetmart.plans.kpis.activity import compute_fleet_activity
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.months import filter_by_months, month_range
from fleetmart.sources.star import FACTS, Star


def kpi_hours_and_cycles(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute flight hours and take-offs per aircraft and day.

    Every actual departure counts as a cycle here, whereas the summaries use the cancelled flag.
    """
    flight_date = to_date("scheduled_departure").alias("flight_date")
    flights = Extracts(spark, source).read(
        "flights", month_range(first_month, last_month)
    )
    daily_df = departure_kpis(flights, REGISTRATION, flight_date)
    return daily_df.select(REGISTRATION, "flight_date", "flight_hours", "flight_cycles")


def kpi_service_days(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute days in and out of service per known aircraft and month with an outage.

    For comparison, ``ados_unsplit`` attributes each event's full duration to its start month.
    """
    extracts = Extracts(spark, source)
    period = month_range(first_month, last_month)
    kpi_names = ("adoss", "adosu", "ados", "adis")
    split_df = with_monthly_kpis(
        compute_fleet_activity(extracts, ["maintenance"], period), *kpi_names
    )
    unsplit_events = facts.maintenance_fact(
        extracts.read("maintenance_events"), split=False
    )
    unsplit_df = summaries.monthly_maintenance(unsplit_events).select(
        *AIRCRAFT_MONTH_KEYS, kpi("ados").alias("ados_unsplit")
    )
    joined_df = split_df.join(unsplit_df, list(AIRCRAFT_MONTH_KEYS), "left")
    return joined_df.select(
        *AIRCRAFT_MONTH_KEYS,
        *kpi_names,
        zero_if_null("ados_unsplit").alias("ados_unsplit")
    )


def kpi_adis_from_slots(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute days in service per aircraft and month from the slots scheduled by operations.

    A slot from any earlier month may overlap ``first_month``, so only later months are pruned.
    """
    slots = Extracts(spark, source).all_slots(month_range(None, last_month))
    start = col("scheduled_departure")
    end = col("scheduled_arrival")
    maintenance_slots = slots.filter((col("kind") == "Maintenance") & (end > start))
    # A slot of any kind marks its month as active, even if it adds no downtime.
    active_dates = slots.select(REGISTRATION, to_date(start).alias("piece_date"))
    daily_segments = union_all(
        [active_dates, split_at_midnight(maintenance_slots, start, end)]
    )
    month = dates.month_id("piece_date")
    filtered_df = filter_by_months(
        daily_segments, month, month_range(first_month, last_month)
    )
    monthly_df = filtered_df.groupBy(REGISTRATION, month.alias("month_id")).agg(
        zero_if_null(sum_amount(interval_to_rounded_units("piece_length", DAY))).alias(
            "maintenance_days"
        )
    )
    days_in_service = dates.days_in_month() - col("maintenance_days")
    return monthly_df.withColumn("adis", days_in_service.cast(AMOUNT_TYPE))


def kpi_daily_utilization(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute flight hours and cycles per day in service, by model and year."""
    period = month_range(first_month, last_month)
    monthly_df = dimensions.with_year(
        compute_fleet_activity(Extracts(spark, source), FACTS, period)
    )
    return aggregate_kpis(
        monthly_df, ["model", "year"], ["flight_hours", "cycles", "adis", "du", "dc"]
    )


def aircraft_lifetime_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute all-time hours, departures and reports per known aircraft, even with no flights."""
    star = Star.of(Extracts(spark, source))
    flight_stats = flight_totals(star.fact("flight"), REGISTRATION)
    report_counts = report_totals(star.fact("logbook"), REGISTRATION)
    columns = {
        "total_flight_hours": "flight_hours",
        "total_departures": kpi("cycles"),
        "total_logbook_count": kpi("reports"),
        "pilot_logbook_count": kpi("pireps"),
    }
    totals = star.aircraft().join(
        combine_totals([flight_stats, report_counts], REGISTRATION),
        REGISTRATION,
        "left",
    )
    return totals.select(REGISTRATION, "model", *alias_columns(columns))
