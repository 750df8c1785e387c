"""The three stored summary tables: daily, monthly and by airport.

Facts are aggregated before being joined to a dimension, so the joins process one row per aircraft
and period, regardless of how many flights a registration has.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_date, month, when, year

from fleetmart.functions import dates, rules
from fleetmart.model.dimensions import REGISTRATION, with_calendar
from fleetmart.model.facts import aggregate_by_month
from fleetmart.model.kpis import with_monthly_kpis
from fleetmart.model.measures import (
    AIRPORT_COLUMN_MAP,
    DAILY_COLUMN_MAP,
    DEPARTURE_MEASURES,
    MONTHLY_COLUMN_MAP,
    combine_totals,
    rename_to_measures,
    alias_to_stored_names,
    flight_totals,
    outage_totals,
    report_totals,
)
from fleetmart.operators.joins import lookup_join

AIRCRAFT_MONTH_KEYS = (REGISTRATION, "month_id")
MONTHLY_KPIS = (
    "adis",
    "du",
    "dc",
    "dyr",
    "cnr",
    "tdr",
    "ad",
    "rrh",
    "rrc",
    "prrh",
    "prrc",
)
REPORTED_MEASURES = ("flight_hours", "cycles", "reports")
GROUND_MEASURES = ("adoss", "adosu", "reports", "pireps", "mareps")


def daily_summary(flight: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Summarize hours, cycles, cancellations and delays per known aircraft and day.

    ``flight`` must be the detailed flight fact.
    """
    return build_daily_summary_rows(
        flight_totals(flight, REGISTRATION, "time_id"), aircraft
    )


def build_daily_summary_rows(
    totals: DataFrame, aircraft: DataFrame, *extra_columns: str
) -> DataFrame:
    """Convert flight totals per registration and ``time_id`` into daily summary rows.

    Calendar attributes are derived from ``time_id``, which avoids a join to the day dimension.
    """
    enriched = with_calendar(lookup_join(totals, aircraft, REGISTRATION))
    keys = (REGISTRATION, "model", "year", "month", "day")
    return enriched.select(
        *keys,
        *alias_to_stored_names(DAILY_COLUMN_MAP),
        *DEPARTURE_MEASURES,
        "month_id",
        *extra_columns,
    )


def key_by_flight_date(daily: DataFrame) -> DataFrame:
    """Return the daily summary keyed by ``flight_date`` instead of year, month and day."""
    flight_date = make_date("year", "month", "day").alias("flight_date")
    return daily.select(REGISTRATION, flight_date, "model", *DAILY_COLUMN_MAP.values())


def monthly_flights(flight: DataFrame) -> DataFrame:
    """Aggregate the flight measures per aircraft and month."""
    return aggregate_by_month(flight_totals, flight, REGISTRATION)


def monthly_maintenance(maintenance: DataFrame) -> DataFrame:
    """Sum days out of service per aircraft and month."""
    return aggregate_by_month(outage_totals, maintenance, REGISTRATION)


def monthly_logbook(logbook: DataFrame) -> DataFrame:
    """Count reports per aircraft and month."""
    return aggregate_by_month(report_totals, logbook, REGISTRATION)


def monthly_totals(
    daily: DataFrame, maintenance: DataFrame, logbook: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Aggregate all measures per known aircraft and active month, and add the aircraft attributes.

    The flight measures come from the daily summary, which avoids rescanning the flights.
    """
    daily_flights = rename_to_measures(daily, DAILY_COLUMN_MAP)
    totals = [daily_flights, monthly_maintenance(maintenance), monthly_logbook(logbook)]
    return combine_totals(totals, *AIRCRAFT_MONTH_KEYS).join(aircraft, REGISTRATION)


def corrected_monthly_totals(
    daily: DataFrame, aircraft_months: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Recompute the monthly flight measures from ``daily``, keeping outage and report measures."""
    ground_totals = aircraft_months.select(
        *AIRCRAFT_MONTH_KEYS, *GROUND_MEASURES
    ).dropna("all", subset=GROUND_MEASURES)
    totals = [rename_to_measures(daily, DAILY_COLUMN_MAP), ground_totals]
    return combine_totals(totals, *AIRCRAFT_MONTH_KEYS).join(aircraft, REGISTRATION)


def select_monthly_flight_totals(aircraft_months: DataFrame) -> DataFrame:
    """Return the monthly totals that have flights, using the daily summary's column names."""
    months_with_flights = aircraft_months.filter(col("flight_count").isNotNull())
    return months_with_flights.select(
        *AIRCRAFT_MONTH_KEYS, "model", *alias_to_stored_names(DAILY_COLUMN_MAP)
    )


def monthly_summary(aircraft_months: DataFrame) -> DataFrame:
    """Build the monthly summary of service days, flights and reports from the monthly totals.

    A fact's measures are null for months in which it has no rows. The model is part of the
    summary's key, so an aircraft without a model keeps its rows but has null measures.
    """
    has_model = col("model").isNotNull()
    has_outage = has_model & col("adoss").isNotNull()
    service_day_columns = ("ados", "adoss", "adosu", "adis")
    return with_monthly_kpis(aircraft_months, "ados", "adis").select(
        REGISTRATION,
        "model",
        year(dates.first_day_of_month()).alias("year"),
        month(dates.first_day_of_month()).alias("month"),
        *[when(has_outage, col(name)).alias(name) for name in service_day_columns],
        *[
            when(has_model, col(name)).alias(stored_name)
            for name, stored_name in MONTHLY_COLUMN_MAP.items()
        ],
        "month_id",
    )


def build_monthly_report(aircraft_months: DataFrame) -> DataFrame:
    """Return the KPIs and main measures for each row of the monthly totals."""
    report_columns = (*MONTHLY_KPIS, *REPORTED_MEASURES)
    return with_monthly_kpis(aircraft_months, *report_columns).select(
        *AIRCRAFT_MONTH_KEYS, *report_columns
    )


def aggregate_by_aircraft(daily: DataFrame) -> DataFrame:
    """Aggregate the all-time flight measures per aircraft.

    Accepts the daily summary or the output of ``select_monthly_flight_totals``.
    """
    return combine_totals(
        [rename_to_measures(daily, DAILY_COLUMN_MAP)], REGISTRATION, "model"
    )


def aggregate_by_model(flight: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Aggregate the all-time flight measures for each model that has flights."""
    return combine_totals(
        [flight_totals(flight, REGISTRATION).join(aircraft, REGISTRATION)], "model"
    )


def mareps_by_airport(logbook: DataFrame) -> DataFrame:
    """Count maintenance reports per airport and aircraft; 0 if all reports are of other classes."""
    keys = ("airport_id", REGISTRATION)
    return report_totals(logbook, *keys).select(*keys, "mareps")


def mareps_by_reporter(logbook: DataFrame) -> DataFrame:
    """Count maintenance reports per reporter and aircraft, omitting pairs that have none."""
    keys = ("reporteur_id", REGISTRATION)
    mareps = logbook.filter(rules.has_reporter_class(rules.MAINTENANCE_REPORT))
    return report_totals(mareps, *keys).select(*keys, "mareps")


def marep_rate_summary(logbook: DataFrame, daily: DataFrame) -> DataFrame:
    """Join maintenance report counts per airport and aircraft to the aircraft's all-time totals.

    The totals are repeated for each of an aircraft's airports, so they must not be summed.
    """
    joined = lookup_join(
        mareps_by_airport(logbook), aggregate_by_aircraft(daily), REGISTRATION
    )
    return joined.select(
        "airport_id", REGISTRATION, "model", *alias_to_stored_names(AIRPORT_COLUMN_MAP)
    )
