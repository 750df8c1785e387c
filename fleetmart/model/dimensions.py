"""The aircraft, day, month and people dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    max_by,
    month,
    struct,
    when,
    year,
)

from fleetmart.functions import dates, rules
from fleetmart.operators.hierarchies import fill_unknown_attributes
from fleetmart.operators.sets import union_distinct_keys
from fleetmart.operators.versions import get_latest_records

REGISTRATION = "aircraft_registration"
AIRCRAFT_ATTRIBUTES = ("model", "manufacturer")

# Each hierarchy maps level names to columns, from coarsest to finest.
TIME_HIERARCHY = {"year": "year", "month": "month", "day": "day"}
FLEET_HIERARCHY = {
    "manufacturer": "manufacturer",
    "model": "model",
    "aircraft": REGISTRATION,
}


def clean_aircraft_lookup(lookup: DataFrame) -> DataFrame:
    """Drop null registrations from the manually maintained lookup and apply warehouse column names."""
    return lookup.filter(col("aircraft_reg_code").isNotNull()).withColumnsRenamed(
        {
            "aircraft_reg_code": REGISTRATION,
            "manufacturer_serial_number": "serial_number",
            "aircraft_model": "model",
        }
    )


def get_latest_aircraft_records(lookup: DataFrame) -> DataFrame:
    """Return the latest record for each registration.

    Corrections are appended, so the last line takes precedence even if it contains nulls.
    """
    return get_latest_records(
        clean_aircraft_lookup(lookup), [REGISTRATION], ["line_no"]
    )


def aircraft_dimension(lookup: DataFrame) -> DataFrame:
    """Return one row per registration in the lookup, with its current model and manufacturer."""
    return get_latest_aircraft_records(lookup).select(
        REGISTRATION, *AIRCRAFT_ATTRIBUTES
    )


def reporting_aircraft_dimension(lookup: DataFrame) -> DataFrame:
    """Build the aircraft dimension for reports, with ``UNKNOWN`` for a missing model or manufacturer."""
    return fill_unknown_attributes(aircraft_dimension(lookup), AIRCRAFT_ATTRIBUTES)


def find_changed_aircraft(snapshot: DataFrame, other: DataFrame) -> DataFrame:
    """Return the registrations that differ between two dimension snapshots. Each may appear twice."""
    version_counts = (
        snapshot.unionByName(other).groupBy(REGISTRATION, *AIRCRAFT_ATTRIBUTES).count()
    )
    return version_counts.filter(col("count") != 2).select(REGISTRATION)


def audited_aircraft_dimension(lookup: DataFrame) -> DataFrame:
    """Build the aircraft dimension with each member's ``line_count`` and a flag for conflicting lines."""
    attributes = struct(*AIRCRAFT_ATTRIBUTES)
    by_registration = clean_aircraft_lookup(lookup).groupBy(REGISTRATION)
    return by_registration.agg(
        max_by(attributes, "line_no").alias("newest"),
        count("*").alias("line_count"),
        (F.min(attributes) != F.max(attributes)).alias("has_conflict"),
    ).select(REGISTRATION, "newest.*", "line_count", "has_conflict")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add the date, day, month, year and month key columns derived from ``time_id``."""
    calendar_date = dates.time_id_to_date()
    return df.withColumns(
        {
            "calendar_date": calendar_date,
            "day": dayofmonth(calendar_date),
            "month": month(calendar_date),
            "year": year(calendar_date),
            "month_id": dates.time_id_to_month_id(),
        }
    )


def with_year(df: DataFrame) -> DataFrame:
    """Add a ``year`` column derived from ``month_id``."""
    return df.withColumn("year", year(dates.first_day_of_month()))


def day_dimension(*facts: DataFrame) -> DataFrame:
    """Return one row per distinct ``time_id`` in the fact tables, with its calendar attributes."""
    calendar_df = with_calendar(union_distinct_keys(facts, ["time_id"]))
    return calendar_df.select(
        "calendar_date", "time_id", "day", "month", "year", "month_id"
    )


def event_days(days: DataFrame) -> DataFrame:
    """Return the event warehouse's day dimension: denormalized, with an integer key."""
    return days.select("time_id", "day", "month", "year")


def aggregate_day_dimension(df: DataFrame) -> DataFrame:
    """Build the aggregate warehouse's day dimension, where each date has a foreign key to its month."""
    distinct_dates = df.select("calendar_date").distinct()
    return distinct_dates.withColumn("month_id", dates.month_id("calendar_date"))


def month_dimension(*tables: DataFrame) -> DataFrame:
    """Return one row per distinct ``month_id`` in the tables, with its year."""
    return with_year(union_distinct_keys(tables, ["month_id"]))


def people_dimension(logbook_orders: DataFrame) -> DataFrame:
    """Return one row per pilot or mechanic, with the airport and role from their latest report."""
    order_cols = [
        "reporting_date",
        "work_order_id",
        "execution_place",
        "reporteur_class",
    ]
    reports = logbook_orders.filter(
        rules.has_reporter_class(rules.PILOT_REPORT, rules.MAINTENANCE_REPORT)
    )
    return get_latest_records(
        reports.select("reporteur_id", *order_cols), ["reporteur_id"], order_cols
    ).select(
        col("reporteur_id").alias("person_id"),
        col("execution_place").alias("airport"),
        when(rules.has_reporter_class(rules.PILOT_REPORT), "P")
        .otherwise("M")
        .alias("role"),
        col("reporting_date").alias("last_report_date"),
    )
