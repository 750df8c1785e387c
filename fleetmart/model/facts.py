"""Fact tables for both warehouses.

The three event-grain facts have no primary key, so duplicate rows are all counted. Their measures
are rounded to two decimals, and every downstream total is an exact sum of the rounded values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, to_date, when

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import ColumnOrName, alias_columns, zero_if_null
from fleetmart.functions.durations import (
    DAY,
    seconds_to_interval,
    interval_to_rounded_units,
)
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.measures import (
    REPORTING_COLUMN_MAP,
    UTILIZATION_COLUMN_MAP,
    combine_totals,
    alias_to_stored_names,
    flight_totals,
    outage_totals,
    report_totals,
)
from fleetmart.operators.constraints import REJECT_REASON, flag_rejects
from fleetmart.operators.periods import split_at_midnight


def with_month_id(fact: DataFrame) -> DataFrame:
    """Add a ``month_id`` column derived from ``time_id``."""
    return fact.withColumn("month_id", dates.time_id_to_month_id())


def aggregate_by_month(
    aggregate_fn: Callable[..., DataFrame], fact: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate a fact table by ``keys`` and ``month_id`` using ``aggregate_fn``.

    Rows are grouped on a numeric key, so ``month_id`` is formatted once per group, not per row.
    """
    month_key = (col("time_id") - col("time_id") % 100).alias("time_id")
    return with_month_id(aggregate_fn(fact, *keys, month_key)).drop("time_id")


def flight_fact(flights: DataFrame, keep: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Build the flight fact, with one row per flight.

    Flights are dated by scheduled departure, which is available even for cancelled flights.
    ``keep`` lists additional columns to include.
    """
    return flights.select(
        REGISTRATION,
        dates.time_id("scheduled_departure").alias("time_id"),
        col("departure_airport").alias("airport_id"),
        rules.flight_hours().alias("flight_hours"),
        rules.delay_minutes().alias("delay_duration"),
        when(col("cancelled"), "1").when(rules.is_operated(), "0").alias("cancelled"),
        *keep,
    )


def detailed_flight_fact(flights: DataFrame) -> DataFrame:
    """Build the flight fact with the extra columns required by the strict delay rules.

    These cannot be derived from rounded minutes. ``strict_delay`` is the delay in seconds if it is
    strictly within the delay range, and ``is_coded_delay`` is true if it also has a delay code.
    """
    strict_delay = when(
        rules.is_strict_delay(), interval_to_rounded_units(rules.departure_delay(), 1)
    )
    delay_columns = {
        "strict_delay": strict_delay,
        "is_coded_delay": rules.is_coded_delay(),
    }
    return flight_fact(flights, keep=alias_columns(delay_columns))


def logbook_fact(logbook_orders: DataFrame) -> DataFrame:
    """Build the logbook fact: one row per report, with its aircraft, date, airport and reporter."""
    return logbook_orders.select(
        REGISTRATION,
        dates.time_id("reporting_date").alias("time_id"),
        col("execution_place").alias("airport_id"),
        "reporteur_id",
        "reporteur_class",
    )


def split_outages_by_day(events: DataFrame) -> DataFrame:
    """Split events at midnight and add the maintenance fact columns.

    An event without a valid period is kept as a single row with a null ``dos``.
    """
    daily_segments = split_at_midnight(events, "start_time", rules.event_end())
    return daily_segments.withColumns(
        _outage_columns(col("piece_date"), col("piece_length"))
    )


def maintenance_fact(events: DataFrame, split: bool = True) -> DataFrame:
    """Build the maintenance fact: days out of service per event and calendar day.

    Overlapping events are counted separately. With ``split=False``, an event's full duration is
    attributed to its start date.
    """
    valid_events = events.filter(rules.has_valid_period())
    unsplit_columns = _outage_columns(
        to_date("start_time"), seconds_to_interval("duration_seconds")
    )
    outages = (
        split_outages_by_day(valid_events)
        if split
        else valid_events.withColumns(unsplit_columns)
    )
    return outages.select(REGISTRATION, *unsplit_columns)


def undated_events(events: DataFrame) -> DataFrame:
    """Return the events excluded from the maintenance fact, each with its ``reject_reason``."""
    reject_conditions = {
        "missing_start": col("start_time").isNull(),
        "missing_duration": col("duration_seconds").isNull(),
        "negative_duration": col("duration_seconds") < 0,
    }
    return flag_rejects(events.filter(~rules.has_valid_period()), reject_conditions)


def flagged_maintenance_fact(events: DataFrame) -> DataFrame:
    """Build the maintenance fact, plus a ``bad_period`` row per event with an invalid period."""
    flagged = flag_rejects(
        split_outages_by_day(events), {"bad_period": ~rules.has_valid_period()}
    )
    return flagged.select(
        REGISTRATION, "time_id", "airport_id", "scheduled", "dos", REJECT_REASON
    )


def utilization_fact(flight: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Build the utilization fact, with one row per aircraft and day with a flight or an outage.

    Missing measures default to 0.
    """
    keys = (REGISTRATION, "time_id")
    totals = combine_totals(
        [flight_totals(flight, *keys), outage_totals(maintenance, *keys)], *keys
    )
    measures = {
        stored_name: zero_if_null(measure)
        for measure, stored_name in UTILIZATION_COLUMN_MAP.items()
    }
    calendar_date = dates.time_id_to_date().alias("calendar_date")
    return totals.select(REGISTRATION, calendar_date, *alias_columns(measures))


def reporting_fact(logbook: DataFrame) -> DataFrame:
    """Build the reporting fact: report counts per aircraft, month and person."""
    totals = aggregate_by_month(report_totals, logbook, REGISTRATION, "reporteur_id")
    person_id = col("reporteur_id").alias("person_id")
    return totals.select(
        REGISTRATION,
        "month_id",
        person_id,
        *alias_to_stored_names(REPORTING_COLUMN_MAP),
    )


def _outage_columns(outage_date: Column, duration: Column) -> dict[str, Column]:
    return {
        "time_id": dates.time_id(coalesce(outage_date, to_date("start_time"))),
        "airport_id": col("airport"),
        "scheduled": rules.scheduled_flag(),
        "dos": interval_to_rounded_units(duration, DAY),
    }
