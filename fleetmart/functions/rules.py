"""Single source of truth for the airline's business rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim

from fleetmart.functions.columns import ColumnOrName, as_column, first_matching_label
from fleetmart.functions.durations import (
    HOUR,
    MINUTE,
    elapsed,
    seconds_to_interval,
    interval_to_rounded_units,
)

# Maintenance event kinds, split into scheduled and unscheduled.
SCHEDULED_KINDS = ("Maintenance", "Revision")
UNSCHEDULED_KINDS = ("Delay", "Safety", "AircraftOnGround")

# A late departure is reported as a delay only within this range.
MIN_DELAY_MINUTES = 15
MAX_DELAY_MINUTES = 360

# Logbook report classes: filed by a pilot or by maintenance staff.
PILOT_REPORT = "PIREP"
MAINTENANCE_REPORT = "MAREP"


def is_operated() -> Column:
    """Check whether a source flight was not cancelled; null if the ``cancelled`` flag is null."""
    return ~col("cancelled")


def has_departed() -> Column:
    """Check whether a source flight departed, regardless of its ``cancelled`` flag."""
    return col("actual_departure").isNotNull()


def scheduled_duration() -> Column:
    """Return the scheduled duration of a flight or any other slot."""
    return elapsed("scheduled_departure", "scheduled_arrival")


def departure_delay() -> Column:
    """Return a source flight's exact departure delay; negative for an early departure."""
    return elapsed("scheduled_departure", "actual_departure")


def delay_minutes() -> Column:
    """Return a source flight's departure delay in minutes, rounded to two decimal places."""
    return interval_to_rounded_units(departure_delay(), MINUTE)


def flight_hours() -> Column:
    """Return a source flight's actual duration in hours, rounded to two decimal places."""
    return interval_to_rounded_units(
        elapsed("actual_departure", "actual_arrival"), HOUR
    )


def is_in_delay_range(minutes: ColumnOrName) -> Column:
    """Check whether ``minutes`` is in the delay range (inclusive), as the summaries define it."""
    return as_column(minutes).between(MIN_DELAY_MINUTES, MAX_DELAY_MINUTES)


def is_strict_delay() -> Column:
    """Check whether a source flight's exact delay is in the delay range (exclusive)."""
    delay = departure_delay()
    return (delay > seconds_to_interval(MIN_DELAY_MINUTES * MINUTE)) & (
        delay < seconds_to_interval(MAX_DELAY_MINUTES * MINUTE)
    )


def is_coded_delay() -> Column:
    """Check whether a source flight has a strict delay and a delay code assigned by operations."""
    return is_strict_delay() & col("delay_code").isNotNull()


def is_scheduled() -> Column:
    """Check whether a maintenance event was scheduled."""
    return col("kind").isin(*SCHEDULED_KINDS)


def is_unscheduled() -> Column:
    """Check whether a maintenance event was unscheduled, i.e. a failure.

    Unknown kinds are neither scheduled nor unscheduled.
    """
    return col("kind").isin(*UNSCHEDULED_KINDS)


def is_revision() -> Column:
    """Check whether a maintenance event was a full overhaul."""
    return col("kind") == "Revision"


def scheduled_flag() -> Column:
    """Return ``'1'`` for scheduled events, ``'0'`` for unscheduled and null for unknown kinds."""
    return first_matching_label({"1": is_scheduled(), "0": is_unscheduled()})


def has_valid_period() -> Column:
    """Check whether a maintenance event has a start time and non-negative duration. Never null."""
    duration = col("duration_seconds")
    return col("start_time").isNotNull() & duration.isNotNull() & (duration >= 0)


def has_positive_duration() -> Column:
    """Check whether a maintenance event has a start time and a positive duration."""
    return col("start_time").isNotNull() & (col("duration_seconds") > 0)


def event_end() -> Column:
    """Return the exclusive end time of a maintenance event."""
    return col("start_time") + seconds_to_interval("duration_seconds")


def event_id() -> Column:
    """Return the maintenance id with its trailing fixed-width padding trimmed."""
    return rtrim("maintenance_id")


def has_reporter_class(*classes: str) -> Column:
    """Check whether a logbook report's reporter class is one of ``classes``."""
    return col("reporteur_class").isin(*classes)
