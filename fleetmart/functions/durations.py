"""Exact arithmetic on ``timestamp_ntz`` values.

All calculations use day-time intervals, which are stored as integer microseconds and, unlike
``timestamp_diff``, do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fleetmart.functions.columns import (
    ColumnOrName,
    as_column,
    zero_if_null,
    safe_ratio,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 string."""
    return lit(iso_string).cast("timestamp_ntz")


def seconds_to_interval(num_seconds: ColumnOrName | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    if isinstance(num_seconds, int):
        return lit(timedelta(seconds=num_seconds))
    return seconds_to_interval(1) * as_column(num_seconds)


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the interval from ``start`` to ``end``; negative if ``end`` is earlier."""
    return as_column(end) - as_column(start)


def seconds(interval: ColumnOrName) -> Column:
    """Convert an interval to fractional seconds, as a decimal so that sums are exact."""
    return as_column(interval).cast("decimal(18,6)")


def interval_to_units(interval: ColumnOrName, unit_seconds: int) -> Column:
    """Convert an interval to units of ``unit_seconds`` seconds, without rounding."""
    return seconds(interval).cast("double") / unit_seconds


def interval_to_rounded_units(interval: ColumnOrName, unit_seconds: int) -> Column:
    """Convert an interval to units of ``unit_seconds`` seconds, rounded to two decimal places.

    Ties round away from zero, which is how interval division rounds microseconds. The division
    maps each hundredth of a unit to one microsecond, and the multiplication then maps each unit to
    one second, all in integer arithmetic.
    """
    return (as_column(interval) / (unit_seconds * 10_000) * 10_000).cast(
        "decimal(12,2)"
    )


def sum_in_units(interval: ColumnOrName, unit_seconds: int) -> Column:
    """Sum intervals in units of ``unit_seconds`` seconds; 0 if there are none.

    The sum is exact, so the result does not depend on how the rows are partitioned.
    """
    return safe_ratio(zero_if_null(F.sum(seconds(interval))), lit(unit_seconds))


def mean_in_units(interval: ColumnOrName, unit_seconds: int) -> Column:
    """Average intervals in units of ``unit_seconds`` seconds; null if there are none."""
    return safe_ratio(F.sum(seconds(interval)), count(interval) * unit_seconds)
