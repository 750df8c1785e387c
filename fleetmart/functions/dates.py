"""Calendar keys and date formatting.

Keys are built from date fields rather than with ``date_format``, which converts through the
session time zone and shifts local times that fall in a gap, such as a DST transition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    last_day,
    lit,
    lpad,
    make_date,
    month,
    substring,
    substring_index,
    to_date,
    year,
)

from fleetmart.functions.columns import ColumnOrName, as_column


def time_id(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to an integer ``yyyyMMdd`` day key."""
    date = to_date(timestamp)
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def time_id_to_date(key: ColumnOrName = "time_id") -> Column:
    """Convert a day key to a date."""
    key = as_column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_id(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp to a ``yyyy-MM`` month key string."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def time_id_to_month_id(key: ColumnOrName = "time_id") -> Column:
    """Convert a day key to a month key."""
    digits = lpad(as_column(key).cast("string"), 8, "0")
    return concat(substring(digits, 1, 4), lit("-"), substring(digits, 5, 2))


def first_day_of_month(month_key: ColumnOrName = "month_id") -> Column:
    """Return the first date of the given month."""
    return as_column(month_key).cast("date")


def days_in_month(month_key: ColumnOrName = "month_id") -> Column:
    """Return the number of calendar days in the given month."""
    return dayofmonth(last_day(first_day_of_month(month_key)))


def absolute_month_index(date: ColumnOrName) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def format_ddmmyy(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``ddMMyy``, the format used in flight ids."""
    date = to_date(timestamp)
    digits = dayofmonth(date) * 10_000 + month(date) * 100 + year(date) % 100
    return lpad(digits.cast("string"), 6, "0")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
