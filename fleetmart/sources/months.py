"""Month ranges and filters for job inputs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

MONTH_PATTERN = re.compile("[0-9]{4}-(0[1-9]|1[0-2])")
EARLIEST, LATEST = "0000-01", "9999-12"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``, both formatted as ``yyyy-MM``.

    Months are compared as strings, so other formats would match the wrong months and are rejected.
    """

    first: str
    last: str

    def __post_init__(self) -> None:
        for month in (self.first, self.last):
            if not MONTH_PATTERN.fullmatch(month):
                raise ValueError(f"{month!r} is not a month in the form yyyy-MM")
        if self.first > self.last:
            raise ValueError(
                f"the first month, {self.first}, is after the last, {self.last}"
            )

    def __contains__(self, month: str) -> bool:
        return self.first <= month <= self.last

    def extended_back(self, lookback_months: int) -> "MonthRange":
        """Return a copy of this range that starts ``lookback_months`` months earlier."""
        year, month = map(int, self.first.split("-"))
        year, month = divmod(max(12 * year + month - 1 - lookback_months, 0), 12)
        return MonthRange(f"{year:04d}-{month + 1:02d}", self.last)


MonthFilter = MonthRange | set[str] | None


def month_range(first: str | None, last: str | None) -> MonthRange | None:
    """Build a range from optional bounds. Return None (all months) if neither is set."""
    return MonthRange(first or EARLIEST, last or LATEST) if first or last else None


def filter_by_months(df: DataFrame, month: Column, months: MonthFilter) -> DataFrame:
    """Filter ``df`` to the rows whose ``month`` (``yyyy-MM``) is in ``months``."""
    if months is None:
        return df
    if isinstance(months, MonthRange):
        return df.filter(month.between(months.first, months.last))
    return df.filter(month.isin(*months) if months else lit(False))
