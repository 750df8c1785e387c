"""Additive measures from which all summaries and KPIs are derived.

================  ===========================================================
``flight_count``  all flights, regardless of status
``flight_hours``  hours from actual departure to actual arrival
``cycles``        flights that were not cancelled
``cn``            cancelled flights
``dy``, ``tdd``   count and total minutes of delays in the reportable range
``adoss``         days out of service for scheduled maintenance
``adosu``         days out of service for unscheduled maintenance
``reports``       logbook reports of any class
``pireps``        reports by pilots
``mareps``        reports by maintenance staff
================  ===========================================================

Four more measures are based on actual departures and delay codes: ``take_offs``;
``strict_delays`` and ``strict_seconds``, which exclude the bounds of the delay range; and
``dy_strict``, which counts the strict delays that have a delay code.

The functions in this module compute all measures of a fact table. Catalyst prunes the ones a
caller does not use, along with their input columns.
"""

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fleetmart.functions import rules
from fleetmart.functions.columns import ColumnOrName, as_column
from fleetmart.operators.sets import union_all

AMOUNT_TYPE = "decimal(18,2)"
HUNDREDTH = Decimal("0.01")
AMOUNT_MEASURES = ("flight_hours", "tdd", "strict_seconds", "adoss", "adosu")
DEPARTURE_COUNT_MEASURES = ("flight_count", "take_offs", "strict_delays", "dy_strict")
COUNT_MEASURES = (
    *DEPARTURE_COUNT_MEASURES,
    "cycles",
    "cn",
    "dy",
    "reports",
    "pireps",
    "mareps",
)
# The stored daily summary also includes these, so that every KPI can be computed from it.
DEPARTURE_MEASURES = (*DEPARTURE_COUNT_MEASURES, "strict_seconds")

# Mappings from measure name to column name for each stored table.
DAILY_COLUMN_MAP = {
    "flight_hours": "flight_hours",
    "cycles": "total_operations",
    "cn": "cn",
    "dy": "dy",
    "tdd": "tdd",
}
MONTHLY_COLUMN_MAP = {
    "dy": "delay_count",
    "tdd": "total_delay_duration",
    "cn": "cancellation_count",
    "reports": "total_logbook_count",
    "pireps": "pilot_logbook_count",
    "flight_hours": "flight_hours",
    "cycles": "total_operations",
}
AIRPORT_COLUMN_MAP = {
    "mareps": "maintenance_logbook_count",
    "flight_hours": "total_flight_hours",
    "cycles": "total_departures",
}
UTILIZATION_COLUMN_MAP = {
    "adoss": "scheduled_out_of_service",
    "adosu": "unscheduled_out_of_service",
    "flight_hours": "flight_hours",
    "cycles": "flight_cycles",
    "dy": "delays",
    "tdd": "delayed_minutes",
    "cn": "cancellations",
}
REPORTING_COLUMN_MAP = {"reports": "counter"}


def rename_to_measures(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Rename a stored table's columns to the canonical measure names."""
    return df.withColumnsRenamed(
        {stored_name: measure for measure, stored_name in column_map.items()}
    )


def alias_to_stored_names(column_map: Mapping[str, str]) -> list[Column]:
    """Return the measure columns aliased to their names in a stored table."""
    return [
        col(measure).alias(stored_name) for measure, stored_name in column_map.items()
    ]


def sum_amount(column: ColumnOrName) -> Column:
    """Return the exact sum of two-decimal values, or null if all values are null.

    Values are scaled to hundredths and summed as longs. Summing the decimals directly would make
    Spark use arbitrary-precision arithmetic, at about twice the cost per row.
    """
    scaled_sum = F.sum((as_column(column) * 100).cast("long"))
    return (scaled_sum * HUNDREDTH).cast(AMOUNT_TYPE)


def sum_amount_where(condition: Column, column: str) -> Column:
    """Return the exact sum of ``column`` over rows matching ``condition``, or 0 if none match."""
    return sum_amount(when(condition, col(column)).otherwise(0))


def flight_measures() -> list[Column]:
    """Return the aggregate expressions for the flight fact."""
    is_delay = rules.is_in_delay_range("delay_duration")
    return [
        count("*").alias("flight_count"),
        sum_amount("flight_hours").alias("flight_hours"),
        count_if(col("cancelled") == "0").alias("cycles"),
        count_if(col("cancelled") == "1").alias("cn"),
        count_if(is_delay).alias("dy"),
        sum_amount_where(is_delay, "delay_duration").alias("tdd"),
    ]


def departure_measures() -> list[Column]:
    """Return the additional aggregate expressions for the detailed flight fact."""
    return [
        count("delay_duration").alias("take_offs"),
        count("strict_delay").alias("strict_delays"),
        count_if("is_coded_delay").alias("dy_strict"),
        sum_amount("strict_delay").alias("strict_seconds"),
    ]


def outage_measures() -> list[Column]:
    """Return the aggregate expressions for the maintenance fact."""
    return [
        sum_amount_where(col("scheduled") == "1", "dos").alias("adoss"),
        sum_amount_where(col("scheduled") == "0", "dos").alias("adosu"),
    ]


def flight_totals(flight: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate the basic or detailed flight fact by the given columns."""
    extra_measures = departure_measures() if "strict_delay" in flight.columns else []
    return flight.groupBy(*by).agg(*flight_measures(), *extra_measures)


def outage_totals(maintenance: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate the maintenance fact by the given columns."""
    return maintenance.groupBy(*by).agg(*outage_measures())


def report_totals(logbook: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate the logbook fact by the given columns."""
    return logbook.groupBy(*by).agg(
        count("*").alias("reports"),
        count_if(rules.has_reporter_class(rules.PILOT_REPORT)).alias("pireps"),
        count_if(rules.has_reporter_class(rules.MAINTENANCE_REPORT)).alias("mareps"),
    )


def sum_measure_columns(totals: DataFrame) -> list[Column]:
    """Return a sum expression for each measure column present in ``totals``."""
    amount_sums = [
        sum_amount(name).alias(name)
        for name in AMOUNT_MEASURES
        if name in totals.columns
    ]
    return amount_sums + [
        F.sum(name).alias(name) for name in COUNT_MEASURES if name in totals.columns
    ]


def combine_totals(totals: Iterable[DataFrame], *by: ColumnOrName) -> DataFrame:
    """Combine totals into one row per group. A measure is null if no input has it for the group.

    A union followed by an aggregation scans each table once, whereas collecting the keys and
    outer joining each table would scan it twice.
    """
    unioned = union_all(totals)
    return unioned.groupBy(*by).agg(*sum_measure_columns(unioned))
