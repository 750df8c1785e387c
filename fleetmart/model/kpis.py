"""Reliability KPIs, each defined once as a formula over additive measures.

Measures are summed to the target grain before dividing, and ratios are never averaged, so the same
formulas apply to every grain and both warehouses. Null measures are treated as 0, and division by
zero returns null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import ColumnOrName, zero_if_null, safe_ratio
from fleetmart.functions.durations import MINUTE, mean_in_units
from fleetmart.model.measures import (
    AMOUNT_TYPE,
    AMOUNT_MEASURES,
    COUNT_MEASURES,
    sum_amount,
    sum_measure_columns,
)

KPI_FORMULAS: dict[str, Callable[[], Column]] = {
    # Aircraft days out of service and in service.
    "ados": lambda: (kpi("adoss") + kpi("adosu")).cast(AMOUNT_TYPE),
    "adis": lambda: (col("calendar_days") - kpi("ados")).cast(AMOUNT_TYPE),
    # Flight hours and cycles per day in service.
    "du": lambda: safe_ratio(kpi("flight_hours"), kpi("adis")),
    "dc": lambda: safe_ratio(kpi("cycles"), kpi("adis")),
    # Delay rate, cancellation rate and technical dispatch reliability, as a percentage of cycles.
    "dyr": lambda: safe_ratio(kpi("dy"), "cycles", per=100),
    "cnr": lambda: safe_ratio(kpi("cn"), "cycles", per=100),
    "tdr": lambda: 100 - safe_ratio(kpi("dy") + kpi("cn"), "cycles", per=100),
    # Delay minutes per ten delays, and the mean of the delays strictly within the delay range.
    "ad": lambda: safe_ratio(kpi("tdd"), "dy", per=10),
    "average_delay": lambda: safe_ratio(
        "strict_seconds", kpi("strict_delays") * MINUTE
    ),
    # Total, pilot and maintenance report rates, per 1,000 flight hours and per 100 cycles.
    "rrh": lambda: safe_ratio(kpi("reports"), "flight_hours", per=1000),
    "rrc": lambda: safe_ratio(kpi("reports"), "cycles", per=100),
    "prrh": lambda: safe_ratio(kpi("pireps"), "flight_hours", per=1000),
    "prrc": lambda: safe_ratio(kpi("pireps"), "cycles", per=100),
    "mrrh": lambda: safe_ratio(kpi("mareps"), "flight_hours", per=1000),
    "mrrc": lambda: safe_ratio(kpi("mareps"), "cycles", per=100),
}

# Ratios, plus the per-aircraft totals that the airport summary repeats for every airport.
NON_ADDITIVE_KPIS = (KPI_FORMULAS.keys() - {"ados", "adis"}) | {
    "total_flight_hours",
    "total_departures",
}


def kpi(name: str) -> Column:
    """Return the expression for a KPI or base measure, to be evaluated on aggregated rows."""
    if name in KPI_FORMULAS:
        return KPI_FORMULAS[name]()
    if name in AMOUNT_MEASURES + COUNT_MEASURES:
        return zero_if_null(name)
    raise ValueError(
        f"unknown KPI {name!r}; choose from {[*AMOUNT_MEASURES, *COUNT_MEASURES, *KPI_FORMULAS]}"
    )


def with_kpis(totals: DataFrame, *kpi_names: str) -> DataFrame:
    """Add the named KPIs to a DataFrame of aggregated measures."""
    return totals.withColumns({name: kpi(name) for name in kpi_names})


def with_monthly_kpis(aircraft_months: DataFrame, *kpi_names: str) -> DataFrame:
    """Add the named KPIs to a table that has one row per aircraft and ``month_id``."""
    return with_kpis(
        aircraft_months.withColumn("calendar_days", dates.days_in_month()), *kpi_names
    )


def aggregate_kpis(
    aircraft_months: DataFrame, by: Sequence[str], kpi_names: Sequence[str]
) -> DataFrame:
    """Compute the named KPIs per group from a table with one row per aircraft and ``month_id``.

    Calendar days are summed over the input rows, so months without activity contribute no days.
    """
    calendar_days = F.sum(dates.days_in_month()).alias("calendar_days")
    totals = aircraft_months.groupBy(*by).agg(
        calendar_days, *sum_measure_columns(aircraft_months)
    )
    return with_kpis(totals, *kpi_names).select(*by, *kpi_names)


def departure_kpis(flights: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Compute the KPIs based on actual departures and delay codes, which only source flights have.

    ``flight_cycles`` counts every take-off, regardless of the cancelled flag. ``dy_strict``
    excludes the bounds of the delay range and delays without a code. ``average_delay`` is the
    mean in minutes of the delays strictly within the range, with or without a code.
    """
    strict_delay = when(rules.is_strict_delay(), rules.departure_delay())
    return flights.groupBy(*by).agg(
        zero_if_null(sum_amount(rules.flight_hours())).alias("flight_hours"),
        count_if(rules.has_departed()).alias("flight_cycles"),
        count_if(rules.is_in_delay_range(rules.delay_minutes())).alias("dy"),
        count_if(rules.is_coded_delay()).alias("dy_strict"),
        mean_in_units(strict_delay, MINUTE).alias("average_delay"),
    )
