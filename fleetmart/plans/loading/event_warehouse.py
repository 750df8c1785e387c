"""Load the event-grain warehouse: flight, logbook and maintenance facts and their dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetmart.model import dimensions, facts
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.measures import sum_amount, flight_totals
from fleetmart.operators.constraints import (
    REJECT_REASON,
    accepted,
    validate_integrity,
    flag_orphans,
)
from fleetmart.operators.sets import union_with_label
from fleetmart.session import cut_lineage, run_concurrently
from fleetmart.sources import layouts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import CorrectedSource, Source
from fleetmart.sources.months import MonthFilter
from fleetmart.sources.star import AIRCRAFT, FACT_TABLES, Star
from fleetmart.sources.warehouse import Snapshot, Transaction, Warehouse

DAYS = "dim_day"
PRIMARY_KEYS = {AIRCRAFT: [REGISTRATION], DAYS: ["time_id"]}
UNKNOWN_AIRCRAFT = "unknown_aircraft"
# Metadata key for the counts of rows released from quarantine since the last load.
READMITTED = "readmitted_rows"


def load_event_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the event-grain warehouse and return row counts and totals per fact, month and outcome.

    Rows with an unknown aircraft and events without a valid period are quarantined. Nothing is
    committed unless the stored tables pass their primary key and foreign key checks.
    """
    with Warehouse(spark, output).update(run_id) as update:
        daily_totals = load_events(update, Extracts(spark, source))
    outcome = coalesce(REJECT_REASON, lit("loaded")).alias("outcome")
    return daily_totals.groupBy("fact_name", "month_id", outcome).agg(
        F.sum("row_count").alias("row_count"),
        sum_amount("total_amount").alias("total_amount"),
    )


def load_events(update: Transaction, source: Source) -> DataFrame:
    """Overwrite both dimensions and the three fact tables, and return their daily totals."""
    star = Star.derived(CorrectedSource(source, update))
    aircraft = star.aircraft()
    fact_dfs = {
        "flight": star.fact("flight"),
        "logbook": star.fact("logbook"),
        "maintenance": facts.flagged_maintenance_fact(
            source.read("maintenance_events")
        ),
    }

    def write_fact(fact: str) -> None:
        update.replace(
            FACT_TABLES[fact],
            validate_fact(fact_dfs[fact], aircraft),
            layouts.EVENT_FACT,
        )

    write_tasks = [partial(write_fact, fact) for fact in fact_dfs]
    run_concurrently(
        update.spark, *write_tasks, partial(update.replace, AIRCRAFT, aircraft)
    )
    update.notes.pop(READMITTED, None)
    return write_days_and_verify(update)


def reload_flights(update: Transaction, star: Star, months: set[str]) -> None:
    """Overwrite the given month partitions of the flight fact with the rows from ``star``."""
    flights = validate_fact(star.fact("flight", months), update.read(AIRCRAFT))
    update.replace_partitions(
        FACT_TABLES["flight"], flights, layouts.EVENT_FACT, months
    )
    write_days_and_verify(update, months)


def validate_fact(fact: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``month_id`` to a fact and set ``reject_reason`` on rows with an unknown aircraft."""
    fact_with_month = facts.with_month_id(fact)
    return flag_orphans(
        fact_with_month, aircraft, REGISTRATION, UNKNOWN_AIRCRAFT, salt=True
    )


def write_days_and_verify(update: Transaction, months: MonthFilter = None) -> DataFrame:
    """Write the days the facts reference in ``months``, then check all primary and foreign keys.

    The stored facts are scanned once and aggregated per day and per aircraft; later steps reuse
    those aggregates. Returns the totals per fact, day and ``reject_reason``.
    """
    day_keys = ["fact_name", "time_id", REJECT_REASON]
    grouped = read_facts_with_quarantined(update, months).groupingSets(
        [day_keys, [REGISTRATION, REJECT_REASON]], *day_keys, REGISTRATION
    )
    total_amount = sum_amount(coalesce("flight_hours", "dos")).alias("total_amount")
    totals = cut_lineage(grouped.agg(count("*").alias("row_count"), total_amount))
    daily_totals = totals.filter(col("fact_name").isNotNull())

    existing_days = [] if months is None else [update.read(DAYS)]
    days = dimensions.day_dimension(accepted(daily_totals), *existing_days)
    update.replace(DAYS, dimensions.event_days(days))
    tables = {table: update.read(table) for table in PRIMARY_KEYS} | {
        "facts": accepted(totals)
    }
    validate_integrity(tables, PRIMARY_KEYS, {"facts": [AIRCRAFT, DAYS]})
    return facts.with_month_id(daily_totals)


def read_facts_with_quarantined(
    snapshot: Snapshot, months: MonthFilter = None
) -> DataFrame:
    """Union the accepted and quarantined rows of all three facts, labelled by ``fact_name``."""
    dfs = {
        fact: snapshot.read_with_quarantined(name, months)
        for fact, name in FACT_TABLES.items()
    }
    return union_with_label(dfs, "fact_name")


def read_date_range(
    snapshot: Snapshot, table: str, first: date, last: date
) -> DataFrame:
    """Read the rows of a fact table from ``first`` through ``last``, inclusive.

    The month filter prunes partitions. The day filter skips row groups in the two boundary months.
    """
    month_filter = col("month_id").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
    day_filter = col("time_id").between(int(f"{first:%Y%m%d}"), int(f"{last:%Y%m%d}"))
    return snapshot.read(table).filter(month_filter & day_filter)


def fact_time_range_read(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first: str = "2023-12-20",
    last: str = "2024-03-10",
) -> DataFrame:
    """Write the flight fact partitioned by month, then total a date range per day and airport."""
    flights = facts.flight_fact(Extracts(spark, source).read("flights"))
    warehouse = Warehouse(spark, output)
    with warehouse.update() as update:
        update.replace("all_flights", facts.with_month_id(flights), layouts.EVENT_FACT)
    date_range = date.fromisoformat(first), date.fromisoformat(last)
    keys = ("time_id", "airport_id", "month_id")
    totals = flight_totals(
        read_date_range(warehouse, "all_flights", *date_range), *keys
    )
    return totals.select(*keys, "flight_count", "flight_hours")
