"""Pre-aggregated warehouse: a snowflake schema with daily and monthly facts and four dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, when

from fleetmart.functions import dates
from fleetmart.model import dimensions, facts
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.constraints import (
    REJECT_REASON,
    accepted,
    validate_integrity,
    flag_rejects,
    flag_orphans,
)
from fleetmart.operators.sets import union_with_label
from fleetmart.sources import layouts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import CorrectedSource, Source
from fleetmart.sources.months import MonthFilter
from fleetmart.sources.star import Star
from fleetmart.sources.warehouse import Snapshot, Transaction, Warehouse

UTILIZATION = "aircraft_utilization"
REPORTING = "logbook_reporting"
PRIMARY_KEYS = {
    "aircraft": [REGISTRATION],
    "people": ["person_id"],
    "days": ["calendar_date"],
    "months": ["month_id"],
    UTILIZATION: [REGISTRATION, "calendar_date"],
    REPORTING: [REGISTRATION, "month_id", "person_id"],
}
PARENT_TABLES = {
    "days": ["months"],
    UTILIZATION: ["aircraft", "days"],
    REPORTING: ["aircraft", "months", "people"],
}
FACT_LAYOUTS = {UTILIZATION: layouts.DAILY_FACT, REPORTING: layouts.BY_MONTH}


def load_aggregate_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the pre-aggregated warehouse and report loaded and rejected rows per table and month.

    Nothing is committed unless the written tables pass their primary and foreign key checks.
    """
    warehouse = Warehouse(spark, output)
    with warehouse.update(run_id) as update:
        load_aggregates(update, Extracts(spark, source))
    return _build_load_report(warehouse)


def load_aggregates(update: Transaction, source: Source) -> None:
    """Overwrite all four dimensions and both fact tables."""
    update.replace_all(
        build_validated_tables(CorrectedSource(source, update)), FACT_LAYOUTS
    )
    _write_calendar_and_verify(update)


def reload_utilization(update: Transaction, star: Star, months: set[str]) -> None:
    """Overwrite the given month partitions of the utilization fact with data from ``star``."""
    utilization = _build_validated_utilization(star, update.read("aircraft"), months)
    update.replace_partitions(
        UTILIZATION, utilization, FACT_LAYOUTS[UTILIZATION], months
    )
    _write_calendar_and_verify(update)


def build_validated_tables(
    source: Source, months: MonthFilter = None
) -> dict[str, DataFrame]:
    """Build the aircraft, people and both fact tables, setting ``reject_reason`` on invalid rows.

    Aircraft require a model and a manufacturer, people a role, and facts matching dimension rows.
    """
    star = Star.derived(source)
    orders = source.read("logbook_orders")
    aircraft = flag_rejects(
        star.aircraft(),
        {
            f"missing_{name}": col(name).isNull()
            for name in dimensions.AIRCRAFT_ATTRIBUTES
        },
    )
    reporters = orders.select(col("reporteur_id").alias("person_id")).distinct()
    people = dimensions.people_dimension(orders)
    valid_aircraft = accepted(aircraft)
    reporting = _flag_unknown_aircraft(
        facts.reporting_fact(star.fact("logbook", months)), valid_aircraft
    )
    return {
        "aircraft": aircraft,
        "people": flag_rejects(
            reporters.join(people, "person_id", "left"), {"no_role": isnull("role")}
        ),
        UTILIZATION: _build_validated_utilization(star, valid_aircraft, months),
        REPORTING: flag_orphans(reporting, people, "person_id", "unknown_person"),
    }


def verify_aggregate_warehouse(snapshot: Snapshot) -> None:
    """Raise ``ConstraintError`` if any primary or foreign key constraint is violated."""
    validate_integrity(
        {table: snapshot.read(table) for table in PRIMARY_KEYS},
        PRIMARY_KEYS,
        PARENT_TABLES,
    )


def _build_validated_utilization(
    star: Star, aircraft: DataFrame, months: MonthFilter = None
) -> DataFrame:
    daily_df = facts.utilization_fact(
        star.fact("flight", months), star.fact("maintenance", months)
    )
    return _flag_unknown_aircraft(
        daily_df.withColumn("month_id", dates.month_id("calendar_date")), aircraft
    )


def _flag_unknown_aircraft(fact: DataFrame, aircraft: DataFrame) -> DataFrame:
    return flag_orphans(fact, aircraft, REGISTRATION, "unknown_aircraft")


def _write_calendar_and_verify(update: Transaction) -> None:
    utilization = update.read(UTILIZATION)
    reporting = update.read(REPORTING)
    update.replace_all(
        {
            "days": dimensions.aggregate_day_dimension(utilization),
            "months": dimensions.month_dimension(utilization, reporting),
        }
    )
    verify_aggregate_warehouse(update)


def _build_load_report(snapshot: Snapshot) -> DataFrame:
    combined_df = union_with_label(
        {table: snapshot.read_with_quarantined(table) for table in PRIMARY_KEYS}
    )
    fact_month = when(col("table_name").isin(*FACT_LAYOUTS), col("month_id"))
    return combined_df.groupBy("table_name", fact_month.alias("month_id")).agg(
        count_if(col(REJECT_REASON).isNull()).alias("loaded_rows"),
        count(REJECT_REASON).alias("rejected_rows"),
    )
