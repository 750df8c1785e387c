"""Dimensional modelling jobs: summarizability checks, inferred members and re-keying."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fleetmart.functions.columns import zero_if_null
from fleetmart.model import dimensions, facts, summaries
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import NON_ADDITIVE_KPIS
from fleetmart.operators import hierarchies
from fleetmart.operators.cube import Cube, change_base
from fleetmart.operators.sets import union_with_label
from fleetmart.sources import layouts
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Warehouse

# Child-to-parent relationships in the source data, as (table, child column, parent column).
HIERARCHY_STEPS = {
    "aircraft_model": ("aircraft_lookup", "aircraft_reg_code", "aircraft_model"),
    "model_manufacturer": ("aircraft_lookup", "aircraft_model", "manufacturer"),
    "person_airport": ("logbook_orders", "reporteur_id", "execution_place"),
    "person_role": ("logbook_orders", "reporteur_id", "reporteur_class"),
}


def check_summarizability(
    spark: SparkSession,
    source: str,
    summed: Sequence[str] = ("flight_hours", "cycles", "dyr", "tdr"),
    non_additive: Sequence[str] = tuple(sorted(NON_ADDITIVE_KPIS)),
) -> DataFrame:
    """Find dimension members that would make a roll-up double-count or drop facts.

    Measures in ``summed`` that are ``non_additive``, such as rates, are flagged ``incompatible``.
    """
    extracts = Extracts(spark, source)
    violations = {
        step: hierarchies.check_hierarchy_step(extracts.read(table), child, parent)
        for step, (table, child, parent) in HIERARCHY_STEPS.items()
    }
    if summed:
        violations["measure"] = hierarchies.check_additivity(
            spark, summed, non_additive
        )
    return union_with_label(violations, "hierarchy")


def add_phantom_members(spark: SparkSession, source: str) -> DataFrame:
    """Return the aircraft dimension with inferred members added, so that roll-ups drop no facts."""
    extracts = Extracts(spark, source)
    aircraft_df = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    fact_dfs = [
        extracts.read(table)
        for table in ("flights", "maintenance_events", "logbook_orders")
    ]
    return hierarchies.add_inferred_members(aircraft_df, fact_dfs, REGISTRATION)


def change_base_to_serial(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Re-key the monthly flight cube from registration to serial number.

    Cells that do not map to a unique serial number are quarantined in ``unmapped_cells``.
    """
    extracts = Extracts(spark, source)
    monthly_df = summaries.monthly_flights(facts.flight_fact(extracts.read("flights")))
    keys = summaries.AIRCRAFT_MONTH_KEYS
    serials_df = dimensions.get_latest_aircraft_records(
        extracts.read("aircraft_lookup")
    )
    with Warehouse(spark, output).update() as update:
        update.replace(
            "monthly_flight_cube", monthly_df.select(*keys, "flight_count", "cycles")
        )
        cube = Cube(update.read("monthly_flight_cube"), keys)
        rekeyed_cube, unmapped_df = change_base(
            cube, serials_df, REGISTRATION, "serial_number"
        )
        update.replace("unmapped_cells", unmapped_df)
    return rekeyed_cube.cells


def surrogate_keys(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the aircraft dimension and flight fact with surrogate keys, and count flights per key.

    Keys already stored under ``output`` are preserved.
    """
    extracts = Extracts(spark, source)
    aircraft_df = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    flights_df = facts.flight_fact(
        extracts.read("flights"), keep=["scheduled_departure"]
    )
    warehouse = Warehouse(spark, output)
    existing_df = (
        warehouse.read("keyed_aircraft") if "keyed_aircraft" in warehouse else None
    )
    keys_df = hierarchies.assign_surrogate_keys(
        aircraft_df, REGISTRATION, "aircraft_key", existing_df
    )
    with warehouse.update() as update:
        update.replace(
            "keyed_aircraft", keys_df.join(aircraft_df, REGISTRATION, "left")
        )
        keyed_aircraft_df = update.read("keyed_aircraft")
        keyed_flights_df = hierarchies.replace_natural_key(
            flights_df, keyed_aircraft_df, REGISTRATION, "aircraft_key"
        )
        update.replace(
            "keyed_flight", facts.with_month_id(keyed_flights_df), layouts.EVENT_FACT
        )
    by_aircraft = warehouse.read("keyed_flight").groupBy("aircraft_key")
    totals_df = by_aircraft.agg(
        count("*").alias("flights"), F.max("scheduled_departure").alias("last")
    )
    return keyed_aircraft_df.join(totals_df, "aircraft_key", "left").select(
        REGISTRATION,
        "aircraft_key",
        zero_if_null("flights").alias("flight_count"),
        col("last").alias("last_departure"),
    )
