"""OLAP queries: slice and dice, drill-across and roll-up."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import all_of
from fleetmart.functions.durations import DAY, timestamp_literal, seconds_to_interval
from fleetmart.model import dimensions, facts
from fleetmart.model.dimensions import FLEET_HIERARCHY, REGISTRATION, TIME_HIERARCHY
from fleetmart.model.kpis import with_kpis
from fleetmart.model.measures import AMOUNT_TYPE, flight_totals, outage_measures
from fleetmart.operators.cube import (
    Cube,
    add_rolled_up_cells,
    drill_across,
    build_lattice,
    roll_up,
    slice_dice,
)
from fleetmart.operators.joins import lookup_join, star_join
from fleetmart.sources.extracts import Extracts


def slice_dice_flights(
    spark: SparkSession,
    source: str,
    manufacturers: Sequence[str] = ("Brindaal", "Corvessa"),
    first_date: str = "2023-12-01",
    last_date: str = "2024-02-29",
) -> DataFrame:
    """Return delayed flights for the given manufacturers and dates, with passenger minutes lost."""
    extracts = Extracts(spark, source)
    aircraft_df = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    departure = col("scheduled_departure")
    delay = rules.delay_minutes()
    conditions = [
        rules.is_operated(),
        departure >= timestamp_literal(first_date),
        departure < timestamp_literal(last_date) + seconds_to_interval(DAY),
        rules.is_in_delay_range(delay),
    ]
    delayed_df = extracts.read("flights").filter(all_of(conditions))
    flights_df = lookup_join(delayed_df, aircraft_df, REGISTRATION, salt=True)
    columns = {
        "flight_id": "flight_id",
        REGISTRATION: REGISTRATION,
        "model": "model",
        "airport_id": "departure_airport",
        "flight_date": to_date(departure),
        "delay_minutes": delay,
        "passenger_minutes": (col("passengers") * delay).cast(AMOUNT_TYPE),
    }
    return slice_dice(flights_df, [col("manufacturer").isin(*manufacturers)], columns)


def snowflake_report_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count reports and reporters by year, manufacturer, and the reporter's airport and role."""
    extracts = Extracts(spark, source)
    orders_df = extracts.read("logbook_orders")
    enriched_df = star_join(
        dimensions.with_year(facts.reporting_fact(facts.logbook_fact(orders_df))),
        (dimensions.aircraft_dimension(extracts.read("aircraft_lookup")), REGISTRATION),
        (dimensions.people_dimension(orders_df), "person_id"),
    )
    return enriched_df.groupBy("year", "manufacturer", "airport", "role").agg(
        F.sum("counter").alias("reports"),
        count_distinct("person_id").alias("reporters"),
    )


def drill_across_airports(spark: SparkSession, source: str) -> DataFrame:
    """Count departures, cancellations, reports and outages per airport and month."""
    extracts = Extracts(spark, source)

    def build_cube(
        table: str, airport_col: str, ts_col: str, **measures: Column
    ) -> Cube:
        grain = {"airport_id": airport_col, "month_id": dates.month_id(ts_col)}
        return Cube.of(extracts.read(table), grain, measures)

    flights_cube = build_cube(
        "flights",
        "departure_airport",
        "scheduled_departure",
        departures=count_if(rules.is_operated()),
        cancellations=count_if("cancelled"),
    )
    logbook_cube = build_cube(
        "logbook_orders", "execution_place", "reporting_date", reports=count("*")
    )
    maintenance_cube = build_cube(
        "maintenance_events", "airport", "start_time", outages=count("*")
    )
    return drill_across(flights_cube, logbook_cube, maintenance_cube).cells


def roll_up_time(spark: SparkSession, source: str) -> DataFrame:
    """Roll up flight totals and the delay rate by day, month and year, with a grand total."""
    totals_df = flight_totals(
        facts.flight_fact(Extracts(spark, source).read("flights")), "time_id"
    )
    levels = list(TIME_HIERARCHY.values())
    cells_df = dimensions.with_calendar(totals_df).select(
        *levels, "flight_hours", "cycles", "cn", "dy"
    )
    return with_kpis(roll_up(Cube(cells_df, levels), TIME_HIERARCHY), "dyr")


def roll_up_fleet(spark: SparkSession, source: str) -> DataFrame:
    """Roll up outages and days out of service by aircraft, model, manufacturer and whole fleet."""
    extracts = Extracts(spark, source)
    outage_days_df = facts.split_outages_by_day(
        extracts.read("maintenance_events").filter(rules.has_valid_period())
    )
    outage_count = count_if(col("piece_number") == 0).alias("outages")
    totals_df = outage_days_df.groupBy(REGISTRATION).agg(
        outage_count, *outage_measures()
    )
    aircraft_df = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    cube = Cube(
        totals_df.join(aircraft_df, REGISTRATION), list(FLEET_HIERARCHY.values())
    )
    return roll_up(cube, FLEET_HIERARCHY)


def cube_lattice(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate flight measures and distinct aircraft over the cube of model, month and airport.

    Each aircraft has one model, so the distinct aircraft count is additive across models. Only
    the grouping sets that include the model are therefore computed from aircraft-level rows.
    """
    extracts = Extracts(spark, source)
    grain = [REGISTRATION, "month_id", "airport_id"]
    flights_df = facts.flight_fact(extracts.read("flights"))
    totals_df = facts.aggregate_by_month(
        flight_totals, flights_df, REGISTRATION, "airport_id"
    )
    aircraft_df = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    cells_df = lookup_join(totals_df, aircraft_df, REGISTRATION).select(
        "model", *grain, "flight_count", "cycles", "cn", "flight_hours"
    )
    dim_cols = ["model", "month_id", "airport_id"]
    model_grouping_sets = [
        dim_cols,
        ["model", "month_id"],
        ["model", "airport_id"],
        ["model"],
    ]
    cube = Cube(cells_df, ["model", *grain])
    partial_lattice = build_lattice(
        cube, dim_cols, {"aircraft_count": REGISTRATION}, subsets=model_grouping_sets
    )
    return add_rolled_up_cells(partial_lattice, dim_cols, "model")
