"""Airport and route network analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from fleetmart.functions import dates, rules
from fleetmart.functions.durations import MINUTE, seconds_to_interval
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.graph import nearest_targets
from fleetmart.operators.sets import union_distinct_keys
from fleetmart.session import cut_lineage, map_concurrently
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Warehouse

# An HLL sketch with 2^13 registers has a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13


def ferry_time_to_base(spark: SparkSession, source: str) -> DataFrame:
    """Find the fastest path over flown routes from each airport to a base that performs revisions."""
    extracts = Extracts(spark, source)
    revisions_df = extracts.read("maintenance_events").filter(rules.is_revision())
    bases_df = revisions_df.select(col("airport").alias("node")).dropna().distinct()
    routes_df, bases_df = map_concurrently(
        spark, cut_lineage, [_build_route_edges(extracts.read("flights")), bases_df]
    )
    endpoints_df = routes_df.select(
        explode(array("source", "destination")).alias("node")
    )
    airports_df = union_distinct_keys([endpoints_df, bases_df], ["node"])
    paths_df = airports_df.join(nearest_targets(routes_df, bases_df), "node", "left")
    return paths_df.toDF("airport", "ferry_minutes", "leg_count", "base_airport")


def approx_distinct_aircraft(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct aircraft per airport and month, with subtotals and a grand total.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. One sketch is stored
    per airport and month, and all totals are computed from them without rescanning the flights.
    """
    flights_df = Extracts(spark, source).read("flights").filter(rules.is_operated())
    sketches_df = flights_df.groupBy(
        col("departure_airport").alias("airport_id"),
        dates.month_id("scheduled_departure").alias("month_id"),
    ).agg(
        count("*").alias("departures"),
        # Hash the registration first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64(REGISTRATION), HLL_LG_CONFIG_K).alias("aircraft"),
    )
    warehouse = Warehouse(spark, output)
    with warehouse.update() as update:
        update.replace("aircraft_sketches", sketches_df)
    sketch_cube = warehouse.read("aircraft_sketches").cube("airport_id", "month_id")
    return sketch_cube.agg(
        F.sum("departures").alias("departures"),
        hll_sketch_estimate(hll_union_agg("aircraft")).alias("aircraft_estimate"),
    )


def _build_route_edges(flights_df: DataFrame) -> DataFrame:
    """Return one edge per flown route, weighted by minimum scheduled duration in whole minutes."""
    origin = col("departure_airport")
    destination = col("arrival_airport")
    is_valid_route = (origin != destination) & (
        rules.scheduled_duration() >= seconds_to_interval(MINUTE)
    )
    return (
        flights_df.filter(rules.is_operated() & is_valid_route)
        .groupBy(origin.alias("source"), destination.alias("destination"))
        .agg(
            floor(F.min(rules.scheduled_duration()).cast("long") / MINUTE).alias(
                "weight"
            )
        )
    )
