"""Clustering of aircraft into peer groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from fleetmart.functions import rules
from fleetmart.functions.durations import (
    HOUR,
    MINUTE,
    seconds_to_interval,
    mean_in_units,
)
from fleetmart.model import facts
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import kpi
from fleetmart.model.measures import report_totals
from fleetmart.operators.learning import assign_clusters
from fleetmart.sources.extracts import Extracts

PROFILE_FEATURES = ("mean_block_hours", "delay_rate", "report_rate")


def cluster_aircraft_profiles(
    spark: SparkSession, source: str, groups: int = 4, min_cycles: int = 30
) -> DataFrame:
    """Cluster aircraft by flight duration, delay rate and report rate for peer comparison."""
    return assign_clusters(
        build_aircraft_profiles(Extracts(spark, source), min_cycles),
        PROFILE_FEATURES,
        groups,
    )


def build_aircraft_profiles(extracts: Extracts, min_cycles: int) -> DataFrame:
    """Build clustering features per aircraft, requiring ``min_cycles`` for reliable rates."""
    delay_bounds = [
        seconds_to_interval(minutes * MINUTE)
        for minutes in (rules.MIN_DELAY_MINUTES, rules.MAX_DELAY_MINUTES)
    ]
    operated_flights = extracts.read("flights").filter(rules.is_operated())
    flight_stats = operated_flights.groupBy(REGISTRATION).agg(
        count("*").alias("cycles"),
        count_if(rules.departure_delay().between(*delay_bounds)).alias("dy"),
        mean_in_units(rules.scheduled_duration(), HOUR).alias("mean_block_hours"),
    )
    report_counts = report_totals(
        facts.logbook_fact(extracts.read("logbook_orders")), REGISTRATION
    )
    joined_df = flight_stats.filter(col("cycles") >= min_cycles).join(
        report_counts, REGISTRATION, "left"
    )
    rates = kpi("dyr").alias("delay_rate"), kpi("rrc").alias("report_rate")
    return joined_df.select(REGISTRATION, "mean_block_hours", *rates)
