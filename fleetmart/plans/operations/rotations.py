"""Aircraft rotation analysis: turnarounds and knock-on delays between consecutive flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import safe_ratio
from fleetmart.functions.durations import (
    HOUR,
    MINUTE,
    elapsed,
    seconds_to_interval,
    mean_in_units,
    seconds,
)
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.joins import flag_key_exists
from fleetmart.operators.timeline import Timeline
from fleetmart.sources.extracts import Extracts


def airport_turnarounds(
    spark: SparkSession, source: str, longest_hours: int = 6
) -> DataFrame:
    """Compute mean turnaround time and count broken rotations per airport and month.

    A rotation is broken if a leg departs from an airport other than the previous leg's destination,
    or before that leg lands. Ground time over ``longest_hours`` is parking, not a turnaround.
    """
    flights_df = Extracts(spark, source).read("flights")
    order_cols = [
        "actual_departure",
        "actual_arrival",
        "departure_airport",
        "arrival_airport",
    ]
    is_valid_leg = rules.is_operated() & (
        col("actual_arrival") > col("actual_departure")
    )
    legs_df = (
        flights_df.filter(is_valid_leg).select(REGISTRATION, *order_cols).distinct()
    )
    timeline = Timeline.of(flights_df, [REGISTRATION], order_cols)
    leg_pairs_df = timeline.with_previous(
        legs_df, ["actual_arrival", "arrival_airport"]
    )
    ground_times_df = leg_pairs_df.filter(col("previous").isNotNull()).select(
        col("previous.arrival_airport").alias("airport_id"),
        dates.month_id("previous.actual_arrival").alias("month_id"),
        elapsed("previous.actual_arrival", "actual_departure").alias("gap"),
        "departure_airport",
    )
    gap = col("gap")
    is_broken = (col("departure_airport") != col("airport_id")) | (
        gap < seconds_to_interval(0)
    )
    is_turnaround = ~is_broken & (gap <= seconds_to_interval(longest_hours * HOUR))
    return ground_times_df.groupBy("airport_id", "month_id").agg(
        count("*").alias("pair_count"),
        count_if(is_broken).alias("broken_count"),
        count_if(is_turnaround).alias("turnaround_count"),
        mean_in_units(when(is_turnaround, gap), MINUTE).alias(
            "mean_turnaround_minutes"
        ),
    )


def knock_on_delay_chains(
    spark: SparkSession, source: str, slack_hours: int = 3
) -> DataFrame:
    """Find chains of delayed legs and flag those that start with a technical interruption.

    A delay is assumed to propagate when the next leg is also delayed and was scheduled to depart
    within ``slack_hours`` of the previous leg's scheduled arrival.
    """
    extracts = Extracts(spark, source)
    order_cols = [
        "scheduled_departure",
        "flight_id",
        "scheduled_arrival",
        "actual_departure",
    ]
    flights_df = extracts.read("flights")
    timeline = Timeline.of(flights_df, [REGISTRATION], order_cols)
    legs_df = (
        flights_df.filter(rules.is_operated() & rules.has_departed())
        .select(REGISTRATION, *order_cols)
        .distinct()
        .withColumn(
            "is_late",
            rules.departure_delay()
            >= seconds_to_interval(rules.MIN_DELAY_MINUTES * MINUTE),
        )
    )
    leg_pairs_df = timeline.with_previous(legs_df, ["is_late", "scheduled_arrival"])
    slack = elapsed("previous.scheduled_arrival", "scheduled_departure")
    is_knock_on = col("previous.is_late") & slack.between(
        seconds_to_interval(0), seconds_to_interval(slack_hours * HOUR)
    )
    late_legs_df = leg_pairs_df.filter("is_late").withColumns(
        {
            "leg_count": lit(1),
            "inherited": when(is_knock_on, seconds(rules.departure_delay())),
        }
    )
    chains_df = timeline.summarize_runs(
        late_legs_df, col("inherited").isNull(), sums=["leg_count", "inherited"]
    ).filter(col("leg_count") > 1)
    flagged_df = flag_key_exists(
        chains_df, extracts.read("interruptions"), "flight_id", "technical_start"
    )
    return flagged_df.select(
        REGISTRATION,
        col("flight_id").alias("first_flight_id"),
        col("scheduled_departure").alias("first_departure"),
        "leg_count",
        safe_ratio("inherited", lit(MINUTE)).alias("knock_on_minutes"),
        "technical_start",
    )
