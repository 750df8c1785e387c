"""Departure delay analysis: causes, percentiles and related interruptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, row_number, when

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import safe_ratio
from fleetmart.functions.durations import MINUTE, interval_to_units
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.measures import sum_amount
from fleetmart.operators.constraints import is_malformed
from fleetmart.operators.joins import skew_left_join
from fleetmart.sources import schemas
from fleetmart.sources.extracts import Extracts

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of percentile_approx is at most the number of departures divided by this value.
PERCENTILE_ACCURACY = 1000


def delay_causes(spark: SparkSession, source: str) -> DataFrame:
    """Rank each month's delay codes by total delay minutes and compute their cumulative share."""
    flights_df = (
        Extracts(spark, source)
        .read("flights")
        .withColumn("minutes", rules.delay_minutes())
    )
    delay_code = col("delay_code")
    cause = (
        when(delay_code.isNull(), "none")
        .when(is_malformed(delay_code, schemas.DELAY_CODE_PATTERN), "invalid")
        .otherwise(delay_code)
    )
    causes_df = (
        flights_df.filter(rules.is_in_delay_range("minutes"))
        .groupBy(
            dates.month_id("scheduled_departure").alias("month_id"),
            cause.alias("cause"),
        )
        .agg(count("*").alias("delays"), sum_amount("minutes").alias("delay_minutes"))
    )
    # Delay codes have two digits, so each window partition has at most about 100 rows.
    month_window = Window.partitionBy("month_id")
    rank_window = month_window.orderBy(desc("delay_minutes"), "cause")
    minutes_sum = F.sum("delay_minutes")
    return causes_df.withColumns(
        {
            "cause_rank": row_number().over(rank_window),
            "minutes_share": safe_ratio(
                "delay_minutes", minutes_sum.over(month_window)
            ),
            "cumulative_share": safe_ratio(
                minutes_sum.over(rank_window), minutes_sum.over(month_window)
            ),
        }
    )


def approx_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 departure delay per airport, in minutes."""
    departed_df = Extracts(spark, source).read("flights").filter(rules.has_departed())
    percentiles = percentile_approx(
        rules.departure_delay(), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    airport_stats_df = departed_df.groupBy(
        col("departure_airport").alias("airport_id")
    ).agg(count("*").alias("departures"), percentiles.alias("delays"))
    percentile_cols = [
        interval_to_units(col("delays")[index], MINUTE).alias(name)
        for index, name in enumerate(PERCENTILES)
    ]
    return airport_stats_df.select("airport_id", "departures", *percentile_cols)


def link_interruptions(spark: SparkSession, source: str) -> DataFrame:
    """Left join interruptions to the affected flights, keeping and flagging unmatched rows."""
    extracts = Extracts(spark, source)
    interruptions_df = extracts.read("interruptions").select(
        rules.event_id().alias("maintenance_id"), "flight_id", REGISTRATION, "kind"
    )
    flight_cols = ("scheduled_departure", "cancelled", "passengers")
    flights_df = extracts.read("flights").select(
        "flight_id", "actual_departure", *flight_cols
    )
    return skew_left_join(interruptions_df, flights_df, "flight_id").select(
        *interruptions_df.columns,
        "matched",
        *flight_cols,
        rules.delay_minutes().alias("delay_minutes")
    )
