"""Dispatch reliability KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from fleetmart.functions import dates
from fleetmart.functions.columns import safe_ratio
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.kpis import departure_kpis, kpi, aggregate_kpis
from fleetmart.plans.kpis.activity import compute_fleet_activity
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.months import month_range


def kpi_dispatch_reliability(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute delay and cancellation rates and technical dispatch reliability by model and month."""
    kpi_names = ["cycles", "cn", "dy", "tdd", "dyr", "cnr", "tdr", "ad"]
    period = month_range(first_month, last_month)
    monthly_df = compute_fleet_activity(Extracts(spark, source), ["flight"], period)
    return aggregate_kpis(monthly_df, ["model", "month_id"], kpi_names)


def kpi_delay_definitions(
    spark: SparkSession,
    source: str,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Compute delay counts under both definitions, and the mean delay, per aircraft and month."""
    month = dates.month_id("scheduled_departure").alias("month_id")
    flights = Extracts(spark, source).read(
        "flights", month_range(first_month, last_month)
    )
    monthly_df = departure_kpis(flights, REGISTRATION, month)
    return monthly_df.select(
        REGISTRATION, "month_id", "dy", "dy_strict", "average_delay"
    )


def least_reliable_aircraft(
    spark: SparkSession,
    source: str,
    worst: int = 3,
    min_cycles: int = 10,
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Return the aircraft with the lowest dispatch reliability for each model and month.

    On ties, the aircraft with more cycles ranks first because its rate has a larger sample size.
    """
    period = month_range(first_month, last_month)
    monthly_df = compute_fleet_activity(Extracts(spark, source), ["flight"], period)
    disruption_rate = safe_ratio(col("dy") + col("cn"), "cycles")
    # Spark applies the rank filter in each task before the shuffle, so large partitions are cheap.
    rank_window = Window.partitionBy("model", "month_id").orderBy(
        disruption_rate.desc(), desc("cycles"), REGISTRATION
    )
    return (
        monthly_df.filter(col("cycles") >= min_cycles)
        .withColumn("worst_rank", row_number().over(rank_window))
        .filter(col("worst_rank") <= worst)
        .select(
            "model",
            "month_id",
            "worst_rank",
            REGISTRATION,
            "cycles",
            kpi("tdr").alias("tdr"),
        )
    )
