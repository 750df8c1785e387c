"""Source data quality metrics (completeness, accuracy, timeliness, consistency) and imputation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import any_of
from fleetmart.functions.durations import MINUTE, seconds
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators import quality
from fleetmart.operators.joins import lookup_join, semi_join
from fleetmart.operators.sets import union_all, union_with_label
from fleetmart.sources.extracts import Extracts

FACT_SOURCES = ("flights", "maintenance_events", "logbook_orders")
STANDARD_FLIGHT_CREW = 2


def measure_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of non-null values per column and of complete rows per source table."""
    extracts = Extracts(spark, source)
    tables = (*FACT_SOURCES, "aircraft_lookup")
    return union_with_label(
        {table: quality.completeness(extracts.read(table)) for table in tables}
    )


def measure_accuracy(
    spark: SparkSession, source: str, tolerance_minutes: float = 5.0
) -> DataFrame:
    """Measure how closely delays recorded by maintenance match those observed by operations.

    If a flight has duplicate records, its maximum delay is used.
    """
    extracts = Extracts(spark, source)
    recorded_df = extracts.read("interruptions").filter(col("kind") == "Delay")
    delayed_df = semi_join(
        extracts.read("flights"), recorded_df, "flight_id", salt=True
    )
    observed_df = delayed_df.groupBy("flight_id").agg(
        F.max(rules.departure_delay()).alias("seen")
    )
    joined_df = lookup_join(recorded_df, observed_df, "flight_id", "left", salt=True)
    error_minutes = (col("duration_seconds") - seconds("seen")).cast("double") / MINUTE
    with_month_df = joined_df.withColumn("month_id", dates.month_id("departure_date"))
    return quality.accuracy(
        with_month_df, ["month_id", "airport"], error_minutes, tolerance_minutes
    )


def measure_timeliness(
    spark: SparkSession, source: str, as_of: str = "2024-08-01", rate: float = 0.1
) -> DataFrame:
    """Compute record age and freshness per source table and aircraft at ``as_of``."""
    extracts = Extracts(spark, source)
    load_times_df = union_with_label(
        {
            table: extracts.read(table).select(REGISTRATION, "loaded_at")
            for table in FACT_SOURCES
        }
    )
    return quality.timeliness(
        load_times_df, ["table_name", REGISTRATION], "loaded_at", as_of, rate
    )


def measure_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Compute each table's pass rate per business rule and for all of its rules combined."""
    extracts = Extracts(spark, source)
    pass_rates = {
        table: quality.consistency(extracts.read(table), table_rules)
        for table, table_rules in business_rules().items()
    }
    return union_with_label(pass_rates)


def business_rules() -> dict[str, dict[str, Column]]:
    """Return the named conditions that a valid row must satisfy, keyed by table."""
    return {
        "flights": {
            "scheduled_order": col("scheduled_arrival") > col("scheduled_departure"),
            "actual_order": col("actual_arrival") > col("actual_departure"),
            "cancelled_stays": ~(col("cancelled") & rules.has_departed()),
            "operated_leaves": col("cancelled") | rules.has_departed(),
            "airports_differ": col("departure_airport") != col("arrival_airport"),
        },
        "logbook_orders": {
            "repair_after_report": col("execution_date") >= col("reporting_date"),
            "deferral_has_due": ~col("is_deferred") | col("due").isNotNull(),
        },
        "forecasted_orders": {"planned_in_time": col("planned") <= col("deadline")},
    }


def impute_flight_counts(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing passenger and crew counts for operated flights and flag each imputed value.

    Passengers are imputed with the route mean and cabin crew with the aircraft median. Only the
    few flights with nulls are joined to these statistics, so complete rows are never shuffled.
    """
    flights_df = Extracts(spark, source).read("flights").filter(rules.is_operated())
    count_cols = ("passengers", "cabin_crew", "flight_crew")
    has_nulls = any_of(col(name).isNull() for name in count_cols)
    route_keys = ["departure_airport", "arrival_airport"]
    imputed_df = quality.impute_mean(
        flights_df.filter(has_nulls), "passengers", route_keys, basis=flights_df
    )
    imputed_df = quality.impute_median(
        imputed_df, "cabin_crew", [REGISTRATION], basis=flights_df
    )
    imputed_df = quality.impute_constant(
        imputed_df, "flight_crew", STANDARD_FLIGHT_CREW
    )
    flag_cols = [f"{name}_imputed" for name in count_cols]
    combined_df = union_all([imputed_df, flights_df.filter(~has_nulls)]).fillna(
        False, flag_cols
    )
    return combined_df.select("flight_id", REGISTRATION, *count_cols, *flag_cols)
