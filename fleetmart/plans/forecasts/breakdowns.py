"""Prediction of unscheduled outage risk and duration."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    exp,
    explode,
    log,
    log1p,
    substring,
    to_date,
    trunc,
    unix_date,
    when,
)

from fleetmart.functions import rules
from fleetmart.functions.columns import zero_if_null
from fleetmart.functions.durations import HOUR, timestamp_literal
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.learning import predict_probability, predict_value
from fleetmart.operators.sets import union_all
from fleetmart.session import cut_lineage
from fleetmart.sources.extracts import Extracts

SIGNALS = ("flights", "reports", "failures")
# An aircraft is considered active for this many weeks after a flight.
ACTIVE_WEEKS = 4
LOOKBACK_WEEKS = (1, ACTIVE_WEEKS, 12)
RISK_REGULARIZATION = 5.0
DURATION_REGULARIZATION = 2.0


def predict_unscheduled_outage(
    spark: SparkSession,
    source: str,
    first_week: str = "2024-04-01",
    last_week: str = "2024-06-24",
) -> DataFrame:
    """Predict weekly failure risk per active aircraft from ``first_week`` to ``last_week``.

    The model is trained on the weeks before ``first_week``. Each week's features use only earlier
    weeks, which prevents data leakage.
    """
    weekly_df = build_weekly_features(Extracts(spark, source)).filter(
        col("week_start") <= last_week
    )
    feature_columns = [
        f"{signal}_{lookback}" for signal in SIGNALS for lookback in LOOKBACK_WEEKS
    ]
    features_df = cut_lineage(weekly_df)
    is_train = col("week_start") < first_week
    predictions = predict_probability(
        features_df.filter(is_train),
        features_df.filter(~is_train),
        feature_columns,
        "had_outage",
        RISK_REGULARIZATION,
    )
    return predictions.select(
        REGISTRATION, "week_start", "had_outage", col("chance").alias("risk")
    )


def build_weekly_features(extracts: Extracts) -> DataFrame:
    """Build the ``had_outage`` label and log-scaled trailing counts per active aircraft and week.

    Sources are pre-aggregated to weekly counts, so each window partition has one row per week.
    """
    failures = extracts.read("maintenance_events").filter(rules.is_unscheduled())
    weekly_flights = _count_by_week(
        extracts.read("flights"), "scheduled_departure", "flights"
    )
    following_weeks = [
        date_add("week_start", 7 * offset) for offset in range(1, ACTIVE_WEEKS + 1)
    ]
    weekly_dfs = [
        weekly_flights,
        weekly_flights.select(
            REGISTRATION, explode(array(*following_weeks)).alias("week_start")
        ),
        _count_by_week(extracts.read("logbook_orders"), "reporting_date", "reports"),
        _count_by_week(
            failures.dropna(subset=["start_time"]), "start_time", "failures"
        ),
    ]
    grouped = union_all(weekly_dfs).groupBy(REGISTRATION, "week_start")
    counts = grouped.agg(
        *[zero_if_null(F.sum(signal)).alias(signal) for signal in SIGNALS]
    )
    trailing_features = {
        f"{signal}_{lookback}": log1p(_trailing_sum(signal, lookback))
        for signal in SIGNALS
        for lookback in LOOKBACK_WEEKS
    }
    features_df = counts.withColumns(
        {"had_outage": col("failures") > 0, **trailing_features}
    )
    return features_df.filter(col(f"flights_{ACTIVE_WEEKS}") > 0).drop(*SIGNALS)


def predict_outage_duration(
    spark: SparkSession, source: str, learn_before: str = "2024-04-01"
) -> DataFrame:
    """Train on failures before ``learn_before`` and predict the duration of later ones.

    Durations span orders of magnitude, so the model is linear in log duration. A subsystem with
    little training data falls back on its chapter (the first two digits) and the event kind.
    """
    events = (
        Extracts(spark, source)
        .read("maintenance_events")
        .filter(rules.is_unscheduled())
    )
    hours = when(col("duration_seconds") > 0, col("duration_seconds") / HOUR)
    chapter = substring("subsystem", 1, 2)
    features_df = events.withColumns(
        {"actual_hours": hours, "log_hours": log(hours), "chapter": chapter}
    )
    feature_columns = ["kind", "chapter", "subsystem"]
    is_train = col("start_time") < timestamp_literal(learn_before)
    predictions = predict_value(
        features_df.filter(is_train),
        features_df.filter(~is_train),
        feature_columns,
        "log_hours",
        DURATION_REGULARIZATION,
    )
    return predictions.select(
        rules.event_id().alias("maintenance_id"),
        REGISTRATION,
        "kind",
        "start_time",
        "actual_hours",
        exp("estimate").alias("predicted_hours"),
    )


def _count_by_week(df: DataFrame, time_column: str, count_column: str) -> DataFrame:
    week_start = trunc(to_date(time_column), "week").alias("week_start")
    return df.groupBy(REGISTRATION, week_start).agg(count("*").alias(count_column))


def _trailing_sum(signal: str, weeks: int) -> Column:
    window = Window.partitionBy(REGISTRATION).orderBy(unix_date("week_start"))
    return zero_if_null(F.sum(signal).over(window.rangeBetween(-7 * weeks, -1)))
