"""Prediction of departure delay probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, to_date, weekday

from fleetmart.functions import rules
from fleetmart.functions.durations import timestamp_literal
from fleetmart.operators.learning import predict_probability
from fleetmart.sources.extracts import Extracts

FEATURES = ("time_of_day", "weekday", "departure_airport")
REGULARIZATION = 10.0


def predict_departure_delay(
    spark: SparkSession, source: str, learn_before: str = "2024-04-01"
) -> DataFrame:
    """Train on flights before ``learn_before`` and score later ones using only schedule features.

    The features reflect that delays build up over the day and vary by weekday and airport.
    """
    departure = col("scheduled_departure")
    flights = Extracts(spark, source).read("flights").filter(rules.has_departed())
    features_df = flights.withColumns(
        {
            "was_delayed": rules.is_in_delay_range(rules.delay_minutes()),
            "time_of_day": (hour(departure) - 12) / 6,
            "weekday": weekday(to_date(departure)).cast("string"),
        }
    )
    is_train = departure < timestamp_literal(learn_before)
    predictions = predict_probability(
        features_df.filter(is_train),
        features_df.filter(~is_train),
        FEATURES,
        "was_delayed",
        REGULARIZATION,
    )
    risk = col("chance").alias("delay_risk")
    return predictions.select("flight_id", "scheduled_departure", "was_delayed", risk)
