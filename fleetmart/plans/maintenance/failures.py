"""Reliability metrics: failures relative to flight hours and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from fleetmart.functions import rules
from fleetmart.functions.columns import zero_if_null, safe_ratio
from fleetmart.functions.durations import HOUR
from fleetmart.model import dimensions, facts, summaries
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.measures import AMOUNT_TYPE, sum_amount
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.sets import union_all
from fleetmart.operators.timeline import Timeline
from fleetmart.session import cut_lineage
from fleetmart.sources.extracts import Extracts


def subsystem_reliability(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean time between failures (MTBF) and to repair (MTTR) per model and subsystem.

    MTBF uses the flight hours of all aircraft of the model, since all were exposed to the failure.
    """
    extracts = Extracts(spark, source)
    aircraft = dimensions.reporting_aircraft_dimension(extracts.read("aircraft_lookup"))
    exposure = summaries.aggregate_by_model(
        facts.flight_fact(extracts.read("flights")), aircraft
    )
    repair_seconds = when(col("duration_seconds") >= 0, col("duration_seconds"))
    failures = extracts.read("maintenance_events").filter(rules.is_unscheduled())
    per_aircraft = failures.groupBy(REGISTRATION, "subsystem").agg(
        count("*").alias("failures"),
        count(repair_seconds).alias("repairs"),
        F.sum(repair_seconds).alias("repair_seconds"),
    )
    grouped = lookup_join(per_aircraft, aircraft, REGISTRATION).groupBy(
        "model", "subsystem"
    )
    per_model = grouped.agg(
        F.sum("failures").alias("failures"),
        count("*").alias("aircraft_affected"),
        safe_ratio(F.sum("repair_seconds"), F.sum("repairs") * HOUR).alias(
            "mean_repair_hours"
        ),
    )
    return lookup_join(per_model, exposure, "model", "left").select(
        "model",
        "subsystem",
        "failures",
        "aircraft_affected",
        safe_ratio(zero_if_null("flight_hours"), "failures").alias(
            "hours_between_failures"
        ),
        "mean_repair_hours",
    )


def usage_since_revision(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cycles and hours flown since the aircraft's last revision, for each failure.

    Usage is the difference between the aircraft's running totals at the failure and at the end
    of the revision, which avoids a range join between failures and individual flights.
    """
    extracts = Extracts(spark, source)
    events = extracts.read("maintenance_events")
    failures = events.filter(rules.is_unscheduled() & col("start_time").isNotNull())
    revisions = events.filter(rules.is_revision() & rules.has_valid_period())
    cumulative_usage = cut_lineage(
        _compute_cumulative_usage(extracts.read("flights"), failures, revisions)
    )
    at_failure = cumulative_usage.withColumnRenamed("at", "start_time")
    at_revision = cumulative_usage.filter(col("at") == col("revision_end")).select(
        REGISTRATION, "revision_end", struct("cycles", "hours").alias("reset")
    )
    with_baseline = lookup_join(
        at_failure, at_revision, [REGISTRATION, "revision_end"], "left"
    )
    return lookup_join(
        failures, with_baseline, [REGISTRATION, "start_time"], salt=True
    ).select(
        rules.event_id().alias("maintenance_id"),
        REGISTRATION,
        "start_time",
        "revision_end",
        (col("cycles") - zero_if_null("reset.cycles")).alias("cycles_since"),
        (col("hours") - zero_if_null("reset.hours"))
        .cast(AMOUNT_TYPE)
        .alias("hours_since"),
    )


def _compute_cumulative_usage(
    flights: DataFrame, failures: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return prior cycles, hours and the latest revision end at each failure and revision end."""
    departures = flights.filter(rules.is_operated() & rules.has_departed()).select(
        REGISTRATION,
        col("actual_departure").alias("at"),
        lit(1).alias("cycles"),
        rules.flight_hours().alias("hours"),
    )
    failure_starts = failures.select(REGISTRATION, col("start_time").alias("at"))
    end_time = rules.event_end()
    revision_ends = revisions.select(
        REGISTRATION, end_time.alias("at"), end_time.alias("revision_end")
    )
    events = union_all([departures, failure_starts, revision_ends])
    per_timestamp = events.groupBy(REGISTRATION, "at").agg(
        count("cycles").alias("cycles"),
        sum_amount("hours").alias("hours"),
        F.max("revision_end").alias("revision_end"),
        bool_or(col("cycles").isNull()).alias("is_read"),
    )
    running_totals = Timeline.of(events, [REGISTRATION], ["at"]).with_totals_before(
        per_timestamp, sums=["cycles", "hours"], maxima=["revision_end"]
    )
    return running_totals.filter("is_read").select(
        REGISTRATION,
        "at",
        coalesce("revision_end", "revision_end_before").alias("revision_end"),
        zero_if_null("cycles_before").alias("cycles"),
        zero_if_null("hours_before").alias("hours"),
    )
