"""Aircraft outages, availability, and downtime reconciliation between operations and maintenance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import first_matching_label, zero_if_null, safe_ratio
from fleetmart.functions.durations import (
    DAY,
    HOUR,
    elapsed,
    seconds_to_interval,
    seconds,
    sum_in_units,
)
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.summaries import AIRCRAFT_MONTH_KEYS
from fleetmart.operators.cube import Cube, drill_across
from fleetmart.operators.joins import skew_left_join
from fleetmart.operators.periods import (
    merge_periods,
    split_at_midnight,
    filter_within_periods,
)
from fleetmart.operators.sets import union_all
from fleetmart.plans.kpis.activity import compute_monthly_activity
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.star import FACTS, Star

# Event kinds during which an aircraft must not fly. Delays are excluded: they end at take-off.
GROUNDING_KINDS = (*rules.SCHEDULED_KINDS, "AircraftOnGround", "Safety")
# Event kinds for which operations books a maintenance slot.
BOOKED_KINDS = (*rules.SCHEDULED_KINDS, "AircraftOnGround")


def flights_during_outages(spark: SparkSession, source: str) -> DataFrame:
    """Return the flights that departed while the aircraft was out of service for maintenance."""
    extracts = Extracts(spark, source)
    is_grounding = col("kind").isin(*GROUNDING_KINDS) & rules.has_positive_duration()
    outages = extracts.read("maintenance_events").filter(is_grounding)
    flights = filter_within_periods(
        extracts.read("flights").select("flight_id", REGISTRATION, "actual_departure"),
        "actual_departure",
        outages.withColumn("end_time", rules.event_end()),
        [REGISTRATION],
        "start_time",
        "end_time",
    )
    return flights.select(
        "flight_id",
        REGISTRATION,
        "actual_departure",
        col("open_periods").alias("open_events"),
        col("open_until").alias("released_at"),
    )


def merged_outage_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge overlapping outages into periods and report the time a naive sum would double-count."""
    events = (
        Extracts(spark, source)
        .read("maintenance_events")
        .filter(rules.has_positive_duration())
    )
    outages = events.select(
        REGISTRATION,
        col("start_time").alias("period_start"),
        rules.event_end().alias("period_end"),
        lit(1).alias("event_count"),
        "duration_seconds",
    )
    bounds = ("period_start", "period_end")
    periods = merge_periods(
        outages, [REGISTRATION], *bounds, ["event_count", "duration_seconds"]
    )
    period_seconds = elapsed(*bounds).cast("long")
    return periods.select(
        REGISTRATION,
        *bounds,
        "event_count",
        period_seconds.alias("period_seconds"),
        (col("duration_seconds") - period_seconds).alias("double_counted_seconds"),
    )


def aircraft_availability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of each month during which each aircraft was available.

    Every month with a flight, report or event has a row, with availability 1 if it had no outage.
    Overlapping outages are counted once, so unlike days in service, the result is never negative.
    """
    daily_outages = split_at_midnight(
        merged_outage_periods(spark, source), "period_start", "period_end"
    )
    active_months = compute_monthly_activity(
        Star.derived(Extracts(spark, source)), FACTS
    ).select(*AIRCRAFT_MONTH_KEYS)
    combined = union_all(
        [
            active_months,
            daily_outages.withColumn("month_id", dates.month_id("piece_date")),
        ]
    )
    downtime = combined.groupBy(*AIRCRAFT_MONTH_KEYS).agg(
        sum_in_units("piece_length", DAY).alias("days_out")
    )
    return downtime.withColumn(
        "availability", 1 - col("days_out") / dates.days_in_month()
    )


def reconcile_downtime(
    spark: SparkSession, source: str, tolerance_hours: int = 1
) -> DataFrame:
    """Compare the ground time booked by operations with that recorded by maintenance."""
    extracts = Extracts(spark, source)
    slots = extracts.read("maintenance_slots").filter(
        rules.scheduled_duration() > seconds_to_interval(0)
    )
    events = extracts.read("maintenance_events").filter(
        col("kind").isin(*BOOKED_KINDS) & rules.has_positive_duration()
    )
    downtime_cube = drill_across(
        Cube.of(
            slots,
            _downtime_group_columns("scheduled_departure", col("programmed")),
            {"booked": F.sum(seconds(rules.scheduled_duration()))},
        ),
        Cube.of(
            events,
            _downtime_group_columns("start_time", rules.is_scheduled()),
            {"recorded": F.sum("duration_seconds")},
        ),
    )
    booked = col("booked")
    recorded = col("recorded")
    status_conditions = {
        "only_booked": recorded.isNull(),
        "only_recorded": booked.isNull(),
        "agree": F.abs(booked - recorded) <= tolerance_hours * HOUR,
        "differ": lit(True),
    }
    return downtime_cube.cells.select(
        *downtime_cube.dimensions,
        safe_ratio(zero_if_null(booked), lit(HOUR)).alias("booked_hours"),
        safe_ratio(zero_if_null(recorded), lit(HOUR)).alias("recorded_hours"),
        first_matching_label(status_conditions).alias("verdict"),
    )


def link_attachments(spark: SparkSession, source: str) -> DataFrame:
    """Left join maintenance events to their attachments, marking events with none as unmatched."""
    extracts = Extracts(spark, source)
    join_key = rules.event_id().alias("maintenance_id")
    events = extracts.read("maintenance_events").select(
        join_key, REGISTRATION, "kind", "start_time"
    )
    attachments = extracts.read("attachments").select(join_key, "file_id")
    return skew_left_join(events, attachments, "maintenance_id").select(
        *events.columns, "matched", "file_id"
    )


def _downtime_group_columns(start_col: str, is_scheduled: Column) -> dict[str, Column]:
    return {
        REGISTRATION: col(REGISTRATION),
        "month_id": dates.month_id(start_col),
        "is_scheduled": is_scheduled,
    }
