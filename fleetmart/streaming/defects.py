"""Detect repeated failures of the same subsystem on the same aircraft."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetmart.functions import dates, rules
from fleetmart.functions.durations import DAY, seconds_to_interval
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.periods import merge_periods
from fleetmart.session import cut_lineage, run_concurrently
from fleetmart.sources.compaction import compact_if_fragmented
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.layouts import BY_MONTH
from fleetmart.sources.warehouse import Transaction, Warehouse, partitions_of
from fleetmart.streaming.feed import process_available

FAILURES = "subsystem_failures"
EPISODES = "defect_episodes"
SUBSYSTEM_KEYS = [REGISTRATION, "subsystem"]
FAILURE_KEYS = [*SUBSYSTEM_KEYS, "start_time"]


def stream_repeat_defects(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 1000,
    quiet_days: int = 15,
) -> DataFrame:
    """Sessionize subsystem failures into episodes, using ``quiet_days`` as the session gap.

    A late-arriving failure may extend an episode or merge two. Single-failure episodes are stored,
    since a later row may turn them into a repeat defect, but they are not returned.
    """
    events = Extracts(spark, source).stream("maintenance_events", files_per_batch)
    failures = events.filter(rules.is_unscheduled()).select(FAILURE_KEYS).dropna()
    warehouse = Warehouse(spark, output)
    process_available(
        failures, warehouse, EPISODES, partial(add_failures, quiet_days=quiet_days)
    )
    compact_if_fragmented(warehouse, FAILURES, BY_MONTH)
    return warehouse.read(EPISODES).filter(col("failure_count") > 1).drop("month_id")


def add_failures(update: Transaction, failures: DataFrame, quiet_days: int) -> None:
    """Deduplicate failures against those already stored and merge the new ones into episodes.

    An episode is open from its first failure until ``quiet_days`` after its last, and is
    partitioned by the month in which it closes. Episodes that closed before the batch's earliest
    month cannot be affected by the batch.
    """
    failures_with_month = failures.withColumn("month_id", dates.month_id("start_time"))
    batch_months = partitions_of(failures_with_month, "month_id")
    new_failures = failures_with_month.distinct()
    if FAILURES in update:
        new_failures = new_failures.join(
            update.read(FAILURES, batch_months), FAILURE_KEYS, "left_anti"
        )
    new_failures = cut_lineage(new_failures)
    episodes = new_failures.select(
        *SUBSYSTEM_KEYS,
        col("start_time").alias("first_failure"),
        col("start_time").alias("last_failure"),
        lit(1).cast("long").alias("failure_count"),
    )
    affected_months = set()
    if EPISODES in update and batch_months:
        affected_months = {
            month for month in update.partitions(EPISODES) if month >= min(batch_months)
        }
        episodes = episodes.unionByName(
            update.read(EPISODES, affected_months).drop("month_id")
        )
    merged_episodes = _merge_episodes(episodes, quiet_days)
    run_concurrently(
        update.spark,
        lambda: update.append(FAILURES, new_failures, BY_MONTH),
        lambda: update.replace_partitions(
            EPISODES, merged_episodes, BY_MONTH, affected_months
        ),
    )


def _merge_episodes(episodes: DataFrame, quiet_days: int) -> DataFrame:
    session_gap = seconds_to_interval(quiet_days * DAY)
    open_periods = episodes.withColumn("closes", col("last_failure") + session_gap)
    merged = merge_periods(
        open_periods, SUBSYSTEM_KEYS, "first_failure", "closes", ["failure_count"]
    )
    return merged.select(
        *SUBSYSTEM_KEYS,
        "first_failure",
        (col("closes") - session_gap).alias("last_failure"),
        "failure_count",
        dates.month_id("closes").alias("month_id"),
    )
