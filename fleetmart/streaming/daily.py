"""Incrementally update the daily summary from the flight stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions import dates
from fleetmart.model import dimensions, facts, summaries
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.model.measures import combine_totals, flight_totals
from fleetmart.plans.summaries.build import (
    DAILY_SUMMARY_TABLE,
    SUMMARIZED_AIRCRAFT,
    has_aircraft_changed,
)
from fleetmart.session import cut_lineage, run_concurrently
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import (
    TableLayout,
    Transaction,
    Warehouse,
    partitions_of,
)
from fleetmart.streaming.feed import process_available

DAY_TOTALS = "flight_day_totals"
BY_DAY = TableLayout("day_id")
STREAM_WRITER = "the flight stream"


def stream_daily_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Merge new flights into the stored daily summary, no matter how late they arrive.

    Daily totals are stored for every registration, even those missing from the aircraft dimension.
    When the dimension changes, the summary is recomputed from these totals, so it always matches
    a full rebuild.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    aircraft = dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))
    if has_aircraft_changed(aircraft, warehouse):
        with warehouse.update() as update:
            _refresh_aircraft_attributes(update, aircraft)
    flight_fact = facts.detailed_flight_fact(
        extracts.stream("flights", files_per_batch)
    )
    process_available(flight_fact, warehouse, DAILY_SUMMARY_TABLE, add_flights)
    return summaries.key_by_flight_date(warehouse.read(DAILY_SUMMARY_TABLE))


def add_flights(update: Transaction, flight: DataFrame) -> None:
    """Upsert the days in a batch. All measures are additive, so earlier flights are not reread."""
    update.claim(DAILY_SUMMARY_TABLE, STREAM_WRITER)
    group_keys = (REGISTRATION, "time_id")
    days = partitions_of(_with_day_id(flight), BY_DAY.partition)
    existing_totals = [update.read(DAY_TOTALS, days)] if DAY_TOTALS in update else []
    totals = cut_lineage(
        _with_day_id(
            combine_totals(
                [flight_totals(flight, *group_keys), *existing_totals], *group_keys
            )
        )
    )
    run_concurrently(
        update.spark,
        partial(update.replace_partitions, DAY_TOTALS, totals, BY_DAY, days),
        partial(
            update.replace_partitions,
            DAILY_SUMMARY_TABLE,
            _build_daily_summary(update, totals),
            BY_DAY,
            days,
        ),
    )


def _refresh_aircraft_attributes(update: Transaction, aircraft: DataFrame) -> None:
    update.claim(DAILY_SUMMARY_TABLE, STREAM_WRITER)
    update.replace(SUMMARIZED_AIRCRAFT, aircraft)
    if DAY_TOTALS in update:
        update.replace(
            DAILY_SUMMARY_TABLE,
            _build_daily_summary(update, update.read(DAY_TOTALS)),
            BY_DAY,
        )


def _build_daily_summary(update: Transaction, totals: DataFrame) -> DataFrame:
    return summaries.build_daily_summary_rows(
        totals, update.read(SUMMARIZED_AIRCRAFT), BY_DAY.partition
    )


def _with_day_id(df: DataFrame) -> DataFrame:
    return df.withColumn(BY_DAY.partition, dates.time_id_to_date().cast("string"))
