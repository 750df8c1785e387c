"""Join the interruption and flight streams, regardless of which side arrives first."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, to_date

from fleetmart.functions import rules
from fleetmart.model.flight_ids import ID_DAY, with_id_day
from fleetmart.operators.sets import union_all
from fleetmart.session import cut_lineage, map_concurrently, run_concurrently
from fleetmart.sources.compaction import compact_if_fragmented
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import (
    TableLayout,
    Transaction,
    Warehouse,
    partitions_of,
)
from fleetmart.streaming.feed import process_available

SEEN_INTERRUPTIONS = "seen_interruptions"
SEEN_FLIGHTS = "seen_flights"
LINKS = "interruption_links"
BY_ID_DAY = TableLayout(ID_DAY)
LINK_COLUMNS = ("maintenance_id", "flight_id", "kind", "scheduled_departure")
# The two source systems may assign different dates to a departure near midnight.
DAY_OFFSETS = [-1, 0, 1]


def stream_interruption_links(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Store each matching interruption-flight pair exactly once, as soon as both have arrived."""
    extracts = Extracts(spark, source)
    interruptions = extracts.stream("interruptions", files_per_batch).select(
        "flight_id", rules.event_id().alias("maintenance_id"), "kind", "departure_date"
    )
    flights = extracts.stream("flights", files_per_batch).select(
        "flight_id", "scheduled_departure"
    )
    warehouse = Warehouse(spark, output)
    process_available(
        with_id_day(union_all([interruptions, flights])),
        warehouse,
        LINKS,
        link_arrivals,
    )
    for table in (SEEN_INTERRUPTIONS, SEEN_FLIGHTS, LINKS):
        compact_if_fragmented(warehouse, table, BY_ID_DAY)
    return warehouse.read(LINKS).select(*LINK_COLUMNS)


def link_arrivals(update: Transaction, arrivals: DataFrame) -> None:
    """Store both sides of a batch and join each to the matching day partitions of the other.

    Every action on ``arrivals`` scans all files in the batch, regardless of filters. Each side is
    therefore extracted, deduplicated and materialized once, then reused by all later steps.
    """

    def read_or_empty(table: str, days: set[str], template_df: DataFrame) -> DataFrame:
        return update.read(table, days) if table in update else template_df.limit(0)

    is_flight = col("scheduled_departure").isNotNull()
    interruptions = arrivals.filter(~is_flight).drop("scheduled_departure").distinct()
    flights = (
        arrivals.select("flight_id", "scheduled_departure", ID_DAY).dropna().distinct()
    )
    interruptions, flights = map_concurrently(
        update.spark, cut_lineage, [interruptions, flights]
    )

    interruption_days = partitions_of(interruptions, ID_DAY)
    existing_flights = read_or_empty(
        SEEN_FLIGHTS, interruption_days, flights
    ).distinct()
    flight_days = update.append(SEEN_FLIGHTS, flights, BY_ID_DAY)
    existing_interruptions = read_or_empty(
        SEEN_INTERRUPTIONS, flight_days, interruptions
    )
    all_interruptions = union_all([interruptions, existing_interruptions]).distinct()

    links = union_all(
        [
            _match_interruptions_to_flights(all_interruptions, flights),
            _match_interruptions_to_flights(interruptions, existing_flights),
        ]
    )
    existing_links = read_or_empty(LINKS, interruption_days | flight_days, links)
    new_rows_by_table = {
        SEEN_INTERRUPTIONS: interruptions,
        LINKS: links.subtract(existing_links),
    }
    append_tasks = [
        partial(update.append, table, df, BY_ID_DAY)
        for table, df in new_rows_by_table.items()
    ]
    run_concurrently(update.spark, *append_tasks)


def _match_interruptions_to_flights(
    interruptions: DataFrame, flights: DataFrame
) -> DataFrame:
    """Join on flight ID and departure date, within ``DAY_OFFSETS``.

    Both inputs must be deduplicated to avoid join fan-out.
    """
    candidate_days = array(
        *[date_add("departure_date", offset) for offset in DAY_OFFSETS]
    )
    interruptions_with_day = interruptions.withColumn("day", explode(candidate_days))
    flights_with_day = flights.drop(ID_DAY).withColumn(
        "day", to_date("scheduled_departure")
    )
    return interruptions_with_day.join(flights_with_day, ["flight_id", "day"]).select(
        *LINK_COLUMNS, ID_DAY
    )
