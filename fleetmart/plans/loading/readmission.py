"""Reprocess quarantined facts in the event warehouse for late-arriving aircraft dimension rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, nullif

from fleetmart.model.dimensions import REGISTRATION, find_changed_aircraft
from fleetmart.operators.constraints import REJECT_REASON
from fleetmart.operators.joins import semi_join
from fleetmart.operators.sets import union_with_label
from fleetmart.plans.fleet.master_data import merge_lookup_files
from fleetmart.plans.loading import event_warehouse
from fleetmart.plans.loading.event_warehouse import READMITTED, UNKNOWN_AIRCRAFT
from fleetmart.plans.summaries import build
from fleetmart.session import map_concurrently
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.layouts import EVENT_FACT
from fleetmart.sources.star import AIRCRAFT, FACT_TABLES, Star
from fleetmart.sources.tallies import increment_counters, lookup_counter
from fleetmart.sources.warehouse import Snapshot, Transaction, Warehouse, partitions_of

REPORT_KEYS = ("fact_name", "month_id")


def readmit_quarantined_facts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge lookup files into the aircraft dimension and release quarantined rows that now match.

    The first run loads the warehouse and its summaries. Later runs read only ``fleet_files``
    from ``source``. The released rows, new days and summaries of the affected months are
    committed in one transaction, so no row is lost or duplicated. Events without a valid period
    stay quarantined. Returns the number of rows initially loaded, released and still awaiting
    their aircraft, per fact and month.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    if any(table not in warehouse for table in (AIRCRAFT, *build.ALL_SUMMARIES)):
        with warehouse.update() as update:
            update.claim(build.DAILY_SUMMARY_TABLE, build.BATCH_REFRESH_WRITER)
            if AIRCRAFT not in update:
                event_warehouse.load_events(update, extracts)
            build.write_summaries(update, Star.stored(update), build.ALL_SUMMARIES)
    with warehouse.update() as update:
        update.claim(build.DAILY_SUMMARY_TABLE, build.BATCH_REFRESH_WRITER)
        merge_lookup_files(update, AIRCRAFT, extracts.read("fleet_files"))
        changed_aircraft = find_changed_aircraft(
            update.read(AIRCRAFT), warehouse.read(AIRCRAFT)
        )
        affected_totals = semi_join(
            update.read(build.MONTHLY_TOTALS), changed_aircraft, REGISTRATION
        )
        months = _reprocess_quarantined(update) | partitions_of(
            affected_totals, "month_id"
        )
        build.write_summaries(update, Star.stored(update), build.ALL_SUMMARIES, months)
    return _build_reprocessing_report(warehouse)


def _reprocess_quarantined(update: Transaction) -> set[str]:
    """Revalidate quarantined rows in the months where some now pass, and return those months."""
    aircraft = update.read(AIRCRAFT)
    quarantined = {
        fact: update.read_quarantined(table) for fact, table in FACT_TABLES.items()
    }
    orphans = union_with_label(quarantined, "fact_name").filter(
        col(REJECT_REASON) == UNKNOWN_AIRCRAFT
    )
    matched = semi_join(
        orphans.groupBy(*REPORT_KEYS, REGISTRATION).count(), aircraft, REGISTRATION
    )
    counts = {
        row[:-1]: row[-1]
        for row in matched.groupBy(*REPORT_KEYS).sum("count").collect()
    }
    months = {month for _, month in counts}

    def revalidate(table: str) -> None:
        other_reason = nullif(REJECT_REASON, lit(UNKNOWN_AIRCRAFT))
        df = update.read_quarantined(table, months).withColumn(
            REJECT_REASON, other_reason
        )
        validated = event_warehouse.validate_fact(df, aircraft)
        update.replace_quarantined(table, validated, EVENT_FACT, months)

    if months:
        map_concurrently(
            update.spark, revalidate, {FACT_TABLES[fact] for fact, _ in counts}
        )
        event_warehouse.write_days_and_verify(update, months)
        increment_counters(update, READMITTED, counts)
    return months


def _build_reprocessing_report(snapshot: Snapshot) -> DataFrame:
    reason = col(REJECT_REASON)
    is_valid_or_orphan = reason.isNull() | (reason == UNKNOWN_AIRCRAFT)
    fact_rows = event_warehouse.read_facts_with_quarantined(snapshot).filter(
        is_valid_or_orphan
    )
    readmitted_count = lookup_counter(snapshot, READMITTED, *REPORT_KEYS)
    return fact_rows.groupBy(*REPORT_KEYS).agg(
        (count_if(reason.isNull()) - readmitted_count).alias("first_load_rows"),
        readmitted_count.alias("readmitted_rows"),
        count(reason).alias("waiting_rows"),
    )
