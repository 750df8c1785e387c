"""Ingestion of aircraft master data from CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from fleetmart.functions.columns import alias_columns
from fleetmart.model.dimensions import AIRCRAFT_ATTRIBUTES, REGISTRATION
from fleetmart.operators.constraints import REJECT_REASON, accepted, flag_rejects
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.sets import union_all
from fleetmart.operators.versions import merge_by_priority
from fleetmart.plans.fleet.master_data import MERGED_AIRCRAFT, aggregate_master_records
from fleetmart.sources import fleet_files
from fleetmart.sources.warehouse import Warehouse

LOOKUP_LINES = "lookup_lines"
MASTER_LINES = "master_lines"
DELIVERED_ATTRIBUTES = ("serial_number", *AIRCRAFT_ATTRIBUTES)


def load_aircraft_from_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the aircraft dimension from a directory of CSV files.

    Each attribute takes its latest value, ordered by file name and then by line. If the
    manufacturer master files agree on a serial number, they override model and manufacturer.
    Aircraft missing either attribute are quarantined. The raw lines are also written to
    ``fleet_files``, so ``output`` can serve as a source for the other master-data jobs.
    """
    pattern = f"{fleet_files.LOOKUP_FILE_PATTERN}|{fleet_files.MASTER_FILE_PATTERN}"
    sorted_lines = fleet_files.read_lines(spark, source, pattern).orderBy(
        "file_name", "line_id"
    )
    with Warehouse(spark, output).update() as update:
        numbered_lines = sorted_lines.withColumn(
            "line_id", monotonically_increasing_id()
        )
        update.replace("fleet_files", numbered_lines)
        lines = update.read("fleet_files")
        lookups = fleet_files.parse_lookups(lines)
        masters = fleet_files.parse_masters(lines)
        update.replace_all({LOOKUP_LINES: lookups, MASTER_LINES: masters})
        aircraft = _build_delivered_aircraft(
            update.read(LOOKUP_LINES), update.read(MASTER_LINES)
        )
        if MERGED_AIRCRAFT in update:
            aircraft = _upsert_aircraft(update.read(MERGED_AIRCRAFT), aircraft)
        update.replace(MERGED_AIRCRAFT, aircraft)
    outcome = (
        when(isnull(REJECT_REASON), "loaded").otherwise("rejected").alias("outcome")
    )
    stored_df = update.read_with_quarantined(MERGED_AIRCRAFT).dropna(
        subset="from_master"
    )
    return stored_df.select(REGISTRATION, *DELIVERED_ATTRIBUTES, "from_master", outcome)


def read_aircraft_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest lookup files of both layouts from a directory of CSV files.

    Invalid lines, and all lines of a file with an unknown header, are quarantined.
    """
    lines = fleet_files.read_lines(spark, source, fleet_files.LOOKUP_FILE_PATTERN)
    stored_df = _ingest_lines(
        spark, output, LOOKUP_LINES, fleet_files.parse_lookups(lines)
    )
    return stored_df.select(
        "file_name", REGISTRATION, "serial_number", "model", "manufacturer"
    )


def read_manufacturer_masters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest manufacturer master CSV files from a directory, quarantining invalid lines."""
    lines = fleet_files.read_lines(spark, source, fleet_files.MASTER_FILE_PATTERN)
    stored_df = _ingest_lines(
        spark, output, MASTER_LINES, fleet_files.parse_masters(lines)
    )
    return stored_df.select("file_name", "manufacturer", "serial_number", "model")


def _ingest_lines(
    spark: SparkSession, output: str | None, table: str, lines: DataFrame
) -> DataFrame:
    warehouse = Warehouse(spark, output)
    with warehouse.update() as update:
        update.replace(table, lines.drop("line_id"))
    return warehouse.read(table)


def _build_delivered_aircraft(
    lookup_lines: DataFrame, master_lines: DataFrame
) -> DataFrame:
    records = merge_by_priority(
        {"files": lookup_lines}, REGISTRATION, DELIVERED_ATTRIBUTES, "line_id"
    )
    masters = aggregate_master_records(master_lines)
    joined_df = lookup_join(records, masters, "serial_number", "left", salt=True)
    from_master = coalesce("is_clear", lit(False))
    resolved_attributes = {
        name: when(from_master, col(f"master.{name}")).otherwise(col(name))
        for name in AIRCRAFT_ATTRIBUTES
    }
    columns = alias_columns(resolved_attributes | {"from_master": from_master})
    reject_conditions = {
        f"missing_{name}": isnull(name) for name in AIRCRAFT_ATTRIBUTES
    }
    return flag_rejects(
        joined_df.select(REGISTRATION, "serial_number", *columns), reject_conditions
    )


def _upsert_aircraft(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming aircraft, dropping file-sourced rows whose new version is rejected."""
    retained_df = existing_df.join(accepted(incoming_df), REGISTRATION, "left_anti")
    if "from_master" in existing_df.columns:
        invalidated_df = retained_df.dropna(subset="from_master").join(
            incoming_df, REGISTRATION, "left_semi"
        )
        retained_df = retained_df.join(invalidated_df, REGISTRATION, "left_anti")
    return union_all([incoming_df, retained_df])
