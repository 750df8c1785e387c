"""Ingest source extracts as typed tables, quarantining rows that violate their schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import any_of
from fleetmart.functions.durations import seconds_to_interval
from fleetmart.operators.constraints import (
    REJECT_REASON,
    is_malformed,
    is_out_of_domain,
    flag_rejects,
)
from fleetmart.operators.sets import union_all, union_with_label
from fleetmart.session import map_concurrently
from fleetmart.sources import layouts, schemas
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Transaction, Warehouse


def ingest_operations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the flight-operations extracts and count rows per table, month and outcome.

    Each extract is a full snapshot that overwrites its table, so reruns are idempotent.
    """
    ingested = _ingest(spark, source, output, schemas.OPERATIONS_TABLES)
    return ingested.groupBy("table_name", "month_id", _outcome_column()).agg(
        count("*").alias("row_count"),
        F.min("scheduled_departure").alias("first_departure"),
        F.max("scheduled_departure").alias("last_departure"),
    )


def ingest_maintenance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the maintenance extracts and count rows per table and outcome.

    Durations are converted to intervals and padding is stripped from ids. Accepted work orders
    of both kinds are also written to their parent table, ``work_orders``.
    """
    ingested = _ingest(spark, source, output, schemas.MAINTENANCE_TABLES)
    return ingested.groupBy("table_name", _outcome_column()).agg(
        count("*").alias("row_count"),
        F.sum(col("duration").cast("long")).alias("total_seconds"),
    )


def ingest_aircraft_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the manually maintained aircraft lookup, quarantining rows without a registration.

    Once all three ingests have run, ``output`` can be the source for both warehouse loads.
    """
    ingested = _ingest(spark, source, output, ["aircraft_lookup"])
    return ingested.groupBy(_outcome_column()).agg(
        count("*").alias("row_count"),
        count_distinct("aircraft_reg_code").alias("aircraft_count"),
    )


def ingest_extracts(
    update: Transaction, extracts: Extracts, tables: Sequence[str]
) -> list[str]:
    """Validate and write the named extracts, and return the names of the tables written.

    Every table is checked before any is written, so one invalid extract fails the whole batch.
    """
    batch = zip(tables, map_concurrently(update.spark, extracts.read_checked, tables))
    validated = {table: _validate_table(table, df) for table, df in batch}
    update.replace_all(
        validated, dict.fromkeys(schemas.OPERATIONS_TABLES, layouts.SLOTS)
    )
    if not set(schemas.WORK_ORDER_TABLES) <= set(tables):
        return list(tables)
    orders = union_all(update.read(table) for table in schemas.WORK_ORDER_TABLES)
    update.replace("work_orders", orders.select(*schemas.WORK_ORDER_COLUMNS))
    return [*tables, "work_orders"]


def with_departure_month(slots: DataFrame) -> DataFrame:
    """Add the ``month_id`` partition column, derived from the scheduled departure."""
    return slots.withColumn("month_id", dates.month_id("scheduled_departure"))


def slot_reject_conditions(table: str) -> dict[str, Column]:
    """Map each reject reason for a flight-operations table to its condition."""
    conditions = {"bad_kind": is_out_of_domain("kind", schemas.SLOT_KINDS)}
    if table == "flights":
        conditions["bad_delay_code"] = is_malformed(
            "delay_code", schemas.DELAY_CODE_PATTERN
        )
    return conditions


def _ingest(
    spark: SparkSession, source: str, output: str | None, tables: Sequence[str]
) -> DataFrame:
    with Warehouse(spark, output).update() as update:
        written_tables = ingest_extracts(update, Extracts(spark, source), tables)
    return union_with_label(
        {table: update.read_with_quarantined(table) for table in written_tables}
    )


def _validate_table(table: str, df: DataFrame) -> DataFrame:
    if table in schemas.OPERATIONS_TABLES:
        return flag_rejects(with_departure_month(df), slot_reject_conditions(table))
    if table in schemas.MAINTENANCE_TABLES:
        return _validate_maintenance(table, df)
    return flag_rejects(df, {"no_registration": isnull("aircraft_reg_code")})


def _validate_maintenance(table: str, df: DataFrame) -> DataFrame:
    domains = schemas.DOMAINS.get(table, {})
    conditions = {
        "bad_value": any_of(
            is_out_of_domain(name, allowed) for name, allowed in domains.items()
        )
    }
    if table == "attachments":
        conditions["bad_uuid"] = is_malformed("file_id", schemas.UUID_PATTERN)
    if "maintenance_id" in df.columns:
        df = df.withColumn("maintenance_id", rules.event_id())
    if "duration_seconds" in df.columns:
        df = df.withColumnRenamed("duration_seconds", "duration")
        df = df.withColumn("duration", seconds_to_interval("duration"))
    return flag_rejects(df, conditions)


def _outcome_column() -> Column:
    return coalesce(REJECT_REASON, lit("accepted")).alias("outcome")
