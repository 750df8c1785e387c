"""Constraint checks on the source tables. Each check returns the violations it finds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    substring,
    when,
)

from fleetmart.functions import dates, rules
from fleetmart.functions.columns import alias_columns, zero_if_null
from fleetmart.functions.text import ascii_lower
from fleetmart.model import dimensions
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators import constraints
from fleetmart.operators.sets import union_table_hierarchy, union_all, union_with_label
from fleetmart.plans.quality import conformance
from fleetmart.sources import schemas
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Warehouse

# Maps each table to its best row identifier and the columns that loads and joins require.
REQUIRED_COLUMNS = {
    "aircraft_lookup": (
        "line_no",
        ["aircraft_reg_code", "aircraft_model", "manufacturer"],
    ),
    "maintenance_events": (
        "maintenance_id",
        ["maintenance_id", "start_time", "duration_seconds"],
    ),
    "logbook_orders": ("work_order_id", ["work_order_id"]),
    "forecasted_orders": ("work_order_id", ["work_order_id"]),
    "flights": ("flight_id", ["cancelled"]),
}

# Maps each foreign key column to the child tables that contain it.
REFERRING_TABLES = {
    REGISTRATION: [
        "flights",
        "maintenance_events",
        "logbook_orders",
        "forecasted_orders",
    ],
    "flight_id": ["interruptions"],
    "work_package_id": ["logbook_orders", "forecasted_orders"],
    "maintenance_id": ["attachments"],
}

# Start position (1-based) and length of each hyphen-separated field in a flight ID.
FLIGHT_ID_FIELDS = {
    "date": (1, 6),
    "origin": (8, 3),
    "destination": (12, 3),
    "number": (16, 4),
    "registration": (21, 6),
}


def quality_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run all constraint checks, write their violations, and count the invalid values per check."""
    checks = (
        check_not_null,
        check_primary_keys,
        check_foreign_keys,
        check_domains,
        check_formats,
        audit_flight_ids,
    )
    extracts = Extracts(spark, source)
    missing_count = col("missing_count")
    missing_events_df = check_inherited_events(spark, source).filter(missing_count > 0)
    utilization_df = conformance.conform_utilization(spark, source)
    violations = {
        **{check.__name__: check(spark, source) for check in checks},
        "check_inherited_events": missing_events_df.select(
            "month_id", missing_count.alias("row_count")
        ),
        "conform_event_warehouse": conformance.find_event_type_violations(extracts),
        "conform_utilization": utilization_df.dropna(subset=constraints.REJECT_REASON),
        "conform_remaining_tables": conformance.find_remaining_violations(extracts),
    }
    warehouse = Warehouse(spark, output)
    with warehouse.update() as update:
        # Rename the reject reason column, or the write would quarantine the violations themselves.
        rename_args = constraints.REJECT_REASON, "problem"
        update.replace_all(
            {
                name: violations[name].withColumnRenamed(*rename_args)
                for name in violations
            }
        )
    return union_with_label(
        {name: _count_violations(warehouse.read(name)) for name in violations},
        "check_name",
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find rows with nulls in the columns that loads and joins require."""
    extracts = Extracts(spark, source)
    violations = {}
    for table, (id_col, required_cols) in REQUIRED_COLUMNS.items():
        registration_col = (
            "aircraft_reg_code" if table == "aircraft_lookup" else REGISTRATION
        )
        context_cols = {
            REGISTRATION: registration_col,
            "row_ref": col(id_col).cast("string"),
        }
        violations[table] = constraints.find_null_values(
            extracts.read(table), required_cols, context_cols
        )
    return union_with_label(violations)


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate primary key values."""
    extracts = Extracts(spark, source)
    slot_key = concat(
        REGISTRATION, lit("|"), dates.format_timestamp("scheduled_departure")
    )
    primary_keys = {
        "aircraft": (extracts.read("aircraft_lookup"), col("aircraft_reg_code")),
        "flight": (extracts.read("flights"), col("flight_id")),
        "event": (extracts.read("maintenance_events"), rules.event_id()),
        "package": (extracts.read("work_packages"), col("work_package_id")),
        "file": (extracts.read("attachments"), ascii_lower("file_id")),
        "order": (extracts.all_work_orders(), col("work_order_id")),
        "maintenance_slot": (extracts.read("maintenance_slots"), slot_key),
    }
    key_dfs = {
        name: df.select(key.cast("string").alias("key_value"))
        for name, (df, key) in primary_keys.items()
    }
    return constraints.find_primary_key_violations(
        union_with_label(key_dfs, "key_name"), ["key_name", "key_value"]
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values with no matching aircraft, flight, work package or event."""
    extracts = Extracts(spark, source)
    parent_dfs = {
        REGISTRATION: dimensions.clean_aircraft_lookup(
            extracts.read("aircraft_lookup")
        ),
        "flight_id": extracts.read("flights"),
        "work_package_id": extracts.read("work_packages"),
        "maintenance_id": extracts.read("maintenance_events"),
    }
    violations = []
    for column, child_tables in REFERRING_TABLES.items():
        key = (rules.event_id() if column == "maintenance_id" else col(column)).alias(
            "key"
        )
        child_keys_df = union_with_label(
            {table: extracts.read(table).select(key) for table in child_tables}
        )
        orphans_df = constraints.find_foreign_key_violations(
            child_keys_df, parent_dfs[column].select(key), ["key"], by=["table_name"]
        )
        detail_cols = {
            "column_name": lit(column),
            "missing_value": col("key").cast("string"),
        }
        violations.append(
            orphans_df.select("table_name", *alias_columns(detail_cols), "row_count")
        )
    return union_all(violations)


def check_inherited_events(spark: SparkSession, source: str) -> DataFrame:
    """Count, per month, the interruptions that are missing from or differ in the events extract.

    Interruptions are a subtype of events, and days out of service are computed from events only,
    so each missing interruption is downtime that the KPIs omit or misstate. Extra duplicates of an
    interruption that has a matching event lose no data and are counted as ``surplus_copies``.
    """
    extracts = Extracts(spark, source)
    tables = {
        table: extracts.read(table) for table in ("maintenance_events", "interruptions")
    }
    events_df = union_table_hierarchy(tables, list(schemas.EVENT_COLUMNS))
    grouped_events = events_df.withColumn("maintenance_id", rules.event_id()).groupBy(
        *schemas.EVENT_COLUMNS
    )
    counts_df = grouped_events.agg(
        *[count_if(col("table_name") == name).alias(name) for name in tables]
    )
    interruption_count = col("interruptions")
    event_count = col("maintenance_events")
    surplus_count = greatest(interruption_count - event_count, lit(0))
    return (
        counts_df.filter(interruption_count > 0)
        .groupBy(dates.month_id("start_time").alias("month_id"))
        .agg(
            F.sum(interruption_count).alias("row_count"),
            F.sum(when(event_count == 0, interruption_count).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum(when(event_count > 0, surplus_count).otherwise(0)).alias(
                "surplus_copies"
            ),
        )
    )


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Find values outside the domains allowed by the source systems."""
    extracts = Extracts(spark, source)
    violations = {
        table: constraints.find_domain_violations(extracts.read(table), domains)
        for table, domains in schemas.DOMAINS.items()
    }
    return union_with_label(violations)


def check_formats(spark: SparkSession, source: str) -> DataFrame:
    """Find malformed delay codes and attachment UUIDs."""
    extracts = Extracts(spark, source)
    violations = {}
    for table, formats in schemas.FORMATS.items():
        context_cols = {
            "row_ref": "maintenance_id" if table == "attachments" else "flight_id"
        }
        violations[table] = constraints.find_format_violations(
            extracts.read(table), formats, context_cols
        )
    return union_with_label(violations)


def audit_flight_ids(spark: SparkSession, source: str) -> DataFrame:
    """Validate the five fields of each flight ID against the flight's columns or expected format.

    Fields are extracted by position because the registration itself contains a hyphen.
    """
    null_string = lit(None).cast("string")
    expected = {
        "date": dates.format_ddmmyy("scheduled_departure"),
        "origin": col("departure_airport"),
        "destination": col("arrival_airport"),
        "registration": col(REGISTRATION),
    }
    like_pattern = "-".join("_" * length for _, length in FLIGHT_ID_FIELDS.values())
    is_well_formed = col("flight_id").like(like_pattern)
    checks = [
        (
            ~is_well_formed,
            _flight_id_violation_columns("layout", null_string, null_string),
        )
    ]
    for field, substring_args in FLIGHT_ID_FIELDS.items():
        actual = substring("flight_id", *substring_args)
        if field in expected:
            is_invalid = actual != expected[field]
        else:
            is_invalid = constraints.is_malformed(actual, schemas.FLIGHT_NUMBER_PATTERN)
        detail_cols = _flight_id_violation_columns(
            field, actual, expected.get(field, null_string)
        )
        checks.append((is_invalid & is_well_formed, detail_cols))
    return constraints.find_violations(Extracts(spark, source).read("flights"), checks)


def _count_violations(violations_df: DataFrame) -> DataFrame:
    """Count violations and invalid values, weighting the latter by ``row_count`` if present."""
    value_count = col("row_count") if "row_count" in violations_df.columns else lit(1)
    return violations_df.agg(
        count("*").alias("findings"),
        zero_if_null(F.sum(value_count)).alias("bad_values"),
    )


def _flight_id_violation_columns(
    problem: str, actual: Column, expected: Column
) -> dict[str, Column]:
    flight_cols = {"flight_id": col("flight_id"), REGISTRATION: col(REGISTRATION)}
    return flight_cols | {
        "problem": lit(problem),
        "found": actual,
        "expected": expected,
    }
