"""Validate and cast tables against the narrower column types of a relational target schema."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from fleetmart.functions.columns import any_of
from fleetmart.model import dimensions, facts
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators import constraints
from fleetmart.operators.constraints import (
    REJECT_REASON,
    accepted,
    cast_to_declared_types,
    find_type_violations,
)
from fleetmart.operators.sets import union_all, union_with_label
from fleetmart.plans.loading.tables import fact_aircraft_utilization
from fleetmart.sources import schemas
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.warehouse import Warehouse

# Column types declared by the event and aggregate warehouses.
FLIGHT_TYPES = {
    REGISTRATION: "char(6)",
    "airport_id": "char(3)",
    "flight_hours": "decimal(5,2)",
    "delay_duration": "decimal(5,2)",
}
AIRCRAFT_TYPES = {
    REGISTRATION: "char(6)",
    "model": "varchar(15)",
    "manufacturer": "varchar(10)",
}
UTILIZATION_TYPES = {
    "scheduled_out_of_service": "decimal(2,0)",
    "unscheduled_out_of_service": "decimal(2,0)",
    "flight_hours": "decimal(2,0)",
    "flight_cycles": "decimal(2,0)",
    "delays": "decimal(2,0)",
    "delayed_minutes": "decimal(3,0)",
    "cancellations": "decimal(2,0)",
}


class ColumnSpec(NamedTuple):
    """SQL type, nullability and allowed values of a column in the target schema."""

    sql_type: str
    required: bool = True
    allowed: Sequence[str] = ()

    def is_broken(self, col_name: str) -> Column:
        """Return a condition that is true when the value in ``col_name`` violates this spec."""
        conditions = [constraints.violates_type(col_name, self.sql_type)]
        if self.required:
            conditions.append(isnull(col_name))
        if self.allowed:
            conditions.append(constraints.is_out_of_domain(col_name, self.allowed))
        return any_of(conditions)


EVENT_COLUMNS = {
    REGISTRATION: ColumnSpec("char(6)"),
    "time_id": ColumnSpec("int"),
    "airport_id": ColumnSpec("char(3)", required=False),
}
REMAINING_TABLES = {
    "logbook": {
        **EVENT_COLUMNS,
        "reporteur_id": ColumnSpec("smallint"),
        "reporteur_class": ColumnSpec("char(5)", allowed=schemas.REPORT_CLASSES),
    },
    "maintenance": {
        **EVENT_COLUMNS,
        "scheduled": ColumnSpec("char(1)", required=False, allowed=("0", "1")),
        "dos": ColumnSpec("decimal(5,2)", required=False),
    },
    "people": {
        "person_id": ColumnSpec("char(6)"),
        "airport": ColumnSpec("char(3)", required=False),
        "role": ColumnSpec("char(1)", allowed=("P", "M")),
    },
    "logbook_reporting": {
        REGISTRATION: ColumnSpec("char(6)"),
        "month_id": ColumnSpec("char(7)"),
        "person_id": ColumnSpec("char(6)"),
        "counter": ColumnSpec("decimal(2,0)"),
    },
}


def conform_event_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the flights and aircraft that fit their declared types and return the violations."""
    extracts = Extracts(spark, source)
    flights_df, aircraft_df = _build_flights_and_aircraft(extracts)
    with Warehouse(spark, output).update() as update:
        update.replace_all(
            {
                "conformed_flight": accepted(
                    cast_to_declared_types(flights_df.drop("flight_id"), FLIGHT_TYPES)
                ),
                "conformed_aircraft": accepted(
                    cast_to_declared_types(aircraft_df, AIRCRAFT_TYPES)
                ),
            }
        )
    return find_event_type_violations(extracts)


def find_event_type_violations(extracts: Extracts) -> DataFrame:
    """Return each flight or aircraft value that violates its declared type."""
    flights_df, aircraft_df = _build_flights_and_aircraft(extracts)
    return union_with_label(
        {
            "flight": find_type_violations(
                flights_df, FLIGHT_TYPES, {"row_ref": "flight_id"}
            ),
            "aircraft": find_type_violations(
                aircraft_df, AIRCRAFT_TYPES, {"row_ref": REGISTRATION}
            ),
        }
    )


def conform_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Cast the utilization measures to whole-number decimals and flag rows that overflow."""
    return cast_to_declared_types(
        fact_aircraft_utilization(spark, source), UTILIZATION_TYPES
    )


def conform_remaining_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Conform the logbook, maintenance, people and reporting tables to their target schemas.

    Valid rows are cast and written to ``conformed_<table>``. Invalid rows are quarantined unchanged
    under ``misfit_<table>``, with the first failing column as the reject reason. Returns the row
    count for each invalid value, plus the valid row count under the column name ``*``.
    """
    tables = _build_remaining_tables(Extracts(spark, source))
    output_dfs = {}
    for table, column_specs in REMAINING_TABLES.items():
        flagged_df = constraints.flag_rejects(
            tables[table], _violation_conditions(table)
        )
        sql_types = {name: spec.sql_type for name, spec in column_specs.items()}
        output_dfs[f"conformed_{table}"] = accepted(
            cast_to_declared_types(flagged_df, sql_types)
        )
        output_dfs[f"misfit_{table}"] = flagged_df.dropna(subset=REJECT_REASON)
    with Warehouse(spark, output).update() as update:
        update.replace_all(output_dfs)
    count_cols = lit("*").alias("column_name"), count("*").alias("row_count")
    valid_count_dfs = {
        table: update.read(f"conformed_{table}").agg(*count_cols) for table in tables
    }
    rejected_dfs = {
        table: update.read_quarantined(f"misfit_{table}") for table in tables
    }
    return union_all(
        [_find_invalid_values(rejected_dfs), union_with_label(valid_count_dfs)]
    )


def find_remaining_violations(extracts: Extracts) -> DataFrame:
    """Return the invalid values reported by ``conform_remaining_tables`` without writing tables."""
    return _find_invalid_values(_build_remaining_tables(extracts))


def _build_flights_and_aircraft(extracts: Extracts) -> tuple[DataFrame, DataFrame]:
    flights_df = facts.flight_fact(extracts.read("flights"), keep=["flight_id"])
    return flights_df, dimensions.aircraft_dimension(extracts.read("aircraft_lookup"))


def _build_remaining_tables(extracts: Extracts) -> dict[str, DataFrame]:
    orders_df = extracts.read("logbook_orders")
    logbook_df = facts.logbook_fact(orders_df)
    string_casts = {"person_id": col("person_id").cast("string")}
    tables = {
        "logbook": logbook_df,
        "maintenance": facts.maintenance_fact(extracts.read("maintenance_events")),
        "people": dimensions.people_dimension(orders_df).withColumns(string_casts),
        "logbook_reporting": facts.reporting_fact(logbook_df).withColumns(string_casts),
    }
    return {table: df.select(*REMAINING_TABLES[table]) for table, df in tables.items()}


def _violation_conditions(table: str) -> dict[str, Column]:
    return {
        name: spec.is_broken(name) for name, spec in REMAINING_TABLES[table].items()
    }


def _find_invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {
            table: constraints.bad_values(df, _violation_conditions(table))
            for table, df in tables.items()
        }
    )
