"""Schemas, allowed values and string formats declared by the source systems."""

from fleetmart.functions import rules

# Column names and Spark types. A child table extends the columns of its parent.
SLOT_COLUMNS = {
    "aircraft_registration": "string",
    "scheduled_departure": "timestamp_ntz",
    "scheduled_arrival": "timestamp_ntz",
    "kind": "string",
}
FLIGHT_COLUMNS = SLOT_COLUMNS | {
    "flight_id": "string",
    "departure_airport": "string",
    "arrival_airport": "string",
    "actual_departure": "timestamp_ntz",
    "actual_arrival": "timestamp_ntz",
    "cancelled": "boolean",
    "delay_code": "string",
    "passengers": "smallint",
    "cabin_crew": "smallint",
    "flight_crew": "smallint",
}
EVENT_COLUMNS = {
    "maintenance_id": "string",
    "aircraft_registration": "string",
    "airport": "string",
    "subsystem": "string",
    "start_time": "timestamp_ntz",
    "duration_seconds": "bigint",
    "kind": "string",
}
WORK_ORDER_COLUMNS = {
    "work_order_id": "bigint",
    "aircraft_registration": "string",
    "execution_date": "date",
    "execution_place": "string",
    "work_package_id": "bigint",
    "kind": "string",
}
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp_ntz",
}
LOAD_TIME_COLUMNS = {"loaded_at": "timestamp_ntz"}

TABLE_COLUMNS = {
    "slots": SLOT_COLUMNS,
    "flights": FLIGHT_COLUMNS | LOAD_TIME_COLUMNS,
    "flight_changes": CHANGE_COLUMNS | FLIGHT_COLUMNS,
    "maintenance_slots": SLOT_COLUMNS | {"programmed": "boolean"},
    "maintenance_events": EVENT_COLUMNS | LOAD_TIME_COLUMNS,
    "interruptions": {
        **EVENT_COLUMNS,
        "flight_id": "string",
        "departure_date": "date",
        "delay_code": "string",
    },
    "attachments": {"file_id": "string", "maintenance_id": "string"},
    "work_packages": {
        "work_package_id": "bigint",
        "execution_date": "date",
        "execution_place": "string",
    },
    "forecasted_orders": {
        **WORK_ORDER_COLUMNS,
        "deadline": "date",
        "planned": "date",
        "frequency": "smallint",
        "frequency_units": "string",
        "forecasted_man_hours": "smallint",
    },
    "logbook_orders": {
        **WORK_ORDER_COLUMNS,
        "reporteur_class": "string",
        "reporteur_id": "bigint",
        "reporting_date": "date",
        "due": "date",
        "is_deferred": "boolean",
        "mel": "string",
        **LOAD_TIME_COLUMNS,
    },
    "aircraft_lookup": {
        "line_no": "bigint",
        "aircraft_reg_code": "string",
        "manufacturer_serial_number": "string",
        "aircraft_model": "string",
        "manufacturer": "string",
    },
    "fleet_files": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
}

OPERATIONS_TABLES = ("flights", "slots", "maintenance_slots")
WORK_ORDER_TABLES = ("forecasted_orders", "logbook_orders")
MAINTENANCE_TABLES = (
    "maintenance_events",
    "interruptions",
    "attachments",
    "work_packages",
    *WORK_ORDER_TABLES,
)

# Enum types from the source systems, which arrive as plain strings.
SLOT_KINDS = ("Flight", "Maintenance", "Buffer", "Spare")
EVENT_KINDS = (*rules.UNSCHEDULED_KINDS, *rules.SCHEDULED_KINDS)
ORDER_KINDS = ("Forecast", "TechnicalLogBook")
FREQUENCY_UNITS = ("Flights", "Days", "Miles")
REPORT_CLASSES = (rules.PILOT_REPORT, rules.MAINTENANCE_REPORT)
MEL_CATEGORIES = ("A", "B", "C", "D")

DOMAINS = {
    "flights": {"kind": SLOT_KINDS},
    "slots": {"kind": SLOT_KINDS},
    "maintenance_slots": {"kind": SLOT_KINDS},
    "maintenance_events": {"kind": EVENT_KINDS},
    "interruptions": {"kind": EVENT_KINDS},
    "forecasted_orders": {"kind": ORDER_KINDS, "frequency_units": FREQUENCY_UNITS},
    "logbook_orders": {
        "kind": ORDER_KINDS,
        "reporteur_class": REPORT_CLASSES,
        "mel": MEL_CATEGORIES,
    },
}

# Regular expressions that must match the entire value.
DELAY_CODE_PATTERN = "[0-9]{2}"
FLIGHT_NUMBER_PATTERN = "[0-9]{4}"
UUID_PATTERN = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

FORMATS = {
    "flights": {"delay_code": DELAY_CODE_PATTERN},
    "interruptions": {"delay_code": DELAY_CODE_PATTERN},
    "attachments": {"file_id": UUID_PATTERN},
}


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of a source table as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )
