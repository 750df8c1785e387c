"""Builders for small test inputs. All aircraft, airports and people in the tests are fictional."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fleetmart.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def flight(
    departure="2024-02-28 08:00", *, late=0.0, hours=2.0, tail="XY-AAA", **overrides
) -> dict:
    """Build a flight row delayed ``late`` minutes and lasting ``hours``; None yields null actual times."""
    scheduled = at(departure)
    departed_at = None if late is None else scheduled + timedelta(minutes=late)
    return {
        "aircraft_registration": tail,
        "scheduled_departure": scheduled,
        "scheduled_arrival": scheduled + timedelta(hours=2),
        "kind": "Flight",
        "flight_id": f"{scheduled:%d%m%y}-AAA-BBB-{scheduled:%H%M}-{tail}",
        "departure_airport": "AAA",
        "arrival_airport": "BBB",
        "actual_departure": departed_at,
        "actual_arrival": (
            None
            if departed_at is None or hours is None
            else departed_at + timedelta(hours=hours)
        ),
        "cancelled": False,
        "loaded_at": scheduled + timedelta(hours=6),
    } | overrides


def change(change_id: int, change_kind: str, row: dict) -> dict:
    """Build a change log (CDC) record for the flight ``row``."""
    metadata = {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": at("2024-08-01"),
    }
    return metadata | row


def event(
    start="2024-02-10", *, hours=1.0, kind="Maintenance", tail="XY-AAA", **overrides
) -> dict:
    """Build a maintenance event row with a duration of ``hours``."""
    return {
        "maintenance_id": "MX-1".ljust(30),
        "aircraft_registration": tail,
        "airport": "AAA",
        "subsystem": "2100",
        "start_time": start and at(start),
        "duration_seconds": None if hours is None else int(hours * 3600),
        "kind": kind,
        "loaded_at": at(start or "2024-02-10"),
    } | overrides


def report(
    day="2024-02-28", *, by=1, of="PIREP", place="AAA", tail="XY-AAA", **overrides
) -> dict:
    """Build a logbook order row with reporter class ``of`` and reporter ID ``by``."""
    return {
        "work_order_id": 1,
        "aircraft_registration": tail,
        "execution_place": place,
        "kind": "TechnicalLogBook",
        "reporteur_class": of,
        "reporteur_id": by,
        "reporting_date": date.fromisoformat(day),
        "loaded_at": at(day),
    } | overrides


def make_aircraft_rows(*aircraft: tuple[str, str | None]) -> list[dict]:
    """Build one aircraft lookup row per (registration, model) pair."""
    return [
        {
            "line_no": line_no,
            "aircraft_reg_code": registration,
            "manufacturer_serial_number": f"MSN {line_no}",
            "aircraft_model": model,
            "manufacturer": "Maker",
        }
        for line_no, (registration, model) in enumerate(aircraft, 1)
    ]


def append_source_file(source_dir: Path | str, table: str, rows: list[dict]) -> Path:
    """Append ``rows`` to a source table as one Parquet file. Missing columns are written as null."""
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in schemas.TABLE_COLUMNS[table].items()
        }
    )
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return path


def write_source_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to ``source_dir``. Omitted tables are written empty."""
    for table in schemas.TABLE_COLUMNS:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def make_df(spark: SparkSession, column_names: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with space-separated ``column_names`` and types inferred from ``rows``."""
    table = pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def sorted_rows(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples (nulls first) for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
