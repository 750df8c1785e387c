"""Tests for the output, validation and failure recovery of the ingest and load jobs."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart import Warehouse
from fleetmart.model import dimensions
from fleetmart.operators.constraints import ConstraintError
from fleetmart.plans.kpis.reports import yearly_kpi_report, compute_yearly_kpis
from fleetmart.plans.loading import aggregate_warehouse, event_warehouse, ingest, tables
from fleetmart.plans.loading.flight_changes import merge_flight_changes
from fleetmart.sources.extracts import DeliveryError, Extracts
from tests.comparison import assert_same_rows
from tests.rows import (
    sorted_rows,
    change,
    append_source_file,
    event,
    flight,
    make_aircraft_rows,
    report,
    write_source_tables,
)
from tests.stops import stopped_at_publication
from tests.stored import collect_job_ids, unreadable


@pytest.fixture
def source(tmp_path):
    return write_source_tables(
        tmp_path / "in box",
        aircraft_lookup=make_aircraft_rows(("XY-AAA", "Swift"), ("XY-BBB", None)),
        flights=[
            flight(),
            flight(),
            flight("2024-03-05", tail="XY-BBB", kind="flight", delay_code="9A"),
            flight("2024-04-05", tail="XY-ZZZ", delay_code="9A"),
        ],
        maintenance_events=[
            event("2024-01-31 18:00", hours=36),
            event(None, kind="Inspection"),
            event(hours=None),
            event(hours=-1),
        ],
        logbook_orders=[report(), report(by=2, of="CAREP")],
    )


def get_reject_reasons(warehouse, table):
    return [
        reason
        for (reason,) in sorted_rows(warehouse.read_quarantined(table), "reject_reason")
    ]


def test_ingest_quarantines_with_first_reason_and_is_idempotent(spark, source, output):
    first_run_rows = sorted_rows(ingest.ingest_operations(spark, source, output))
    assert (
        sorted_rows(ingest.ingest_operations(spark, source, output)) == first_run_rows
    )
    warehouse = Warehouse(spark, output)
    assert warehouse.read("flights").count() == 2
    assert get_reject_reasons(warehouse, "flights") == ["bad_delay_code", "bad_kind"]


def test_ingest_writes_intervals_trimmed_ids_and_parent_orders(spark, source, output):
    ingest.ingest_maintenance(spark, source, output)
    warehouse = Warehouse(spark, output)
    events = sorted_rows(
        warehouse.read("maintenance_events"), "maintenance_id", "duration"
    )
    assert events == [
        ("MX-1", None),
        ("MX-1", timedelta(hours=-1)),
        ("MX-1", timedelta(hours=36)),
    ]
    assert len(list(warehouse)) == 7 and warehouse.read("work_orders").count() == 1


@pytest.mark.parametrize(
    "whole_delivery", [True, False], ids=["every file", "one file"]
)
@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_ingest_rejects_schema_mismatch(spark, tmp_path, output, fault, whole_delivery):
    path = append_source_file(tmp_path / "in box", "flights", [flight()])
    invalid_table = pq.read_table(path).drop_columns("passengers")
    if fault == "mistyped":
        invalid_table = invalid_table.append_column("passengers", pa.array(["many"]))
    pq.write_table(invalid_table, path)
    for table in ["slots", "maintenance_slots"] + (
        [] if whole_delivery else ["flights"]
    ):
        append_source_file(tmp_path / "in box", table, [flight(passengers=100)])

    with pytest.raises(DeliveryError, match="flights.parquet"):
        ingest.ingest_operations(spark, str(tmp_path / "in box"), output)
    assert not list(Warehouse(spark, output))


def test_schema_validation_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_spark_jobs(num_files):
        source_dir = tmp_path / str(num_files)
        for _ in range(num_files):
            append_source_file(source_dir, "flights", [flight(delay_code=None)])
        return len(
            collect_job_ids(
                spark, lambda: Extracts(spark, str(source_dir)).read_checked("flights")
            )
        )

    assert count_spark_jobs(200) == count_spark_jobs(2)


def test_event_load_resumes_after_crash_without_duplicating_rows(spark, source, output):
    with stopped_at_publication():
        event_warehouse.load_event_warehouse(spark, source, output, run_id="monday")
    assert not list(Warehouse(spark, output))

    event_warehouse.load_event_warehouse(spark, source, output, run_id="monday")

    warehouse = Warehouse(spark, output)
    assert warehouse.unused_folders() == []
    assert sorted_rows(warehouse.read("fact_flight"), "time_id") == [
        (20240228,),
        (20240228,),
        (20240305,),
    ]
    assert get_reject_reasons(warehouse, "fact_flight") == ["unknown_aircraft"]
    assert get_reject_reasons(warehouse, "fact_maintenance") == ["bad_period"] * 3
    assert warehouse.partitions("fact_maintenance") == {"2024-01", "2024-02"}


def test_load_is_not_committed_on_foreign_key_violation(
    spark, source, output, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "event_days", lambda days_df: days_df.filter("month <> 3")
    )
    with pytest.raises(ConstraintError, match="facts to dim_day: 1"):
        event_warehouse.load_event_warehouse(spark, source, output)
    assert not list(Warehouse(spark, output))


def test_aggregate_load_quarantines_invalid_dimension_rows_and_their_facts(
    spark, source, output
):
    aggregate_warehouse.load_aggregate_warehouse(spark, source, output)

    warehouse = Warehouse(spark, output)
    assert get_reject_reasons(warehouse, "aircraft") == ["missing_model"]
    assert get_reject_reasons(warehouse, "people") == ["no_role"]
    assert (
        get_reject_reasons(warehouse, "aircraft_utilization")
        == ["unknown_aircraft"] * 2
    )
    assert get_reject_reasons(warehouse, "logbook_reporting") == ["unknown_person"]
    kpis_df = compute_yearly_kpis(
        warehouse.read("aircraft_utilization"), warehouse.read("logbook_reporting")
    )
    assert_same_rows(kpis_df, yearly_kpi_report(spark, source))
    with pytest.raises(
        ConstraintError, match="key of people: 1"
    ), warehouse.update() as txn:
        txn.append("people", warehouse.read("people"))
        aggregate_warehouse.verify_aggregate_warehouse(txn)


def test_date_range_read_prunes_month_partitions(spark, source, tmp_path, output):
    totals_df = event_warehouse.fact_time_range_read(
        spark, source, output, "2024-02-29", "2024-03-31"
    )
    (april_file,) = tmp_path.glob("warehouse/**/month_id=2024-04/*.parquet")
    # Deliberately corrupt the April partition so that any attempt to read it fails.
    april_file.write_text("not Parquet")
    assert sorted_rows(totals_df) == [(20240305, "AAA", "2024-03", 1, 2)]


def test_undated_events_are_quarantined_with_specific_reasons(spark, source, output):
    tables.fact_maintenance(spark, source, output)
    reasons = get_reject_reasons(Warehouse(spark, output), "undated_events")
    assert reasons == ["missing_duration", "missing_start", "negative_duration"]


def test_calendar_dimension_is_written_for_both_warehouses(spark, source, output):
    day_count = tables.dim_calendar(spark, source, output).count()
    warehouse = Warehouse(spark, output)
    assert (
        warehouse.read("dim_day").count()
        == warehouse.read("days").count()
        == day_count
        == 6
    )
    assert sorted_rows(warehouse.read("months")) == [
        (f"2024-0{month}", 2024) for month in (1, 2, 3, 4)
    ]


def test_merge_is_idempotent_after_crash_and_ignores_stale_changes(
    spark, tmp_path, output
):
    unchanged, updated, deleted = (flight(f"2024-02-0{day}") for day in (1, 2, 3))
    changes = [change(8, "U", updated | {"passengers": 8}), change(9, "D", deleted)]
    stale_changes = [
        change(1, "U", updated | {"passengers": 1}),
        change(2, "I", deleted),
    ]
    flights = [unchanged, unchanged, updated, updated, deleted]
    source = write_source_tables(
        tmp_path / "new", flights=flights, flight_changes=changes
    )
    with stopped_at_publication(2):
        merge_flight_changes(spark, source, output)

    for source_dir in (
        source,
        source,
        write_source_tables(tmp_path / "old", flight_changes=stale_changes),
    ):
        merged_df = merge_flight_changes(spark, source_dir, output)
        assert sorted_rows(merged_df, "passengers", "last_change_id") == [
            (None, None),
            (None, None),
            (8, 8),
        ]


def test_merge_reads_only_candidate_month_partitions(spark, tmp_path, output):
    jan_flight = flight("2024-01-05")
    feb_flight = flight("2024-02-05")
    malformed_id_flight = flight("2024-03-05", flight_id="not an id")
    source = write_source_tables(
        tmp_path / "raw", flights=[jan_flight, feb_flight, malformed_id_flight]
    )
    merge_flight_changes(spark, source, output)
    rescheduled = flight("2024-05-05", flight_id=feb_flight["flight_id"])

    with unreadable(output, "current_flights/**/month_id=2024-01/*.parquet"):
        deletes = [change(2, "D", feb_flight), change(3, "D", malformed_id_flight)]
        for changes in ([change(1, "U", rescheduled)], deletes):
            append_source_file(source, "flight_changes", changes)
            merge_flight_changes(spark, source, output)
    with unreadable(output, "current_flights/**/*.parquet"):
        merged_df = merge_flight_changes(spark, source, output)

    assert sorted_rows(merged_df, "flight_id") == [(jan_flight["flight_id"],)]
