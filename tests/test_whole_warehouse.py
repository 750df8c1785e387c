"""Integration tests for dependent jobs that share one warehouse."""

from pathlib import Path

import pytest

from fleetmart import Warehouse
from fleetmart.plans.end_to_end import run_warehouse_end_to_end
from fleetmart.plans.kpis.activity import fleet_kpis
from fleetmart.plans.kpis.dispatch import kpi_dispatch_reliability
from fleetmart.plans.kpis.reports import yearly_kpi_report
from fleetmart.plans.loading import ingest
from fleetmart.plans.loading.aggregate_warehouse import load_aggregate_warehouse
from fleetmart.plans.loading.event_warehouse import load_event_warehouse
from fleetmart.plans.loading.readmission import readmit_quarantined_facts
from fleetmart.plans.loading.reconciliation import reconcile_warehouses
from fleetmart.plans.summaries.build import monthly_summary
from fleetmart.plans.summaries.incremental import refresh_all_summaries
from fleetmart.plans.summaries.refresh import refresh_complete
from fleetmart.sources.layouts import EVENT_FACT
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
from tests.stored import files_by_partition, unreadable, unchanged_partitions

FEBRUARY = flight("2024-02-05", hours=14)
MARCH = flight("2024-03-05", hours=15.5)


@pytest.fixture
def source(tmp_path):
    """Write two valid flights, a valid outage and report, and one row per rejection case."""
    unknown_aircraft = {"tail": "XY-ZZZ"}
    return write_source_tables(
        tmp_path / "raw",
        aircraft_lookup=make_aircraft_rows(("XY-AAA", "Swift")),
        flights=[
            FEBRUARY,
            MARCH,
            flight(delay_code="9A"),
            flight("2024-04-05", **unknown_aircraft),
        ],
        maintenance_events=[
            event(hours=24),
            event(hours=48, kind="Inspection"),
            event("2024-04-30", hours=48, **unknown_aircraft),
            event("2024-04-02", hours=-1, **unknown_aircraft),
        ],
        logbook_orders=[report(), report(mel="E"), report("2024-04-05", tail="XY-YYY")],
    )


def test_only_ingest_jobs_read_raw_extracts(spark, source, output):
    for job in (
        ingest.ingest_operations,
        ingest.ingest_maintenance,
        ingest.ingest_aircraft_lookup,
    ):
        job(spark, source, output)

    with unreadable(source, "*/*.parquet"):
        for job in (load_event_warehouse, load_aggregate_warehouse):
            job(spark, output, output)
        with unreadable(output, "flights/**/*.parquet"):
            assert sorted_rows(refresh_complete(spark, output, output)) == [
                ("XY-AAA", 2, 2, 2, 1, 0)
            ]
            assert sorted_rows(
                yearly_kpi_report(spark, output), "adis", "du", "rrc"
            ) == [(59, 0.5, 50)]
        with unreadable(output, "*/*/*/month_id=2024-02/*.parquet"):
            march_df = kpi_dispatch_reliability(spark, output, first_month="2024-03")
            assert sorted_rows(march_df, "month_id", "cycles") == [("2024-03", 1)]
        with unreadable(output, "fact_flight/*/*/month_id=2024-02/*.parquet"):
            march_df = monthly_summary(spark, output, output, first_month="2024-03")
            assert sorted_rows(march_df, "month", "flight_hours") == [(3, 15.5)]


def test_end_to_end_job_runs_all_stages_and_changes_propagate_downstream(
    spark, source, output
):
    with stopped_at_publication():
        run_warehouse_end_to_end(spark, source, output, run_id="monday")

    assert sorted_rows(
        run_warehouse_end_to_end(spark, source, output, run_id="monday")
    ) == [
        ("XY-AAA", "2024-02", 28, 14, 1, 1, 0.5, 100),
        ("XY-AAA", "2024-03", 31, 15.5, 1, 0, 0.5, 0),
    ]
    assert Warehouse(spark, output).unused_folders() == []

    append_source_file(
        source, "flight_changes", [change(1, "I", flight("2024-03-20", hours=29.5))]
    )
    refresh_all_summaries(spark, output, output, changes=source)

    warehouse = Warehouse(spark, output)
    assert sorted_rows(warehouse.read("monthly_kpi_report"), "flight_hours") == [
        (14,),
        (45,),
    ]
    assert sorted_rows(warehouse.read("yearly_kpi_report"), "du") == [(1,)]
    assert sorted_rows(fleet_kpis(spark, output, by=[], kpis=["flight_hours"])) == [
        (59,)
    ]
    rerun_df = run_warehouse_end_to_end(spark, source, output, first_month="2024-03")
    assert sorted_rows(rerun_df, "month_id", "cycles") == [("2024-03", 2)]


def test_invalid_change_is_quarantined_once_and_can_be_corrected(spark, source, output):
    def apply_changes_and_get_hours(*changes):
        append_source_file(source, "flight_changes", list(changes))
        refresh_all_summaries(spark, output, output, changes=source)
        return sorted_rows(
            Warehouse(spark, output).read("daily_summary"), "flight_hours"
        )

    run_warehouse_end_to_end(spark, source, output)
    invalid_update = change(1, "U", MARCH | {"delay_code": "9A"})
    delete_change = change(2, "D", flight(delay_code="9A"))

    assert apply_changes_and_get_hours(invalid_update, delete_change) == [(14,)]
    assert apply_changes_and_get_hours(
        invalid_update, change(3, "U", flight("2024-03-05", hours=20))
    ) == [(14,), (20,)]
    rejected_df = Warehouse(spark, output).read_quarantined("rejected_flight_changes")
    assert sorted_rows(rejected_df, "change_id", "reject_reason") == [
        (1, "bad_delay_code")
    ]


def test_reconciliation_detects_missing_fact_partition(spark, source, output):
    def reconcile_cycles():
        totals_df = reconcile_warehouses(spark, source, output)
        return sorted_rows(
            totals_df.filter("measure = 'cycles' AND in_sources > 0").drop("measure")
        )

    assert reconcile_cycles() == [
        ("2024-02", 2, 2, 2),
        ("2024-03", 1, 1, 1),
        ("2024-04", 1, 0, 0),
    ]
    with Warehouse(spark, output).update() as update:
        empty_df = update.read("fact_flight", [])
        update.replace_partitions("fact_flight", empty_df, EVENT_FACT, ["2024-03"])
    assert reconcile_cycles()[1] == ("2024-03", 1, 0, 1)


def test_facts_for_late_arriving_aircraft_are_readmitted_exactly_once(
    spark, source, output, tmp_path
):
    def write_aircraft_lookup(*lines):
        numbered_lines = enumerate(["registration,model,manufacturer", *lines])
        rows = [
            {"line_id": n, "file_name": "lookup.csv", "line_text": line}
            for n, line in numbered_lines
        ]
        directory = Path(tmp_path, f"files{len(lines)}")
        append_source_file(directory, "fleet_files", rows)
        return str(directory)

    readmit_quarantined_facts(spark, source, output)
    files_before = files_by_partition(spark, output, "monthly_summary")
    lookup_dir = write_aircraft_lookup("XY-ZZZ,Kite,M")
    with stopped_at_publication():
        readmit_quarantined_facts(spark, lookup_dir, output)

    readmission_counts = sorted_rows(
        readmit_quarantined_facts(spark, lookup_dir, output)
    )

    assert [row for row in readmission_counts if row[1] > "2024-03"] == [
        ("flight", "2024-04", 0, 1, 0),
        ("logbook", "2024-04", 0, 0, 1),
        ("maintenance", "2024-04", 0, 1, 0),
        ("maintenance", "2024-05", 0, 1, 0),
    ]
    files_after = files_by_partition(spark, output, "monthly_summary")
    assert (
        unchanged_partitions(files_before, files_after) == ["2024-02", "2024-03"]
        and len(files_after) == 4
    )

    corrected_lookup_dir = write_aircraft_lookup("XY-ZZZ,Kite,M", "XY-AAA,Heron,M")
    assert (
        sorted_rows(readmit_quarantined_facts(spark, corrected_lookup_dir, output))
        == readmission_counts
    )
    warehouse = Warehouse(spark, output)
    assert sorted_rows(warehouse.read("daily_summary"), "model") == [("Heron",)] * 3 + [
        ("Kite",)
    ]
    assert sorted_rows(
        warehouse.read_quarantined("fact_maintenance"), "reject_reason"
    ) == [("bad_period",)]
    assert {(20240205,), (20240501,)} <= set(
        sorted_rows(warehouse.read("dim_day"), "time_id")
    )
