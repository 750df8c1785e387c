"""Tests that refreshes rewrite only changed partitions, match a full rebuild and recover from crashes."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetmart import Warehouse
from fleetmart.plans.kpis.activity import fleet_kpis
from fleetmart.plans.kpis.reports import monthly_kpi_report
from fleetmart.plans.loading import flight_changes
from fleetmart.plans.loading.flight_changes import merge_flight_changes
from fleetmart.plans.summaries import build, incremental, refresh
from fleetmart.sources.warehouse import Transaction
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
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

FLEET = make_aircraft_rows(("XY-AAA", "Swift"))
FLIGHTS = [flight(f"2024-0{month}-15") for month in (1, 2, 3, 4)]


def test_failed_rebuild_preserves_old_summaries_and_retry_replaces_them(
    spark, tmp_path, output
):
    old_source = write_source_tables(
        tmp_path / "old", aircraft_lookup=FLEET, flights=FLIGHTS
    )
    new_source = write_source_tables(
        tmp_path / "new", aircraft_lookup=FLEET, flights=FLIGHTS[:1]
    )
    append_source_file(old_source, "logbook_orders", [report(of="MAREP")])
    totals_before = sorted_rows(refresh.refresh_complete(spark, old_source, output))
    with stopped_at_publication():
        refresh.refresh_complete(spark, new_source, output, run_id="tuesday")
    assert (
        sorted_rows(refresh.compute_control_totals(Warehouse(spark, output)))
        == totals_before
    )

    totals_after = sorted_rows(
        refresh.refresh_complete(spark, new_source, output, run_id="tuesday")
    )

    assert (totals_before, totals_after) == (
        [("XY-AAA", 4, 4, 4, 1, 1)],
        [("XY-AAA", 1, 1, 1, 0, 0)],
    )


def test_daily_refresh_rewrites_only_affected_partitions(spark, tmp_path, output):
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS)
    incremental.refresh_daily_incremental(spark, source, output)
    files_before = files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE)
    rescheduled = flight("2024-03-20", flight_id=FLIGHTS[1]["flight_id"])
    unknown_flight = flight("2024-01-20")
    append_source_file(
        source,
        "flight_changes",
        [change(1, "U", rescheduled), change(2, "D", unknown_flight)],
    )
    with stopped_at_publication():
        incremental.refresh_daily_incremental(spark, source, output)

    daily_df = incremental.refresh_daily_incremental(spark, source, output)

    days = [f"{day:%m-%d}" for (day,) in sorted_rows(daily_df, "flight_date")]
    assert days == ["01-15", "03-15", "03-20", "04-15"]
    files_after = files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE)
    assert (
        unchanged_partitions(files_before, files_after) == ["2024-01", "2024-04"]
        and "2024-02" not in files_after
    )


def test_partition_lookup_skips_months_already_known_to_change(
    spark, tmp_path, output, monkeypatch
):
    mismatched_id_flight = flight("2024-02-01", flight_id="310124-late")
    changes = [
        change(1, "D", mismatched_id_flight),
        change(2, "U", FLIGHTS[2]),
        change(3, "D", FLIGHTS[3]),
    ]
    flights = [*FLIGHTS, mismatched_id_flight]
    source = write_source_tables(
        tmp_path, aircraft_lookup=FLEET, flights=flights, flight_changes=changes
    )
    original_partitions_of = flight_changes.partitions_of
    scanned_files = set()

    def spy_partitions_of(df, column):
        scanned_files.update(
            file for file in df.inputFiles() if "/current_flights/" in file
        )
        return original_partitions_of(df, column)

    monkeypatch.setattr(flight_changes, "partitions_of", spy_partitions_of)
    assert incremental.refresh_daily_incremental(spark, source, output).count() == 3
    assert {file.split("/")[-2] for file in scanned_files} == {
        "month_id=2024-01",
        "month_id=2024-04",
    }


def test_invalid_ids_and_duplicates_rewrite_only_their_partitions(
    spark, tmp_path, output
):
    def refresh_with_changes(*changes):
        files_before = files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE)
        append_source_file(source, "flight_changes", list(changes) * 2)
        daily_df = incremental.refresh_daily_incremental(spark, source, output)
        unchanged = unchanged_partitions(
            files_before, files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE)
        )
        cycles = sum(count for (count,) in sorted_rows(daily_df, "total_operations"))
        return [int(month[5:]) for month in unchanged], cycles

    malformed_id_flight = flight("2024-01-20", flight_id="not an id")
    rescheduled = flight("2024-02-20", flight_id="not an id")
    null_id_flight = FLIGHTS[3] | {"flight_id": None}
    flights = [*FLIGHTS, malformed_id_flight, malformed_id_flight, null_id_flight]
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=flights)
    incremental.refresh_daily_incremental(spark, source, output)

    assert refresh_with_changes(change(1, "U", rescheduled)) == ([3, 4], 6)
    assert refresh_with_changes(change(2, "D", malformed_id_flight)) == ([1, 3, 4], 5)
    assert refresh_with_changes(
        change(3, "D", malformed_id_flight), change(4, "U", null_id_flight)
    ) == ([1, 2, 3, 4], 5)


def test_daily_refresh_includes_separately_merged_changes(spark, tmp_path, output):
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS)
    incremental.refresh_daily_incremental(spark, source, output)
    append_source_file(source, "flight_changes", [change(1, "D", FLIGHTS[0])])
    merge_flight_changes(spark, source, output)
    assert incremental.refresh_daily_incremental(spark, source, output).count() == 3


def test_lookup_change_or_missing_change_log_triggers_full_rebuild(
    spark, tmp_path, output
):
    changes = [change(1, "U", FLIGHTS[0] | {"cancelled": True})]
    source = write_source_tables(
        tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS, flight_changes=changes
    )
    incremental.refresh_daily_incremental(spark, source, output)
    append_source_file(
        source,
        "aircraft_lookup",
        [FLEET[0] | {"line_no": 2, "aircraft_model": "Heron"}],
    )

    daily_df = incremental.refresh_daily_incremental(spark, source, output)

    assert sorted_rows(daily_df, "model") == [("Heron",)] * 4
    for missing_or_empty in (
        str(tmp_path / "no log"),
        write_source_tables(tmp_path / "empty"),
    ):
        files_before = files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE)
        daily_df = incremental.refresh_daily_incremental(
            spark, source, output, missing_or_empty
        )
        assert (
            unchanged_partitions(
                files_before,
                files_by_partition(spark, output, build.DAILY_SUMMARY_TABLE),
            )
            == []
        )
        assert sorted_rows(daily_df, "cn") == [(0,), (0,), (0,), (1,)]


def test_full_and_incremental_refreshes_alternate_without_data_loss(
    spark, tmp_path, output
):
    other_tables = {
        "aircraft_lookup": FLEET,
        "logbook_orders": [report("2024-03-01", of="MAREP")],
    }
    source = write_source_tables(tmp_path / "raw", flights=FLIGHTS[:3], **other_tables)
    delayed = flight("2024-02-15", late=30)
    inserted = flight("2024-02-20")
    monthly_kpi_report(spark, source, output)
    append_source_file(
        source, "flight_changes", [change(1, "D", FLIGHTS[0]), change(2, "U", delayed)]
    )
    incremental.refresh_all_summaries(spark, source, output)
    append_source_file(source, "flights", FLIGHTS[3:])
    refresh.refresh_complete(spark, source, output)
    files_before = files_by_partition(spark, output, build.MONTHLY_SUMMARY_TABLE)
    append_source_file(source, "flight_changes", [change(3, "I", inserted)])
    with stopped_at_publication(published=True):
        incremental.refresh_all_summaries(spark, source, output)

    with unreadable(output, "current_flights/**/*.parquet"):
        result_df = incremental.refresh_all_summaries(spark, source, output)

    assert sorted_rows(result_df.drop("aircraft_registration")) == [
        ("2024-02", 2, 2, 50, 4),
        ("2024-03", 1, 1, 100, 4),
        ("2024-04", 1, 1, 100, 4),
    ]
    files_after = files_by_partition(spark, output, build.MONTHLY_SUMMARY_TABLE)
    assert unchanged_partitions(files_before, files_after) == ["2024-03", "2024-04"]
    rebuild_source = write_source_tables(
        tmp_path / "all", flights=[delayed, inserted, *FLIGHTS[2:]], **other_tables
    )
    assert_same_rows(
        fleet_kpis(spark, source, warehouse=output), fleet_kpis(spark, rebuild_source)
    )
    assert sorted_rows(
        Warehouse(spark, output).read(build.MONTHLY_REPORT), "tdr"
    ) == sorted_rows(result_df, "tdr")


def test_refresh_reuses_materialized_aggregates(spark, tmp_path, output, monkeypatch):
    changes = [change(1, "I", flight("2024-02-20"))]
    source = write_source_tables(
        tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS, flight_changes=changes
    )
    expected_scans = {
        "aircraft_lookup": 1,
        "maintenance_events": 1,
        "logbook_orders": 3,
        build.DAILY_SUMMARY_TABLE: 2,
    }
    original_write = Transaction._write
    scanned_tables = []

    def spy_write(txn, table, df, layout):
        scanned_tables.extend(
            name for name in expected_scans if f"/{name}" in " ".join(df.inputFiles())
        )
        return original_write(txn, table, df, layout)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    incremental.refresh_all_summaries(spark, source, output)
    assert Counter(scanned_tables) == expected_scans


def test_reused_aggregates_match_rebuild_with_nulls_duplicates_and_emptied_months(
    spark, tmp_path, output
):
    registrations = ("XY-AAA", "XY-BBB", "XY-CCC", "XY-DDD", "XY-ZZZ")
    other_tables = {
        "aircraft_lookup": make_aircraft_rows(
            *zip(registrations, ("Swift", None, "Kite", "Kite"))
        ),
        "logbook_orders": [
            report(of="MAREP", place=None, tail=registration)
            for registration in registrations
        ]
        * 2,
        "maintenance_events": [event("2024-03-10", hours=0), event(None)],
    }
    unchanged = [
        FLIGHTS[3],
        FLIGHTS[3],
        flight(tail="XY-BBB", late=None, cancelled=None),
    ]
    deleted = [*FLIGHTS[:3], flight(tail="XY-CCC")]
    inserted = flight(tail="XY-DDD")
    changes = [change(change_id, "D", row) for change_id, row in enumerate(deleted)] + [
        change(9, "I", inserted)
    ]
    source = write_source_tables(
        tmp_path / "raw",
        flights=unchanged + deleted * 2,
        flight_changes=changes,
        **other_tables,
    )
    rebuild_source = write_source_tables(
        tmp_path / "all", flights=[*unchanged, inserted], **other_tables
    )

    incremental.refresh_all_summaries(spark, source, output)

    warehouse = Warehouse(spark, output)
    monthly_df = warehouse.read(build.MONTHLY_SUMMARY_TABLE).drop("month_id")
    assert_same_rows(monthly_df, build.monthly_summary(spark, rebuild_source))
    assert_same_rows(
        warehouse.read(build.AIRPORT_SUMMARY_TABLE),
        build.marep_rate_summary(spark, rebuild_source),
    )
    assert_same_rows(
        fleet_kpis(spark, source, warehouse=output), fleet_kpis(spark, rebuild_source)
    )


def test_refresh_includes_new_reports_in_rewritten_months(spark, tmp_path, output):
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS[1:2])
    incremental.refresh_all_summaries(spark, source, output)
    append_source_file(source, "logbook_orders", [report()])
    append_source_file(source, "flight_changes", [change(1, "I", flight())])

    incremental.refresh_all_summaries(spark, source, output)

    monthly_df = Warehouse(spark, output).read(build.MONTHLY_SUMMARY_TABLE)
    assert sorted_rows(monthly_df, "total_operations", "total_logbook_count") == [
        (2, 1)
    ]


def test_late_row_refresh_rejects_warehouse_managed_by_other_refreshes(
    spark, tmp_path, output
):
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS)
    build.daily_summary(spark, source, output)
    with pytest.raises(ValueError, match="kept by refreshes"):
        incremental.refresh_monthly_late_rows(spark, source, output)
    assert Warehouse(spark, output).version == 1


def test_new_files_are_processed_regardless_of_load_time_and_mtime(
    spark, tmp_path, output
):
    source = write_source_tables(tmp_path, aircraft_lookup=FLEET, flights=FLIGHTS[1:2])
    incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=())
    append_source_file(source, "flights", FLIGHTS[1:2])
    os.utime(append_source_file(source, "flights", FLIGHTS[:1]), (10**9, 10**9))
    append_source_file(
        source,
        "aircraft_lookup",
        [FLEET[0] | {"line_no": 2, "aircraft_model": "Heron"}],
    )

    incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=())

    monthly_df = (
        Warehouse(spark, output).read(build.MONTHLY_SUMMARY_TABLE).drop("month_id")
    )
    assert sorted_rows(monthly_df, "model", "total_operations") == [
        ("Heron", 1),
        ("Heron", 2),
    ]
    assert_same_rows(monthly_df, build.monthly_summary(spark, source))


def test_late_arriving_aircraft_backfills_earlier_months(spark, tmp_path, output):
    source = write_source_tables(tmp_path, flights=FLIGHTS)
    assert (
        incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=()).count()
        == 0
    )
    append_source_file(source, "aircraft_lookup", FLEET)
    assert (
        incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=()).count()
        == 4
    )


def test_late_arriving_outage_is_applied_once_to_affected_months(
    spark, tmp_path, output
):
    source = write_source_tables(
        tmp_path,
        aircraft_lookup=FLEET,
        flights=FLIGHTS,
        maintenance_events=[event("2024-02-10")],
    )
    incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=())
    files_before = files_by_partition(spark, output, build.MONTHLY_SUMMARY_TABLE)
    late_event = event("2024-01-31", hours=24 * 31, loaded_at=at("2024-07-01"))
    append_source_file(source, "maintenance_events", [late_event])

    for published in (False, True):
        with stopped_at_publication(published=published):
            incremental.refresh_monthly_late_rows(spark, source, output, cutoffs=())
    incremental.refresh_monthly_late_rows(spark, source, output)

    assert unchanged_partitions(
        files_before, files_by_partition(spark, output, build.MONTHLY_SUMMARY_TABLE)
    ) == ["2024-04"]
    monthly_df = (
        Warehouse(spark, output).read(build.MONTHLY_SUMMARY_TABLE).drop("month_id")
    )
    assert_same_rows(monthly_df, build.monthly_summary(spark, source))


def test_task_count_scales_with_flight_file_count(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    # A high open cost makes Spark treat each tiny file as a large one when packing files into tasks.
    session.conf.set("spark.sql.files.openCostInBytes", "32m")
    flights = [flight(f"2024-01-1{day}") for day in range(4)]
    changes = [change(1, "D", flights[0])]
    source = write_source_tables(
        tmp_path, aircraft_lookup=FLEET, flight_changes=changes
    )
    for row in flights:
        append_source_file(source, "flights", [row])

    daily_df = incremental.refresh_daily_incremental(session, source, output)

    assert sorted_rows(daily_df, "total_operations") == [(1,)] * 3
    assert len(files_by_partition(spark, output, "current_flights")["2024-01"]) == 3


@pytest.mark.parametrize("rebuilt", [False, True])
def test_merge_without_broadcast_distributes_flights_across_tasks(
    spark, tmp_path, output, rebuilt
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    flights = [flight("2024-01-15", flight_id=f"150124-{i}") for i in range(3000)]
    changes = [change(1, "D", flights[0])]
    source = write_source_tables(
        tmp_path, aircraft_lookup=FLEET, flights=flights, flight_changes=changes
    )

    daily_df = incremental.refresh_daily_incremental(session, source, output)
    if rebuilt:
        daily_df = incremental.refresh_daily_incremental(
            session, source, output, f"{source}/no log"
        )

    files = files_by_partition(spark, output, "current_flights")["2024-01"]
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert (
        sorted_rows(daily_df, "total_operations") == [(sum(row_counts),)] == [(2999,)]
    )
    assert max(row_counts) < len(flights) / 3
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
