"""Test streaming jobs against brute-force results, with late data and crashes before and after commit."""

from datetime import date, timedelta

import pytest

from fleetmart.model.flight_ids import with_id_day
from fleetmart.model.summaries import key_by_flight_date
from fleetmart.plans.summaries.build import daily_summary
from fleetmart.streaming.changes import stream_flight_changes
from fleetmart.streaming.daily import stream_daily_summary
from fleetmart.streaming.defects import stream_repeat_defects
from fleetmart.streaming.links import LINKS, link_arrivals, stream_interruption_links
from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    sorted_rows,
    change,
    append_source_file,
    event,
    flight,
    make_df,
    make_aircraft_rows,
    write_source_tables,
)
from tests.stops import stopped_at_publication
from tests.stored import count_rows_read, unreadable

TABLES = generate_edge_case_tables(seed=2)
STREAMING_JOBS = [
    stream_daily_summary,
    stream_flight_changes,
    stream_interruption_links,
    stream_repeat_defects,
]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    """Split each table across three files so that rows arrive out of event-time order."""
    source_dir = tmp_path_factory.mktemp("inbox")
    for table, rows in TABLES.items():
        for part in range(3):
            append_source_file(source_dir, table, rows[part::3])
    return str(source_dir)


def run_with_simulated_crashes(job, spark, source, output):
    """Run a streaming job to completion after two simulated crashes.

    The first occurs after a micro-batch is committed but before Spark checkpoints it.
    The second occurs before a micro-batch is committed.
    """
    for commit_number, published in ((2, True), (1, False)):
        with stopped_at_publication(commit_number, published=published):
            job(spark, source, output, files_per_batch=1)
    return job(spark, source, output, files_per_batch=1)


def test_streaming_daily_summary_matches_batch(spark, inbox, output):
    streamed_df = run_with_simulated_crashes(stream_daily_summary, spark, inbox, output)
    assert_same_rows(streamed_df, key_by_flight_date(daily_summary(spark, inbox)))


def test_late_aircraft_lookup_changes_backfill_all_days(spark, tmp_path, output):
    initial_lookup_row, *new_lookup_rows = make_aircraft_rows(
        ("XY-AAA", "Swift"), ("XY-AAA", "Heron"), ("XY-BBB", "Kite")
    )
    flights = [flight(), flight("2024-01-05"), flight("2024-01-05", tail="XY-BBB")]
    source = write_source_tables(
        tmp_path, aircraft_lookup=[initial_lookup_row], flights=flights
    )
    stream_daily_summary(spark, source, output)
    append_source_file(source, "aircraft_lookup", new_lookup_rows)
    append_source_file(source, "flights", [flight()])

    daily_df = stream_daily_summary(spark, source, output)

    assert sorted_rows(daily_df, "model", "total_operations") == [
        ("Heron", 1),
        ("Heron", 2),
        ("Kite", 1),
    ]
    assert_same_rows(daily_df, key_by_flight_date(daily_summary(spark, source)))


@pytest.mark.parametrize("job", STREAMING_JOBS[:3])
def test_micro_batch_prunes_other_day_partitions_in_same_month(
    spark, tmp_path, output, job
):
    def process_day(day):
        leg = flight(f"2024-02-{day}")
        interruption = event(
            flight_id=leg["flight_id"], departure_date=leg["scheduled_departure"].date()
        )
        changes = [change(day, "U", leg)]
        tables = {
            "flights": [leg],
            "interruptions": [interruption],
            "flight_changes": changes,
        }
        source = write_source_tables(
            tmp_path, aircraft_lookup=make_aircraft_rows(("XY-AAA", "Swift")), **tables
        )
        return job(spark, source, output)

    process_day(10)
    with unreadable(output, "**/*24-02-10/*.parquet"):
        result_df = process_day(11)
    assert result_df.count() == 2


def test_flight_state_matches_latest_change(spark, inbox, output):
    changes = sorted(TABLES["flight_changes"], key=lambda row: row["change_id"])
    latest_by_flight_id = {row["flight_id"]: row for row in changes}

    state_df = run_with_simulated_crashes(stream_flight_changes, spark, inbox, output)

    assert sorted_rows(
        state_df, "flight_id", "last_change_id", "is_deleted", "actual_departure"
    ) == sorted_rows(
        [
            (
                flight_id,
                row["change_id"],
                row["change_kind"] == "D",
                row["actual_departure"],
            )
            for flight_id, row in latest_by_flight_id.items()
        ]
    )


def test_links_are_written_exactly_once_regardless_of_arrival_order(
    spark, inbox, output
):
    expected = {
        (
            interruption["maintenance_id"]
            and interruption["maintenance_id"].rstrip(" "),
            interruption["flight_id"],
            interruption["kind"],
            leg["scheduled_departure"],
        )
        for interruption in TABLES["interruptions"]
        for leg in TABLES["flights"]
        if interruption["flight_id"] == leg["flight_id"]
        and abs(leg["scheduled_departure"].date() - interruption["departure_date"]).days
        <= 1
    }
    links_df = run_with_simulated_crashes(
        stream_interruption_links, spark, inbox, output
    )
    assert expected and sorted_rows(links_df) == sorted_rows(list(expected))


def test_micro_batch_is_scanned_once_per_join_side(spark, tmp_path, warehouse):
    legs = [(f"280224-{i}", None, None, None, at("2024-02-28")) for i in range(50)]
    rows = [*legs, ("280224-7", "MX-1", "Delay", date(2024, 2, 28), None)]
    input_df = make_df(
        spark, "flight_id maintenance_id kind departure_date scheduled_departure", rows
    )
    with_id_day(input_df).coalesce(1).write.parquet(str(tmp_path / "batch"))
    batch_df = spark.read.parquet(str(tmp_path / "batch"))

    with warehouse.update() as txn:
        assert count_rows_read(spark, lambda: link_arrivals(txn, batch_df)) == 2 * len(
            rows
        )

    assert sorted_rows(warehouse.read(LINKS), "flight_id") == [("280224-7",)]


def test_nulls_and_duplicates_in_later_batches_add_no_links(spark, tmp_path, output):
    def process_batch(flights, interruptions):
        source = write_source_tables(
            tmp_path, flights=flights * 2, interruptions=interruptions * 2
        )
        return sorted_rows(
            stream_interruption_links(spark, source, output),
            "flight_id",
            "maintenance_id",
        )

    flight_ids = ("280224-1", "not an id", None)
    legs = [flight(flight_id=flight_id) for flight_id in flight_ids] + [
        flight(scheduled_departure=None)
    ]
    day = date(2024, 2, 29)
    interruption_rows = [
        event(flight_id=flight_id, departure_date=day, maintenance_id=None)
        for flight_id in flight_ids
    ]
    expected_links = [("280224-1", None), ("not an id", None)]

    assert process_batch(legs[1:], interruption_rows[::2]) == []
    assert process_batch(legs[:1], interruption_rows[1:]) == expected_links
    assert process_batch(legs, interruption_rows) == expected_links
    assert process_batch([], []) == expected_links


def test_defect_episodes_match_event_time_sessionization(spark, inbox, output):
    failures = {
        (row["aircraft_registration"], row["subsystem"], row["start_time"])
        for row in TABLES["maintenance_events"]
        if row["kind"] in ("Delay", "Safety", "AircraftOnGround")
    }
    episodes = []
    for *key, start in sorted(failure for failure in failures if None not in failure):
        if (
            not episodes
            or episodes[-1][:2] != key
            or start - episodes[-1][3] > timedelta(15)
        ):
            episodes.append([*key, start, start, 0])
        episodes[-1][3:] = start, episodes[-1][4] + 1
    repeat_episodes = [episode for episode in episodes if episode[4] > 1]

    streamed_df = run_with_simulated_crashes(
        stream_repeat_defects, spark, inbox, output
    )

    assert repeat_episodes and sorted_rows(streamed_df) == sorted_rows(repeat_episodes)


def test_late_failure_merges_episodes_and_duplicate_counts_once(
    spark, tmp_path, output
):
    def process_failures(*days):
        append_source_file(
            tmp_path, "maintenance_events", [event(day, kind="Safety") for day in days]
        )
        episodes_df = stream_repeat_defects(spark, str(tmp_path), output)
        return sorted_rows(
            episodes_df, "first_failure", "last_failure", "failure_count"
        )

    assert (
        len(process_failures("2024-01-10", "2024-01-20", "2024-02-19", "2024-03-01"))
        == 2
    )
    assert process_failures("2024-02-04", "2024-03-01") == [
        (at("2024-01-10"), at("2024-03-01"), 5)
    ]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_with_no_input_files_returns_empty_table(spark, tmp_path, job):
    for table in TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0
