"""Tests for physical plan properties that affect performance at scale."""

import inspect
import re

import pytest

from fleetmart.cli import find_jobs
from tests.rows import event, flight, make_aircraft_rows, write_source_tables
from tests.stored import count_rows_read

JOBS = find_jobs()
# Reports that are a single lazy plan, as opposed to jobs that write, iterate or fit a model.
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
    and "forecasts" not in job.__module__
]
TIMELINE_JOBS = [
    "airport_turnarounds",
    "double_booked_slots",
    "flights_during_outages",
    "knock_on_delay_chains",
    "merged_outage_periods",
]


@pytest.fixture(scope="module")
def plan_of(spark, awkward):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return (
        lambda name: JOBS[name](session, awkward)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_forced_broadcasts_cartesian_joins_and_python_udfs(plan_of, name):
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan_of(name))


@pytest.mark.parametrize("name", TIMELINE_JOBS)
def test_timeline_windows_partition_or_order_by_time_slice(plan_of, name):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert window_specs and all("_slice" in spec for spec in window_specs)


@pytest.mark.parametrize(
    "name", ["fact_flight", "fact_logbook", "check_formats", "audit_flight_ids"]
)
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_date_filter_is_pushed_down_to_scan(plan_of):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: \[(.*?)\]", plan_of("slice_dice_flights"))
    )
    assert "GreaterThanOrEqual(scheduled_departure,2023-12-01T00:00)" in pushed_filters
    assert "LessThan(scheduled_departure,2024-03-01T00:00)" in pushed_filters


def test_columns_for_unused_measures_are_pruned(plan_of):
    (read_schema,) = [
        schema
        for schema in re.findall(
            r"ReadSchema: struct<(.*?)>", plan_of("aircraft_lifetime_totals")
        )
        if "cancelled" in schema
    ]
    columns = {field.partition(":")[0] for field in read_schema.split(",")}
    assert columns == {
        "aircraft_registration",
        "actual_departure",
        "actual_arrival",
        "cancelled",
    }


def test_salting_preserves_column_pruning(plan_of):
    plan = plan_of("flights_during_outages")
    assert "SPARK_PARTITION_ID" in plan and "passengers" not in plan


def test_ranking_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, Partial", plan_of("least_reliable_aircraft")
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [("daily_summary", 1), ("flights_during_outages", 2), ("load_event_warehouse", 3)],
)
def test_jobs_avoid_redundant_flight_scans(spark, tmp_path, name, passes):
    flights = [flight("2024-02-10"), *[flight()] * 999]
    fleet = make_aircraft_rows(("XY-AAA", "Swift"))
    tables = {
        "flights": flights,
        "maintenance_events": [event()],
        "aircraft_lookup": fleet,
    }
    source = write_source_tables(tmp_path, **tables)
    rows_read = count_rows_read(spark, lambda: JOBS[name](spark, source).collect())
    assert rows_read // len(flights) == passes
