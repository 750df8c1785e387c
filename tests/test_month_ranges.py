"""Tests for KPI jobs filtered to a month range, using hand-calculated expected values."""

import pytest

from fleetmart.plans.kpis import dispatch, report_rates, utilization
from fleetmart.plans.loading import ingest
from fleetmart.plans.loading.event_warehouse import load_event_warehouse
from fleetmart.plans.loading.flight_changes import merge_flight_changes
from fleetmart.sources.months import MonthRange, month_range
from tests.rows import (
    at,
    sorted_rows,
    change,
    event,
    flight,
    make_aircraft_rows,
    report,
    write_source_tables,
)
from tests.stored import unreadable

MARCH_RANGE = {"first_month": "2024-03", "last_month": "2024-03"}
MARCH_CASES = [
    (utilization.kpi_hours_and_cycles, "flight_hours flight_cycles", (4, 1)),
    (
        utilization.kpi_service_days,
        "month_id ados adis ados_unsplit",
        ("2024-03", 2, 29, 0),
    ),
    (dispatch.kpi_delay_definitions, "month_id dy average_delay", ("2024-03", 1, 30)),
    (report_rates.kpi_marep_rates_by_airport, "mareps mrrh mrrc", (1, 250, 100)),
    (report_rates.kpi_marep_rates_by_reporter, "mareps mrrh mrrc", (1, 250, 100)),
    (report_rates.kpi_marep_rates_by_station, "airport mareps mrrh", ("BBB", 1, 250)),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write one flight and one report per month, plus an outage from 29 February to 2 March."""
    airport_by_day = {"2024-02-05": "AAA", "2024-03-05": "AAA", "2024-04-05": "BBB"}
    slot_fields = {
        "kind": "Maintenance",
        "scheduled_arrival": at("2024-03-03"),
        "programmed": True,
    }
    return write_source_tables(
        tmp_path_factory.mktemp("raw"),
        aircraft_lookup=make_aircraft_rows(("XY-AAA", "Swift")),
        flights=[flight(day, hours=4, late=30) for day in airport_by_day],
        logbook_orders=[
            report(day, of="MAREP", place=airport)
            for day, airport in airport_by_day.items()
        ],
        maintenance_events=[event("2024-02-29", hours=72)],
        maintenance_slots=[flight("2024-02-29", **slot_fields)],
    )


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    """Ingest and load the source tables, then return the warehouse path."""
    output = str(tmp_path_factory.mktemp("loaded"))
    for job in (
        ingest.ingest_operations,
        ingest.ingest_maintenance,
        ingest.ingest_aircraft_lookup,
    ):
        job(spark, source, output)
    load_event_warehouse(spark, output, output)
    return output


@pytest.mark.parametrize(("job", "columns", "expected"), MARCH_CASES)
def test_single_month_range_filters_rows_and_prunes_partitions(
    spark, source, loaded, job, columns, expected
):
    assert sorted_rows(job(spark, source, **MARCH_RANGE), *columns.split()) == [
        expected
    ]
    with unreadable(loaded, "*/*/*/month_id=2024-0[24]/*.parquet"):
        assert sorted_rows(job(spark, loaded, **MARCH_RANGE), *columns.split()) == [
            expected
        ]


def test_slot_starting_in_previous_month_counts_toward_maintenance_days(spark, loaded):
    with unreadable(loaded, "*/*/*/month_id=2024-04/*.parquet"):
        march_df = utilization.kpi_adis_from_slots(spark, loaded, **MARCH_RANGE)
        assert sorted_rows(march_df, "month_id", "maintenance_days", "adis") == [
            ("2024-03", 2, 29)
        ]


def test_ranking_accepts_open_ended_range(spark, source):
    ranking_df = dispatch.least_reliable_aircraft(
        spark, source, min_cycles=1, first_month="2024-03"
    )
    assert sorted_rows(ranking_df, "month_id", "worst_rank") == [
        ("2024-03", 1),
        ("2024-04", 1),
    ]


def test_rescheduled_flight_counts_in_its_new_month(spark, tmp_path, output):
    feb_flight = flight("2024-02-28", hours=1)
    march_flight = flight("2024-03-30", hours=2)
    changes = [
        change(
            1, "U", flight("2024-03-01", hours=3, flight_id=feb_flight["flight_id"])
        ),
        change(
            2, "U", flight("2024-04-01", hours=5, flight_id=march_flight["flight_id"])
        ),
    ]
    source = write_source_tables(
        tmp_path / "raw", flights=[feb_flight, march_flight], flight_changes=changes
    )
    for job in (ingest.ingest_operations, merge_flight_changes):
        job(spark, source, output)
    assert sorted_rows(
        utilization.kpi_hours_and_cycles(spark, output, **MARCH_RANGE), "flight_hours"
    ) == [(3,)]


def test_alert_baseline_includes_months_before_range(spark, tmp_path):
    days = ["2023-08-05", "2023-09-05", "2023-12-05", "2024-02-05", "2024-03-05"]
    reports = [report(day) for day in [*days, days[0], days[-1]]]
    source = write_source_tables(
        tmp_path, flights=[flight(day) for day in days], logbook_orders=reports
    )
    alerts_df = report_rates.report_rate_alerts(spark, source, **MARCH_RANGE)
    assert sorted_rows(alerts_df) == [("XY-AAA", "2024-03", 200, 3, 100, True)]


@pytest.mark.parametrize(
    "ends",
    [("2024-3", None), (None, "2024-13"), ("2024-03-01", None), ("2024-04", "2024-03")],
)
def test_month_range_rejects_malformed_or_reversed_bounds(ends):
    with pytest.raises(ValueError, match="month"):
        month_range(*ends)


def test_extended_back_crosses_year_boundary_and_preserves_open_start():
    assert month_range("2024-01", "2024-03").extended_back(13) == MonthRange(
        "2022-12", "2024-03"
    )
    assert month_range(None, "2024-03").extended_back(6) == month_range(None, "2024-03")
