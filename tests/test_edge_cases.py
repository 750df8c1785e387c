"""Edge-case tests for the jobs' business rules, with hand-computed expected results."""

from datetime import date

import pytest

from fleetmart import Warehouse
from fleetmart.plans.kpis import activity, dispatch, report_rates, utilization
from fleetmart.plans.maintenance import outages, work_orders
from fleetmart.plans.operations import delays
from fleetmart.plans.quality import checks, conformance
from tests.rows import (
    at,
    sorted_rows,
    event,
    flight,
    make_aircraft_rows,
    report,
    write_source_tables,
)

FLEET = make_aircraft_rows(("XY-AAA", "Swift"), ("XY-BBB", "Swift"), ("XY-CCC", None))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on ``FLEET`` and the given source rows."""

    def run_job(job, *args, **tables):
        return job(
            spark, write_source_tables(tmp_path, aircraft_lookup=FLEET, **tables), *args
        )

    return run_job


def interruption(flight_row: dict, **columns) -> dict:
    flight_key = {
        "flight_id": flight_row["flight_id"],
        "departure_date": flight_row["scheduled_departure"].date(),
    }
    return event(kind="Delay", **columns) | flight_key


def slot(start: str, end: str, kind: str = "Maintenance") -> dict:
    return flight(start, kind=kind, scheduled_arrival=at(end), programmed=True)


def test_delay_range_bounds_count_only_under_inclusive_rule(run):
    flights = [
        flight(late=minutes, delay_code="41") for minutes in (14, 15, 20, 360, 361)
    ]
    counts = run(dispatch.kpi_delay_definitions, flights=[*flights, flight(late=40)])
    assert sorted_rows(counts) == [("XY-AAA", "2024-02", 4, 1, 30)]


def test_departure_kpis_aggregate_to_requested_grain(run):
    flights = [
        flight(late=20, delay_code="41"),
        flight("2024-03-01", late=30),
        flight(late=100, tail="XY-BBB", cancelled=True),
        flight(late=None, tail="XY-BBB"),
    ]
    kpi_names = ["flight_count", "take_offs", "dy_strict", "average_delay"]
    assert sorted_rows(
        run(activity.fleet_kpis, ["model", "year"], kpi_names, flights=flights)
    ) == [("Swift", 2024, 4, 3, 1, 50)]


def test_take_off_counts_as_cycle_regardless_of_cancelled_flag(run):
    flights = [
        flight(cancelled=True),
        flight(late=None),
        flight(hours=None),
        flight(hours=-0.5),
    ]
    daily_df = run(utilization.kpi_hours_and_cycles, flights=flights)
    assert sorted_rows(daily_df) == [("XY-AAA", date(2024, 2, 28), 1.5, 3)]


def test_dispatch_reliability_can_be_negative_and_null_model_maps_to_unknown(run):
    flights = [
        flight(late=30),
        *[flight(late=None, cancelled=True)] * 2,
        flight(tail="XY-CCC"),
    ]
    rates = run(
        dispatch.kpi_dispatch_reliability, flights=[*flights, flight(tail="XY-ZZZ")]
    )
    assert sorted_rows(rates, "model", "cycles", "dyr", "cnr", "tdr", "ad") == [
        ("Swift", 1, 100, 200, -200, 300),
        ("UNKNOWN", 1, 0, 0, 100, None),
    ]


def test_outage_is_prorated_across_months_or_attributed_to_start_month(run):
    events = [
        event("2024-01-31 12:00", hours=36),
        event("2024-02-29", hours=24, kind="Safety"),
    ]
    assert sorted_rows(
        run(utilization.kpi_service_days, maintenance_events=events)
    ) == [
        ("XY-AAA", "2024-01", 0.5, 0, 0.5, 30.5, 1.5),
        ("XY-AAA", "2024-02", 1, 1, 2, 27, 1),
    ]


def test_only_maintenance_slots_with_positive_duration_reduce_days_in_service(run):
    maintenance_slots = [
        slot("2024-02-10", "2024-02-11 06:00"),
        slot("2024-02-20", "2024-02-18"),
    ]
    spare_slots = [slot("2024-03-01", "2024-03-09", kind="Spare")]
    monthly_df = run(
        utilization.kpi_adis_from_slots,
        maintenance_slots=maintenance_slots,
        slots=spare_slots,
    )
    assert sorted_rows(monthly_df, "month_id", "adis") == [
        ("2024-02", 27.75),
        ("2024-03", 31),
    ]


def test_month_without_activity_adds_no_days_in_service(run):
    utilization_df = run(
        utilization.kpi_daily_utilization,
        flights=[flight("2024-01-05", hours=30)],
        maintenance_events=[event("2024-01-10", hours=24)],
        logbook_orders=[report("2024-04-01")],
    )
    assert sorted_rows(utilization_df) == [("Swift", 2024, 30, 1, 60, 0.5, 1 / 60)]


def test_report_rates_are_null_in_month_without_flights(run):
    orders = [report(), report(of="MAREP"), report("2024-03-01")]
    rates = run(
        report_rates.kpi_report_rates, flights=[flight(hours=4)], logbook_orders=orders
    )
    assert sorted_rows(rates, "month_id", "reports", "rrh", "prrc") == [
        ("2024-02", 2, 500, 100),
        ("2024-03", 1, None, None),
    ]


def test_reporter_rate_uses_full_flight_history_of_aircraft(run):
    orders = [
        report(of="MAREP", by=7),
        report(by=8),
        report(of="MAREP", by=7, tail="XY-BBB"),
    ]
    flights = [flight("2023-07-01"), flight()]
    rates = run(
        report_rates.kpi_marep_rates_by_reporter, flights=flights, logbook_orders=orders
    )
    assert sorted_rows(rates) == [(7, "XY-AAA", 1, 250, 50)]


def test_overlapping_and_adjacent_outages_merge_into_one_period(run):
    events = [
        event("2024-02-10", hours=4),
        event("2024-02-10 01:00"),
        event("2024-02-10 04:00"),
    ]
    periods = run(
        outages.merged_outage_periods, maintenance_events=[*events, event(hours=0)]
    )
    assert sorted_rows(periods) == [
        ("XY-AAA", at("2024-02-10"), at("2024-02-10 05:00"), 3, 18_000, 3600)
    ]


def test_outage_includes_take_off_at_start_and_excludes_take_off_at_end(run):
    flights = [flight("2024-02-10 00:00"), flight("2024-02-10 02:00")]
    events = [
        event(hours=2),
        event(hours=1, kind="Safety"),
        event(hours=9, kind="Delay"),
    ]
    result = run(
        outages.flights_during_outages, flights=flights, maintenance_events=events
    )
    assert sorted_rows(result, "actual_departure", "open_events", "released_at") == [
        (at("2024-02-10"), 2, at("2024-02-10 02:00"))
    ]


def test_month_without_outages_has_full_availability(run):
    events = [event("2024-04-01", hours=24 * 15)] * 2
    monthly_df = run(
        outages.aircraft_availability, flights=[flight()], maintenance_events=events
    )
    assert sorted_rows(monthly_df) == [
        ("XY-AAA", "2024-02", 0, 1),
        ("XY-AAA", "2024-04", 15, 0.5),
    ]


def test_attachment_join_ignores_id_padding_and_never_matches_null_ids(run):
    attachments = [
        {"file_id": "a", "maintenance_id": "MX-1"},
        {"maintenance_id": "MX-1 "},
    ]
    events = [event(), event(maintenance_id=None)]
    joined_df = run(
        outages.link_attachments, maintenance_events=events, attachments=attachments
    )
    assert sorted_rows(joined_df, "maintenance_id", "matched", "file_id") == [
        (None, False, None),
        ("MX-1", True, None),
        ("MX-1", True, "a"),
    ]


def test_order_joins_to_every_duplicate_of_its_work_package(run):
    orders = [report(work_package_id=package_id) for package_id in (1, 2, None)]
    packages = [{"work_package_id": package_id} for package_id in (1, 1, None)]
    joined_df = run(
        work_orders.link_work_packages, logbook_orders=orders, work_packages=packages
    )
    matches = sorted_rows(joined_df, "work_package_id", "matched")
    assert matches == [(None, False), (1, True), (1, True), (2, False)]


def test_interruption_of_unknown_flight_is_unmatched(run):
    interruptions = [interruption(flight()), interruption(flight("2024-01-01"))]
    joined_df = run(
        delays.link_interruptions, flights=[flight()] * 2, interruptions=interruptions
    )
    assert sorted_rows(joined_df, "matched") == [(False,), (True,), (True,)]


def test_deadline_compliance_counts_faults_without_deadline(run):
    days = [(28, 28), (29, 28), (29, None), (27, None), (None, None)]
    orders = [
        report(
            execution_date=execution_day and date(2024, 2, execution_day),
            due=due_day and date(2024, 2, due_day),
        )
        for execution_day, due_day in days
    ]
    counts = run(work_orders.repair_deadline_compliance, logbook_orders=orders)
    assert sorted_rows(counts) == [(None, "2024-02", 5, 1, 1, 1, 1, 1, 2 / 3)]


def test_duplicate_interruption_is_not_counted_as_missing_event(run):
    interruptions = [interruption(flight())] * 2 + [interruption(flight(), hours=5)]
    events = [event(kind="Delay", maintenance_id="MX-1")]
    counts = run(
        checks.check_inherited_events,
        interruptions=interruptions,
        maintenance_events=events,
    )
    assert sorted_rows(counts, "row_count", "missing_count", "surplus_copies") == [
        (3, 1, 1)
    ]


def test_overflowing_counter_is_reported_and_quarantined_unchanged(spark, run, output):
    orders = (
        [report(by=1)] * 100
        + [report(by=2, place="AAA  ")] * 99
        + [report(by=1_234_567)]
    )
    result = run(conformance.conform_remaining_tables, output, logbook_orders=orders)
    assert sorted_rows(result) == [
        ("logbook", "*", None, 199),
        ("logbook", "reporteur_id", "1234567", 1),
        ("logbook_reporting", "*", None, 1),
        ("logbook_reporting", "counter", "100", 1),
        ("logbook_reporting", "person_id", "1234567", 1),
        ("maintenance", "*", None, 0),
        ("people", "*", None, 2),
        ("people", "person_id", "1234567", 1),
    ]
    warehouse = Warehouse(spark, output)
    quarantined_df = warehouse.read_quarantined("misfit_logbook_reporting")
    assert sorted_rows(quarantined_df, "reject_reason", "counter") == [
        ("counter", 100),
        ("person_id", 1),
    ]
    assert ("counter", "decimal(2,0)") in warehouse.read(
        "conformed_logbook_reporting"
    ).dtypes
