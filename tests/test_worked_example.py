"""Test summaries and KPIs against hand-calculated values for four aircraft in a leap year."""

import pytest

from fleetmart import Warehouse
from fleetmart.model.measures import DEPARTURE_MEASURES
from fleetmart.model.summaries import REPORTED_MEASURES
from fleetmart.plans.kpis.activity import fleet_kpis
from fleetmart.plans.kpis.report_rates import kpi_marep_rates_by_airport
from fleetmart.plans.kpis.reports import monthly_kpi_report, yearly_kpi_report
from fleetmart.plans.summaries import build
from tests.comparison import assert_same_rows
from tests.rows import (
    sorted_rows,
    event,
    flight,
    make_aircraft_rows,
    report,
    write_source_tables,
)

_ = None


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("example"),
        aircraft_lookup=make_aircraft_rows(
            ("XY-AAA", "Swift"), ("XY-BBB", "Heron"), ("XY-CCC", None)
        ),
        flights=[
            flight("2024-02-28", hours=2, late=15),
            flight("2024-02-28", hours=1.5, late=14.99),
            flight("2024-02-28", late=None, cancelled=True),
            flight("2024-02-29", hours=3, late=360),
            flight("2024-02-29", hours=3.5, late=360.01),
            flight("2024-03-01", late=None, cancelled=True),
            flight("2024-02-28", hours=5, late=-5, tail="XY-BBB"),
            flight("2024-02-28", hours=1, late=60, tail="XY-BBB", cancelled=None),
            flight("2024-02-28", hours=1, tail="XY-CCC"),
            flight("2024-02-28", hours=1, tail="XY-ZZZ"),
        ],
        maintenance_events=[
            event("2024-02-10", hours=72),
            event("2024-02-20", hours=24, kind="Safety"),
            event("2024-03-05", hours=6, kind="Delay", tail="XY-BBB"),
        ],
        logbook_orders=[
            report("2024-02-28"),
            report("2024-02-28", by=2, of="MAREP"),
            report("2024-02-28", by=2, of="MAREP"),
            report("2024-02-29", place="BBB"),
            report("2024-04-02", by=3, of="MAREP", place="BBB", tail="XY-BBB"),
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, source, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("warehouse"))
    monthly_kpi_report(spark, source, output)
    return Warehouse(spark, output)


def test_daily_summary(stored):
    assert sorted_rows(
        stored.read(build.DAILY_SUMMARY_TABLE).drop(
            "model", "year", "month_id", *DEPARTURE_MEASURES
        )
    ) == [
        ("XY-AAA", 2, 28, 3.5, 2, 1, 1, 15),
        ("XY-AAA", 2, 29, 6.5, 2, 0, 1, 360),
        ("XY-AAA", 3, 1, _, 0, 1, 0, 0),
        ("XY-BBB", 2, 28, 6, 1, 0, 1, 60),
        ("XY-CCC", 2, 28, 1, 1, 0, 0, 0),
    ]


def test_monthly_summary(stored):
    assert sorted_rows(
        stored.read(build.MONTHLY_SUMMARY_TABLE).drop("model", "year", "month_id")
    ) == [
        ("XY-AAA", 2, 4, 3, 1, 25, 2, 375, 1, 4, 2, 10, 4),
        ("XY-AAA", 3, _, _, _, _, 0, 0, 1, _, _, _, 0),
        ("XY-BBB", 2, _, _, _, _, 1, 60, 0, _, _, 6, 1),
        ("XY-BBB", 3, 0.25, 0, 0.25, 30.75, _, _, _, _, _, _, _),
        ("XY-BBB", 4, _, _, _, _, _, _, _, 1, 0, _, _),
        ("XY-CCC", 2, _, _, _, _, _, _, _, _, _, _, _),
    ]


def test_monthly_kpis(stored):
    assert sorted_rows(stored.read("monthly_kpi_report").drop(*REPORTED_MEASURES)) == [
        ("XY-AAA", "2024-02", 25, 0.4, 0.16, 50, 25, 25, 1875, 400, 100, 200, 50),
        ("XY-AAA", "2024-03", 31, 0, 0, _, _, _, _, _, _, _, _),
        ("XY-BBB", "2024-02", 29, 6 / 29, 1 / 29, 100, 0, 0, 600, 0, 0, 0, 0),
        ("XY-BBB", "2024-03", 30.75, 0, 0, _, _, _, _, _, _, _, _),
        ("XY-BBB", "2024-04", 30, 0, 0, _, _, _, _, _, _, _, _),
        ("XY-CCC", "2024-02", 29, 1 / 29, 1 / 29, 0, 0, 100, _, 0, 0, 0, 0),
    ]


def test_maintenance_report_rates(spark, source):
    assert sorted_rows(kpi_marep_rates_by_airport(spark, source)) == [
        ("AAA", "XY-AAA", 2, 200, 50),
        ("BBB", "XY-AAA", 0, 0, 0),
        ("BBB", "XY-BBB", 1, 1000 / 6, 100),
    ]


def test_materialized_summary_is_queryable_by_name(spark, source):
    build.marep_rate_summary(spark, source)
    assert sorted_rows(
        spark.sql("SELECT sum(maintenance_logbook_count) FROM marep_rate_summary")
    ) == [(3,)]


def test_fleet_rates_use_ratio_of_sums_not_mean_of_rates(spark, source):
    assert sorted_rows(
        fleet_kpis(spark, source, by=[], kpis=["cycles", "dy", "dyr"])
    ) == [(6, 3, 50)]


def test_yearly_kpis_match_across_warehouses(spark, source):
    yearly_df = yearly_kpi_report(spark, source)
    fleet_kpis_df = fleet_kpis(
        spark, source, by=yearly_df.columns[:2], kpis=yearly_df.columns[2:]
    )
    assert_same_rows(
        fleet_kpis_df.filter("aircraft_registration <> 'XY-CCC'"), yearly_df
    )


def test_kpis_from_stored_aggregates_match_raw_extracts(spark, source, stored):
    warehouse_kpis_df = fleet_kpis(spark, "no such folder", warehouse=stored.root)
    assert_same_rows(warehouse_kpis_df, fleet_kpis(spark, source))


def test_unknown_kpi_raises_value_error(spark, source):
    with pytest.raises(ValueError, match="unknown KPI 'speed'"):
        fleet_kpis(spark, source, kpis=["speed"])
