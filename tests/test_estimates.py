"""Tests for the error bounds of approximate aggregates and for ML models on held-out data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fleetmart.operators import learning
from fleetmart.plans.forecasts.breakdowns import (
    predict_outage_duration,
    predict_unscheduled_outage,
    build_weekly_features,
)
from fleetmart.plans.forecasts.departures import predict_departure_delay
from fleetmart.plans.forecasts.peers import PROFILE_FEATURES, cluster_aircraft_profiles
from fleetmart.plans.operations.delays import PERCENTILES, approx_delay_percentiles
from fleetmart.plans.operations.network import approx_distinct_aircraft
from fleetmart.sources.extracts import Extracts
from tests.comparison import assert_same_tables, run_sql
from tests.rows import sorted_rows, event, flight, make_df, report, write_source_tables

SORTED_DELAYS_SQL = """
    SELECT departure_airport, list(epoch(actual_departure - scheduled_departure) / 60).list_sort()
    FROM flights WHERE actual_departure NOTNULL GROUP BY ALL
"""
DISTINCT_AIRCRAFT_SQL = """
    SELECT departure_airport, strftime(scheduled_departure, '%Y-%m') AS month_id,
        count(*), count(DISTINCT aircraft_registration)
    FROM flights WHERE NOT cancelled GROUP BY CUBE (departure_airport, month_id)
"""
LATER_FLIGHTS_SQL = """
    SELECT flight_id, scheduled_departure,
        epoch_us(actual_departure) - epoch_us(scheduled_departure)
            BETWEEN 899700000 AND 21600299999 AS was_delayed
    FROM flights WHERE actual_departure NOTNULL AND scheduled_departure >= '2024-04-01'
"""
FAILURES_SQL = """
    SELECT rtrim(maintenance_id, ' ') AS maintenance_id, aircraft_registration, kind, start_time,
        if(duration_seconds > 0, duration_seconds / 3600, NULL) AS actual_hours
    FROM maintenance_events WHERE kind IN ('Delay', 'Safety', 'AircraftOnGround')
"""
ACTIVE_WEEKS_SQL = f"""
    SELECT DISTINCT aircraft_registration, monday::DATE AS week_start,
        EXISTS (
            FROM ({FAILURES_SQL}) AS failure
            WHERE failure.aircraft_registration = flights.aircraft_registration
                AND start_time >= monday AND start_time < monday + INTERVAL 7 DAY
        ) AS had_outage
    FROM flights, generate_series(DATE '2024-04-01', DATE '2024-06-24', INTERVAL 7 DAY) AS t(monday)
    WHERE scheduled_departure >= monday - INTERVAL 28 DAY AND scheduled_departure < monday
"""
AIRCRAFT_PROFILES_SQL = """
    SELECT aircraft_registration,
        avg(epoch(scheduled_arrival - scheduled_departure)) / 3600 AS mean_block_hours,
        100 * count(*) FILTER (epoch(actual_departure - scheduled_departure) BETWEEN 900 AND 21600)
            / count(*) AS delay_rate,
        100 * coalesce(reports, 0) / count(*) AS report_rate
    FROM flights
    LEFT JOIN (SELECT aircraft_registration, count(*) AS reports FROM logbook_orders GROUP BY ALL)
        USING (aircraft_registration)
    WHERE NOT cancelled GROUP BY aircraft_registration, reports HAVING count(*) >= 30
"""

# Maps each model job to its prediction column and the reference SQL for its other columns.
MODEL_CASES = {
    predict_departure_delay: ("delay_risk", LATER_FLIGHTS_SQL),
    predict_unscheduled_outage: ("risk", ACTIVE_WEEKS_SQL),
    predict_outage_duration: (
        "predicted_hours",
        f"{FAILURES_SQL} AND start_time >= '2024-04-01'",
    ),
    cluster_aircraft_profiles: ("cluster_id", AIRCRAFT_PROFILES_SQL),
}


def fetch_sql_rows(source, sql):
    return [tuple(row.values()) for row in run_sql(source, sql).to_pylist()]


def run_and_validate_job(job, spark, source):
    """Run a job, validate its rows and predictions, and return the result as a pandas DataFrame."""
    prediction_col, sql = MODEL_CASES[job]
    result = job(spark, source).toArrow()
    assert_same_tables(result.drop_columns(prediction_col), run_sql(source, sql))
    assert all(
        math.isfinite(value) and value >= 0
        for value in result[prediction_col].to_pylist()
    )
    return result.to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("extracts", ["sample", "awkward"])
def test_approx_percentile_rank_error_is_within_half_a_percent(
    request, spark, extracts
):
    source = request.getfixturevalue(extracts)
    delays_by_airport = dict(fetch_sql_rows(source, SORTED_DELAYS_SQL))

    for airport, count, *estimates in approx_delay_percentiles(spark, source).collect():
        sorted_delays = delays_by_airport.pop(airport)
        assert count == len(sorted_delays) and estimates == sorted(estimates)
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            low = sorted_delays[max(math.floor((quantile - 0.005) * count), 1) - 1]
            high = sorted_delays[
                min(math.ceil((quantile + 0.005) * count) + 1, count) - 1
            ]
            assert low - 1e-9 <= estimate <= high + 1e-9
    assert not delays_by_airport


@pytest.mark.parametrize("extracts", ["sample", "awkward", "large_fleet"])
def test_approx_distinct_aircraft_error_is_within_eight_percent(
    request, spark, extracts
):
    source = request.getfixturevalue(extracts)
    estimated = sorted_rows(approx_distinct_aircraft(spark, source))
    exact = sorted_rows(fetch_sql_rows(source, DISTINCT_AIRCRAFT_SQL))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.08 * exact_count
        )


@pytest.fixture
def large_fleet(tmp_path):
    """Source tables with too many distinct aircraft for a sketch to count exactly."""
    flights = [
        flight(f"2024-0{1 + n % 3}-01", tail=f"XY-{n % 25_000}") for n in range(40_000)
    ]
    return write_source_tables(tmp_path, flights=flights)


def test_delay_risk_meets_min_auc_on_held_out_flights(spark, sample):
    scored = run_and_validate_job(predict_departure_delay, spark, sample)
    assert roc_auc(scored.was_delayed, scored.delay_risk) >= 0.6


def test_outage_risk_meets_min_auc_on_held_out_weeks(spark, sample):
    scored = run_and_validate_job(predict_unscheduled_outage, spark, sample)
    assert roc_auc(scored.had_outage, scored.risk) >= 0.6


def test_duration_model_beats_per_kind_geometric_mean_baseline(spark, sample):
    scored = run_and_validate_job(predict_outage_duration, spark, sample)
    train = run_sql(sample, f"{FAILURES_SQL} AND start_time < '2024-04-01'").to_pandas()
    baseline = np.log(train.actual_hours).groupby(train.kind).mean()

    error = np.log(scored.predicted_hours / scored.actual_hours).abs().mean()

    assert (
        error
        <= 0.9 * (scored.kind.map(baseline) - np.log(scored.actual_hours)).abs().mean()
    )


def test_clusters_explain_at_least_half_of_variance(spark, sample):
    clustered = run_and_validate_job(cluster_aircraft_profiles, spark, sample)
    features = clustered[list(PROFILE_FEATURES)]
    scaled = (features - features.mean()) / features.std()
    residual = scaled - scaled.groupby(clustered.cluster_id).transform("mean")

    assert set(clustered.cluster_id) == {0, 1, 2, 3}
    assert (residual**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("extracts", ["awkward", "empty"])
@pytest.mark.parametrize("job", MODEL_CASES)
def test_models_handle_edge_case_and_empty_training_data(request, spark, job, extracts):
    run_and_validate_job(job, spark, request.getfixturevalue(extracts))


def test_weekly_features_do_not_leak_data_from_label_week(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        flights=[flight("2024-03-31 23:59"), flight("2024-04-01")],
        maintenance_events=[event("2024-04-01", kind="Safety")],
        logbook_orders=[report("2024-04-01")],
    )

    weeks = {
        row.week_start: row
        for row in build_weekly_features(Extracts(spark, source)).collect()
    }

    first = weeks[date(2024, 4, 1)]
    second = weeks[date(2024, 4, 8)]
    log1p_one = pytest.approx(math.log1p(1))
    assert first.had_outage and not second.had_outage
    assert (first.flights_12, first.reports_12, first.failures_12) == (log1p_one, 0, 0)
    assert (second.reports_1, second.failures_1) == (log1p_one, log1p_one)
    assert (min(weeks), max(weeks)) == (date(2024, 4, 1), date(2024, 4, 29))


def test_single_class_training_data_falls_back_to_base_rate(spark):
    df = make_df(spark, "place late", [("a", False), ("b", False)])
    scored = learning.predict_probability(df, df, ["place"], "late", shrinkage=1)
    assert sorted_rows(scored, "chance") == [(0.25,), (0.25,)]


def test_identical_rows_share_a_cluster_even_if_other_clusters_are_empty(spark):
    df = make_df(spark, "varies constant", [(1.0, 5.0)] * 3 + [(9.0, 5.0)] * 3)
    clustered = learning.assign_clusters(df, ["varies", "constant"], groups=4, starts=1)
    assert (
        clustered.distinct().count()
        == clustered.select("cluster_id").distinct().count()
        == 2
    )
