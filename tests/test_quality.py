"""Tests for constraint checks, type conformance and imputation."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from fleetmart import Warehouse
from fleetmart.operators import constraints, quality
from fleetmart.plans.quality.checks import quality_scorecard
from fleetmart.plans.quality.conformance import conform_event_warehouse
from fleetmart.sources import schemas
from tests.rows import (
    at,
    sorted_rows,
    event,
    flight,
    make_df,
    make_aircraft_rows,
    report,
    write_source_tables,
)


def test_flag_rejects_preserves_first_reason(spark):
    id_col = col("id")
    flagged_df = constraints.flag_rejects(
        spark.range(4), {"zero": id_col == 0, "small": id_col < 2}
    )
    reflagged_df = constraints.flag_rejects(flagged_df, {"later": id_col < 3})
    assert sorted_rows(reflagged_df) == [
        (0, "zero"),
        (1, "small"),
        (2, "later"),
        (3, None),
    ]
    assert sorted_rows(constraints.accepted(reflagged_df)) == [(3,)]


def test_composite_primary_key_check_flags_nulls_and_duplicates(spark):
    df = make_df(spark, "a b", [(1, 1), (1, 2), (1, 2), (1, None)])
    violations_df = constraints.find_primary_key_violations(df, ["a", "b"])
    assert sorted_rows(violations_df) == [
        (1, None, "null_key", 1),
        (1, 2, "duplicate", 2),
    ]


def test_foreign_key_check_allows_nulls_and_finds_orphans_despite_null_parent(spark):
    child_df = make_df(spark, "key", [(1,), (2,), (2,), (None,)])
    parent_df = make_df(spark, "key", [(1,), (1,), (None,)])
    assert sorted_rows(
        constraints.find_foreign_key_violations(child_df, parent_df, ["key"])
    ) == [(2, 2)]


def test_format_check_requires_full_match(spark):
    codes_df = make_df(
        spark, "code", [("41",), (None,), ("41\n",), (" 41",), ("４１",), ("411",)]
    )
    violations_df = constraints.find_format_violations(
        codes_df, {"code": schemas.DELAY_CODE_PATTERN}, {}
    )
    assert sorted_rows(violations_df, "bad_value") == [
        (" 41",),
        ("41\n",),
        ("411",),
        ("４１",),
    ]


def test_validate_integrity_reports_only_violated_constraints(spark):
    def validate(days, legs):
        tables = {
            "days": make_df(spark, "day", days),
            "legs": make_df(spark, "leg day", legs),
        }
        primary_keys = {"days": ["day"], "legs": ["leg"]}
        constraints.validate_integrity(tables, primary_keys, {"legs": ["days"]})

    validate([(1,), (2,)], [(1, 1), (2, 1), (3, None)])
    with pytest.raises(
        constraints.ConstraintError, match="^key of days: 2; legs to days: 1$"
    ):
        validate([(1,), (1,), (None,)], [(1, 1), (2, 7), (3, 7)])


def test_scorecard_counts_and_writes_violations_for_each_check(spark, tmp_path, output):
    flights = [flight(), flight(hours=1000), flight(cancelled=None, delay_code="9A")]
    interruptions = [event(flight_id=flights[0]["flight_id"])]
    orders = [report(by=40_000)]
    source = write_source_tables(
        tmp_path, flights=flights, interruptions=interruptions, logbook_orders=orders
    )

    assert sorted_rows(quality_scorecard(spark, source, output)) == [
        ("audit_flight_ids", 0, 0),
        ("check_domains", 0, 0),
        ("check_foreign_keys", 2, 4),
        ("check_formats", 1, 1),
        ("check_inherited_events", 1, 1),
        ("check_not_null", 1, 1),
        ("check_primary_keys", 1, 3),
        ("conform_event_warehouse", 1, 1),
        ("conform_remaining_tables", 1, 1),
        ("conform_utilization", 1, 1),
    ]
    assert sorted_rows(Warehouse(spark, output).read("check_formats"), "bad_value") == [
        ("9A",)
    ]


def test_cast_rounds_but_never_truncates_or_clamps(spark):
    rows = [
        ("abc  ", Decimal("-2.50")),
        ("abcd", Decimal("99.50")),
        (None, Decimal("99.50")),
    ]
    cast_df = constraints.cast_to_declared_types(
        make_df(spark, "code hours", rows), {"code": "char(3)", "hours": "decimal(2,0)"}
    )
    assert sorted_rows(cast_df) == [
        (None, None, "code"),
        (None, None, "hours"),
        ("abc  ", -3, None),
    ]


def test_conforming_rows_are_written_with_declared_types(spark, tmp_path, output):
    source = write_source_tables(
        tmp_path,
        flights=[flight(late=999), flight(late=1000)],
        aircraft_lookup=make_aircraft_rows(("XY-AAA", "É" * 15), ("XY-BBB", "E" * 16)),
    )

    violations_df = conform_event_warehouse(spark, source, output)

    assert sorted_rows(violations_df, "column_name", "found") == [
        ("delay_duration", 1000),
        ("model", 16),
    ]
    warehouse = Warehouse(spark, output)
    assert sorted_rows(warehouse.read("conformed_flight"), "delay_duration") == [(999,)]
    assert ("delay_duration", "decimal(5,2)") in warehouse.read(
        "conformed_flight"
    ).dtypes
    assert sorted_rows(
        warehouse.read("conformed_aircraft"), "aircraft_registration"
    ) == [("XY-AAA",)]


@pytest.mark.parametrize(
    ("impute", "fill"), [(quality.impute_mean, 3.0), (quality.impute_median, 1.5)]
)
def test_imputation_fills_nulls_per_group_unless_group_is_all_null(spark, impute, fill):
    df = make_df(
        spark, "key crew", [*[("a", crew) for crew in (1, 1, 2, 8, None)], ("b", None)]
    )
    imputed_df = impute(df, "crew", ["key"])
    non_null_rows = [("a", crew, False) for crew in (1, 1, 2, 8)]
    assert sorted_rows(imputed_df) == sorted_rows(
        [*non_null_rows, ("a", fill, True), ("b", None, False)]
    )


def test_timeliness_clamps_age_to_zero_for_rows_loaded_after_reporting_time(spark):
    df = make_df(
        spark, "key loaded", [("old", at("2024-07-22")), ("new", at("2024-09-01"))]
    )
    scores_df = quality.timeliness(df, ["key"], "loaded", "2024-08-01", rate=0.1)
    assert sorted_rows(scores_df, "key", "mean_age_days", "timeliness") == [
        ("new", 0, 1),
        ("old", 10, 0.5),
    ]
