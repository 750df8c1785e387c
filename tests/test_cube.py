"""Tests for cube operations, hierarchies and surrogate keys."""

from dataclasses import replace

import pytest

from fleetmart import Warehouse
from fleetmart.operators import hierarchies
from fleetmart.operators.cube import (
    Cube,
    CubeError,
    add_rolled_up_cells,
    change_base,
    drill_across,
    build_lattice,
    roll_up,
)
from fleetmart.plans.cubes import modelling
from tests.comparison import assert_same_tables, run_sql
from tests.rows import (
    sorted_rows,
    flight,
    make_df,
    make_aircraft_rows,
    write_source_tables,
)

FLIGHTS_PER_LISTED_AIRCRAFT_SQL = """
    SELECT aircraft_reg_code AS aircraft_registration, count(flight_id) AS flight_count,
        max(scheduled_departure) AS last_departure
    FROM (SELECT DISTINCT aircraft_reg_code FROM aircraft_lookup WHERE aircraft_reg_code NOTNULL)
    LEFT JOIN flights ON aircraft_registration = aircraft_reg_code
    GROUP BY ALL
"""


@pytest.fixture
def cube(spark):
    cells = [("M", "a", 1), ("M", "b", 2), (None, "c", 4)]
    return Cube(make_df(spark, "model tail hours", cells), ["model", "tail"])


def test_grain_distinguishes_null_member_from_rolled_up_level(cube):
    rollup_df = roll_up(cube, {"model": "model", "aircraft": "tail"})
    assert sorted_rows(rollup_df.filter("model is null")) == [
        ("aircraft", None, "c", 4),
        ("all", None, None, 7),
        ("model", None, None, 4),
    ]


def test_every_grouping_set_preserves_total(cube):
    totals = build_lattice(cube, ["model", "tail"]).groupBy("rolled_up").sum("hours")
    assert sorted_rows(totals) == [(0, 7), (1, 7), (2, 7), (3, 7)]


def test_selected_grouping_sets_support_distinct_counts(cube):
    cells = build_lattice(cube, ["model"], {"aircraft": "tail"}, subsets=[["model"]])
    assert sorted_rows(cells) == [(0, None, 4, 1), (0, "M", 3, 2)]


def test_add_rolled_up_cells_completes_partial_lattice(cube):
    dimensions = ["model", "tail"]
    partial_df = build_lattice(cube, dimensions, subsets=[dimensions, ["tail"]])
    assert sorted_rows(
        add_rolled_up_cells(partial_df, dimensions, "tail")
    ) == sorted_rows(build_lattice(cube, dimensions))


def test_roll_up_rejects_non_additive_measure(cube):
    with pytest.raises(CubeError, match="hours"):
        roll_up(replace(cube, non_additive=["hours"]), {"model": "model"})


def test_drill_across_matches_null_members_and_leaves_missing_measures_null(
    spark, cube
):
    cells = make_df(spark, "tail model reports", [("c", None, 9), ("d", "N", 0)])
    other = Cube(cells, ["tail", "model"])
    assert sorted_rows(drill_across(cube, other).cells) == [
        (None, "c", 4, 9),
        ("M", "a", 1, None),
        ("M", "b", 2, None),
        ("N", "d", None, 0),
    ]


def test_drill_across_rejects_mismatched_dimensions_and_duplicate_measures(spark, cube):
    with pytest.raises(CubeError, match="dimensions differ"):
        drill_across(cube, Cube(make_df(spark, "model reports", [("M", 1)]), ["model"]))
    with pytest.raises(CubeError, match="repeat a measure"):
        drill_across(cube, cube)


def test_change_base_rejects_cells_without_one_to_one_mapping(spark):
    cube = Cube(make_df(spark, "tail hours", [(tail, 1) for tail in "abcde"]), ["tail"])
    mapping = [("a", 1), ("a", 1), ("b", 2), ("x", 2), ("c", 3), ("c", 4), ("d", None)]

    rekeyed, rejected_df = change_base(
        cube, make_df(spark, "tail msn", mapping), "tail", "msn"
    )

    assert (rekeyed.dimensions, sorted_rows(rekeyed.cells)) == (["msn"], [(1, 1)])
    assert dict(sorted_rows(rejected_df, "tail", "reject_reason")) == {
        "b": "shared_target",
        "c": "several_targets",
        "d": "no_mapping",
        "e": "no_mapping",
    }


def test_cells_without_serial_are_quarantined_with_reason(spark, tmp_path, output):
    source = write_source_tables(tmp_path, flights=[flight(tail="XY-ZZZ")])
    modelling.change_base_to_serial(spark, source, output)
    quarantined_df = Warehouse(spark, output).read_quarantined("unmapped_cells")
    assert sorted_rows(quarantined_df) == [("XY-ZZZ", "2024-02", 1, 1, "no_mapping")]


def test_summing_a_rate_is_reported_as_incompatible(spark, empty):
    findings = modelling.check_summarizability(
        spark, empty, summed=["flight_hours", "adis", "tdr"]
    )
    assert sorted_rows(findings) == [("measure", "tdr", None, "incompatible")]


def test_surrogate_keys_are_unique_deterministic_and_stable_across_loads(
    spark, monkeypatch
):
    monkeypatch.setattr(hierarchies, "KEY_BUCKETS", 4)
    tails = [(f"XY-{number}",) for number in range(60)]

    def assign_keys(rows, existing_keys=None):
        members = make_df(spark, "tail", rows)
        return hierarchies.assign_surrogate_keys(members, "tail", "key", existing_keys)

    initial_df = assign_keys([*tails[20:], (None,), tails[20]])
    updated_keys = dict(sorted_rows(assign_keys(tails[:40], initial_df)))

    assert sorted_rows(initial_df) == sorted_rows(assign_keys(tails[:19:-1]))
    assert dict(sorted_rows(initial_df)).items() <= updated_keys.items()
    assert len(set(updated_keys.values())) == 60 and min(updated_keys.values()) > 0


def test_keyed_fact_neither_drops_nor_duplicates_flights(spark, awkward, output):
    result = modelling.surrogate_keys(spark, awkward, output).toArrow()

    expected = run_sql(awkward, FLIGHTS_PER_LISTED_AIRCRAFT_SQL)
    assert_same_tables(result.drop_columns("aircraft_key"), expected)
    assert len(result["aircraft_key"].unique()) == result.num_rows
    fact = Warehouse(spark, output).read("keyed_flight")
    assert "aircraft_registration" not in fact.columns
    assert fact.count() == run_sql(awkward, "FROM flights").num_rows


def test_next_load_reuses_stored_aircraft_key(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(hierarchies, "KEY_BUCKETS", 1)
    for name, tails in {"first": ["XY-BBB"], "second": ["XY-AAA", "XY-BBB"]}.items():
        lookup = make_aircraft_rows(*[(tail, "Swift") for tail in tails])
        source = write_source_tables(tmp_path / name, aircraft_lookup=lookup)
        result = modelling.surrogate_keys(spark, source, output)
    assert sorted_rows(result, "aircraft_registration", "aircraft_key") == [
        ("XY-AAA", 2),
        ("XY-BBB", 1),
    ]
