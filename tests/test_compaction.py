"""Tests for batch appends and small-file compaction."""

from pathlib import Path

import pytest

from fleetmart import Warehouse
from fleetmart.operators.constraints import ConstraintError, flag_rejects
from fleetmart.plans.loading.deliveries import compact_stored_facts
from fleetmart.plans.summaries.incremental import refresh_monthly_late_rows
from fleetmart.sources import compaction
from fleetmart.sources import warehouse as storage
from fleetmart.sources.layouts import BY_MONTH
from tests.rows import (
    at,
    sorted_rows,
    event,
    flight,
    make_aircraft_rows,
    report,
    write_source_tables,
)
from tests.stops import stopped_at_publication
from tests.stored import files_by_partition


@pytest.fixture
def source(tmp_path):
    return write_source_tables(
        tmp_path / "raw",
        aircraft_lookup=make_aircraft_rows(("XY-AAA", "Swift")),
        flights=[
            flight("2024-01-10"),
            flight("2024-01-10", loaded_at=at("2024-02-01")),
            flight("2024-02-10", hours=None, tail="XY-ZZZ"),
        ],
        maintenance_events=[event("2024-01-31 12:00", hours=18)],
        logbook_orders=[report()],
    )


@pytest.fixture
def appended(spark, warehouse):
    for _ in range(3):
        with warehouse.update() as update:
            df = spark.range(11).selectExpr("'2024-01' AS month_id", "id")
            update.append("rows", flag_rejects(df, {"too_large": df.id > 9}), BY_MONTH)
    return warehouse


def test_compacts_to_one_file_per_partition_and_is_idempotent(spark, source, output):
    assert sorted_rows(compact_stored_facts(spark, source, output)) == [
        ("flight", "2024-01", 2, 4, 2, 2, 1),
        ("flight", "2024-02", 1, None, 1, 1, 1),
        ("logbook", "2024-02", 1, None, 1, 1, 1),
        ("maintenance", "2024-01", 1, 0.5, 1, 1, 1),
        ("maintenance", "2024-02", 1, 0.25, 1, 1, 1),
    ]
    assert len(list(Path(output).glob("absorbed_flight/**/*.parquet"))) == 2
    files_before = files_by_partition(spark, output, "absorbed_flight")

    rerun_df = compact_stored_facts(spark, source, output)

    assert sorted_rows(rerun_df)[0] == ("flight", "2024-01", 2, 4, 2, 1, 1)
    assert files_by_partition(spark, output, "absorbed_flight") == files_before


def test_crash_between_batches_does_not_lose_or_duplicate_rows(spark, source, output):
    with stopped_at_publication(published=True):
        compact_stored_facts(spark, source, output)
    assert Warehouse(spark, output).read("absorbed_flight").count() == 1

    summary_df = refresh_monthly_late_rows(
        spark, source, output, cutoffs=["2024-01-05"]
    )

    assert sorted_rows(summary_df, "month_id", "total_operations", "ados") == [
        ("2024-01", 2, 0.5),
        ("2024-02", None, 0.25),
    ]


def test_compaction_respects_rows_per_file_and_preserves_quarantine(appended):
    with appended.update() as update:
        compaction.compact(update, "rows", BY_MONTH, rows_per_file=15)
    assert sorted_rows(
        compaction.count_partition_files(appended, "rows", BY_MONTH)
    ) == [("2024-01", 30, 2)]
    assert appended.read_quarantined("rows").count() == 3


def test_auto_compaction_only_rewrites_fragmented_partitions(appended, monkeypatch):
    for threshold, expected_writes in ((4, 3), (3, 1)):
        monkeypatch.setattr(compaction, "CROWDED_WRITES", threshold)
        compaction.compact_if_fragmented(appended, "rows", BY_MONTH)
        assert appended.writes_per_partition("rows") == {"2024-01": expected_writes}


def test_compaction_that_changes_data_is_not_committed(appended, monkeypatch):
    original_write = storage._write_parquet
    monkeypatch.setattr(
        storage,
        "_write_parquet",
        lambda df, *args: original_write(df.replace(3, 4), *args),
    )
    with pytest.raises(
        ConstraintError, match="would change"
    ), appended.update() as update:
        compaction.compact(update, "rows", BY_MONTH)
    assert appended.read("rows").filter("id = 3").count() == 3
