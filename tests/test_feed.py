"""Tests for processing a streaming backlog in batches by load time."""

from pathlib import Path

from fleetmart.sources.extracts import Extracts
from fleetmart.streaming.feed import process_available_by_load_time
from tests.rows import at, flight, write_source_tables
from tests.stops import stopped_at_publication
from tests.stored import count_rows_read


def collect_batch_row_counts(warehouse, source_dir, load_times, cutoffs):
    """Process flights with the given ``load_times`` and return (row count, rows scanned) per batch."""
    spark, batch_counts = warehouse.spark, []
    source = write_source_tables(
        source_dir, flights=[flight(loaded_at=time) for time in load_times]
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())

    def merge_batch(update, batch_df):
        update.append("flights", batch_df)
        batch_counts.append(
            (batch_df.count(), count_rows_read(spark, batch_df.collect))
        )
        assert (
            set(get_cached_rdds()) <= cached_before
        ), "the backlog is held in the executors' cache"

    stream = Extracts(spark, source).stream("flights")
    process_available_by_load_time(stream, warehouse, "flights", merge_batch, cutoffs)
    assert warehouse.read("flights").columns == stream.columns
    return batch_counts


def test_monthly_batch_scans_only_its_own_rows(warehouse, tmp_path):
    load_times = [
        None,
        at("2024-01-31 23:59:59.999999"),
        *[at("2024-02-01")] * 3,
        at("2024-05-20"),
    ]
    assert collect_batch_row_counts(warehouse, tmp_path / "raw", load_times, None) == [
        (2, 2),
        (3, 3),
        (1, 1),
    ]


def test_interrupted_run_leaves_no_staged_backlog_files(warehouse, tmp_path):
    with stopped_at_publication():
        collect_batch_row_counts(
            warehouse, tmp_path / "raw", [at("2024-01-10"), at("2024-02-10")], None
        )
    root = Path(warehouse.root)
    assert {file.relative_to(root).parts[0] for file in root.rglob("*.parquet")} == {
        "flights"
    }


def test_batch_between_cutoffs_scans_only_overlapping_months(warehouse, tmp_path):
    days = ["01-10", "05-31", "06-01", "06-14", "06-15", "07-01", "08-20"]
    load_times = [at(f"2024-{day}") for day in days]
    cutoffs = ["2024-06-01", "2024-06-15"]
    assert collect_batch_row_counts(
        warehouse, tmp_path / "raw", load_times, cutoffs
    ) == [(2, 2), (2, 3), (3, 5)]
