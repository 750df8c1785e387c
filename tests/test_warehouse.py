"""Test warehouse writes: atomic commits, monthly partition overwrites and file retention."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetmart import Warehouse
from fleetmart.operators.constraints import flag_rejects
from fleetmart.session import get_shared_dir
from fleetmart.sources.layouts import BY_MONTH
from fleetmart.sources.warehouse import TableLayout
from tests.rows import sorted_rows, make_df
from tests.stops import SimulatedCrash

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def months(spark):
    return make_df(
        spark, "month_id value", [("2024-01", 1), ("2024-02", 2), ("2024-03", 3)]
    )


def test_committed_table_is_readable_by_name_and_sql(spark, warehouse, months):
    with warehouse.update() as update:
        update.replace("totals", months, BY_MONTH)
        update.notes["author"] = "test"

    reopened = Warehouse(spark, warehouse.root)
    reopened.create_views()

    assert list(reopened) == ["totals"] and reopened.notes == {"author": "test"}
    assert reopened.read("totals").dtypes == months.dtypes
    assert sorted_rows(spark.sql("SELECT sum(value) FROM totals")) == [(6,)]


def test_failed_update_commits_no_writes(spark, warehouse, months):
    with warehouse.update() as update:
        update.replace("totals", months)

    with pytest.raises(SimulatedCrash), warehouse.update() as update:
        update.replace("totals", months.limit(1))
        update.replace("other", months)
        assert update.read("totals").count() == 1
        raise SimulatedCrash

    for reader in (warehouse, Warehouse(spark, warehouse.root)):
        assert list(reader) == ["totals"] and reader.read("totals").count() == 3


def test_retry_reuses_completed_writes_but_new_run_does_not(spark, warehouse):
    with pytest.raises(SimulatedCrash), warehouse.update("night 1/2") as update:
        update.replace("numbers", spark.range(1))
        raise SimulatedCrash

    for expected in (1, 2):
        with warehouse.update("night 1/2") as update:
            update.replace("numbers", spark.range(2))
        assert warehouse.read("numbers").count() == expected


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    warehouse, months
):
    with warehouse.update() as update:
        update.replace("totals", months, BY_MONTH)
    january_df = warehouse.read("totals", ["2024-01"])
    snapshot_df = warehouse.read("totals")

    with warehouse.update() as update:
        february_df = months.filter("value = 2").replace(2, 20)
        update.replace_partitions(
            "totals", february_df, BY_MONTH, ["2024-02", "2024-03"]
        )

    assert sorted_rows(warehouse.read("totals")) == [("2024-01", 1), ("2024-02", 20)]
    assert warehouse.read("totals", ["2024-01"]).inputFiles() == january_df.inputFiles()
    assert sorted_rows(snapshot_df) == sorted_rows(months)
    unused_partitions = [
        Path(directory).name for directory in warehouse.unused_folders()
    ]
    assert unused_partitions == ["month_id=2024-02", "month_id=2024-03"]


@pytest.mark.parametrize("screened", [True, False])
@pytest.mark.parametrize("gather", [True, False])
def test_files_follow_layout_sort_order(spark, warehouse, gather, screened):
    df = spark.range(0, 500, 1, 2).selectExpr(
        "'2024-0' || id % 3 AS month_id", "hash(id) AS day"
    )
    with warehouse.update() as update:
        input_df = flag_rejects(df, {"negative": df.day < 0}) if screened else df
        update.replace("rows", input_df, TableLayout("month_id", ("day",), gather))

    days_per_file = [
        pq.read_table(path)["day"] for path in Path(warehouse.root).rglob("*.parquet")
    ]

    assert days_per_file and all(
        days.to_pylist() == sorted(days.to_pylist()) for days in days_per_file
    )


def test_rejected_rows_are_quarantined_even_with_null_partition_key(spark, warehouse):
    rows = [("2024-01", 1, None), ("2024-02", 2, "bad"), (None, 3, "undated")]
    with warehouse.update() as update:
        appended_partitions = update.append(
            "rows", make_df(spark, "month_id value reject_reason", rows), BY_MONTH
        )

    assert appended_partitions == warehouse.partitions("rows") == {"2024-01"}
    assert sorted_rows(warehouse.read("rows")) == [("2024-01", 1)]
    assert sorted_rows(warehouse.read_quarantined("rows")) == sorted_rows(rows[1:])
    assert sorted_rows(warehouse.read_with_quarantined("rows")) == sorted_rows(rows)


def test_stale_writer_fails_without_overwriting_concurrent_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as stale_update:
        stale_update.notes["winner"] = "slow"
        with Warehouse(spark, warehouse.root).update() as concurrent_update:
            concurrent_update.notes["winner"] = "fast"
    assert Warehouse(spark, warehouse.root).notes == {"winner": "fast"}


def test_claim_rejects_second_table_owner(warehouse):
    with warehouse.update() as update:
        update.claim("totals", "the stream")
    with pytest.raises(
        ValueError, match="kept by the stream"
    ), warehouse.update() as update:
        update.claim("totals", "rebuilds")


def test_superseded_writes_are_listed_but_not_deleted(spark, warehouse):
    for num_rows in (1, 2):
        with warehouse.update() as update:
            update.replace("numbers", spark.range(num_rows))

    (unused_dir,) = warehouse.unused_folders()

    assert Path(unused_dir).is_dir() and spark.read.parquet(unused_dir).count() == 1


def test_default_root_is_under_shared_dir(spark):
    assert Warehouse(spark).root.startswith(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_large_file_is_split_across_tasks_even_with_low_parallelism(
    spark, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    num_rows = 80_000
    path = str(tmp_path / "events.parquet")
    events = {
        "month_id": ["2024-01"] * num_rows,
        "id": range(num_rows),
        "filler": ["x" * 1000] * num_rows,
    }
    pq.write_table(
        pa.table(events), path, 1000, use_dictionary=False, compression="none"
    )

    with Warehouse(session, output).update() as update:
        layout = TableLayout("month_id", ("id",), gather=False)
        update.replace("events", session.read.parquet(path), layout)

    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == num_rows
    assert max(rows_per_file) < num_rows / 2


@pytest.mark.parametrize(("chosen", "used"), [("1g", "33554432"), ("1m", "1m")])
def test_update_caps_and_restores_max_partition_bytes(spark, output, chosen, used):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, chosen)
    with pytest.raises(SimulatedCrash), Warehouse(session, output).update():
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == used
        raise SimulatedCrash
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == chosen
