"""Helpers for inspecting file access and Spark job metrics."""

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

from fleetmart import Warehouse


def files_by_partition(spark, warehouse_path, table) -> dict[str, set[str]]:
    """Return the input files of each partition of ``table``."""
    warehouse = Warehouse(spark, warehouse_path)
    return {
        name: set(warehouse.read(table, [name]).inputFiles())
        for name in warehouse.partitions(table)
    }


def unchanged_partitions(before: dict, after: dict) -> list[str]:
    """Return the partitions that have the same files in both snapshots."""
    return sorted(name for name, files in after.items() if before.get(name) == files)


@contextmanager
def unreadable(folder, *patterns: str):
    """Temporarily corrupt the matching Parquet files so that any attempt to read them fails."""
    backups = {
        path: path.read_bytes()
        for pattern in patterns
        for path in Path(folder).glob(pattern)
    }
    assert backups
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def collect_job_ids(spark, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its jobs read from files, including eager probe queries."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in collect_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )
