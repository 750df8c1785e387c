"""Helpers for Spark session setup, the shared checkpoint directory and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Rows take about ten times their Parquet size in memory during a sort.
MAX_PARTITION_BYTES = 32 * 2**20
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Shuffled rows are sorted for a join and again on write. AQE coalesces tiny partitions.
SHUFFLE_PARTITIONS_PER_SCAN_TASK = 4


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with job defaults. Set resources via ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Keep a sketch per airport and month in memory; the default sorts after 128 keys.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
        # A job has more codegen stages than the default 100, and every batch reuses them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # No job adds its own classes, and per-session class loaders slow down code generation.
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every expression slows down plan building.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Clean up checkpoints from earlier loop iterations once they are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("fleetmart").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


@contextmanager
def small_scan_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the scan partition size so that each task can sort its rows in memory.

    More input then yields more tasks rather than larger ones, although a Parquet row group is
    never split. If the session already has a lower limit, it is left unchanged.
    """
    previous = spark.conf.get(MAX_PARTITION_BYTES_CONF)
    if _get_max_partition_bytes(spark) <= MAX_PARTITION_BYTES:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_CONF, MAX_PARTITION_BYTES)
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_CONF, previous)


@contextmanager
def small_shuffle_tasks(scanned: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count enough to sort the file scan ``scanned``.

    AQE coalesces small partitions and splits skewed ones, but does nothing if all are too large,
    so the count is derived from the input size. A higher session setting is left unchanged.
    """
    spark = scanned.sparkSession
    previous = shuffle_tasks(spark)
    size_bytes = int(
        str(scanned._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    min_partitions = ceil(
        SHUFFLE_PARTITIONS_PER_SCAN_TASK * size_bytes / _get_max_partition_bytes(spark)
    )
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, max(previous, min_partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, previous)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fleetmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/fleetmart/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an independent Spark action per item concurrently, so small jobs fill the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently."""
    map_concurrently(spark, lambda action: action(), actions)


def _get_max_partition_bytes(spark: SparkSession) -> int:
    java_utils = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils
    return java_utils.byteStringAsBytes(spark.conf.get(MAX_PARTITION_BYTES_CONF))
