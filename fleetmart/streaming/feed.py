"""Write a stream to the warehouse, committing each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from fleetmart.functions import dates
from fleetmart.functions.durations import timestamp_literal
from fleetmart.operators.sets import empty_dataframe
from fleetmart.session import small_scan_tasks
from fleetmart.sources.folders import HadoopFolder
from fleetmart.sources.warehouse import Transaction, Warehouse, partitions_of

MergeFunction = Callable[[Transaction, DataFrame], None]

DAWN = datetime.min.isoformat()
DUSK = datetime.max.isoformat()
STAGING_DIR = "_staged"
LOAD_MONTH = "load_month"


def process_available(
    stream: DataFrame, warehouse: Warehouse, table: str, merge: MergeFunction
) -> None:
    """Merge all data that has arrived since the last run into ``table`` in micro-batches.

    On restart, Spark replays the in-flight batch. The batch ID is committed atomically with the
    tables, so a batch that was already committed is skipped.
    """
    progress_key = f"last_batch_of_{table}"

    def merge_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.notes.get(progress_key, -1):
            with warehouse.update() as update:
                merge(update, batch)
                update.notes[progress_key] = batch_id

    _run_stream(stream, warehouse, table, merge, merge_idempotently)


def process_available_by_load_time(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge: MergeFunction,
    cutoffs: Sequence[str] | None,
) -> None:
    """Like ``process_available``, but commit new data in load-time ranges that end at ``cutoffs``.

    If ``cutoffs`` is None, split at the start of each month. Progress is tracked as the batch ID
    and the load time committed within that batch, so a restart may use different cutoffs, and
    later files may contain any load times.

    New files are read once and staged by load month, so each range scans only its own partitions.
    """
    progress_key = f"progress_of_{table}"

    def merge_by_load_time(batch: DataFrame, batch_id: int) -> None:
        last_batch_id, committed_until = warehouse.notes.get(progress_key, (-1, DUSK))
        start = DAWN if batch_id > last_batch_id else committed_until
        if start == DUSK:
            return
        with _stage_by_load_month(batch, warehouse) as staged_df:
            batch_cutoffs = (
                _get_month_cutoffs(staged_df) if cutoffs is None else cutoffs
            )
            range_ends = {
                DUSK,
                *(
                    datetime.fromisoformat(cutoff).isoformat()
                    for cutoff in batch_cutoffs
                ),
            }
            for end in sorted(end for end in range_ends if end > start):
                with warehouse.update() as update:
                    merge(update, _filter_by_load_time(staged_df, start, end))
                    update.notes[progress_key] = (batch_id, end)
                start = end

    with small_scan_tasks(stream.sparkSession):
        _run_stream(stream, warehouse, table, merge, merge_by_load_time)


@contextmanager
def _stage_by_load_month(batch: DataFrame, warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield a copy of ``batch``, partitioned by load month in a staging directory deleted on exit."""
    staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
    path = f"{warehouse.root}/{staging_dir}"
    batch_with_month = batch.withColumn(LOAD_MONTH, dates.month_id(_load_time()))
    try:
        batch_with_month.write.parquet(path, partitionBy=LOAD_MONTH, compression="zstd")
        yield warehouse.spark.read.schema(batch_with_month.schema).parquet(path)
    finally:
        HadoopFolder(warehouse.spark, warehouse.root).remove(staging_dir)


def _filter_by_load_time(staged_df: DataFrame, start: str, end: str) -> DataFrame:
    inclusive_end = (datetime.fromisoformat(end) - datetime.resolution).isoformat()
    pruned_df = staged_df.filter(
        col(LOAD_MONTH).between(start[:7], inclusive_end[:7])
    ).drop(LOAD_MONTH)
    return pruned_df.filter(
        (_load_time() >= timestamp_literal(start))
        & (_load_time() < timestamp_literal(end))
    )


def _load_time() -> Column:
    return coalesce("loaded_at", timestamp_literal(DAWN))


def _run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge: MergeFunction,
    on_batch: Callable,
) -> None:
    writer = stream.writeStream.foreachBatch(on_batch).trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{warehouse.root}/_streams/{table}"
    ).awaitTermination()
    if table not in warehouse:
        with warehouse.update() as update:
            merge(update, empty_dataframe(warehouse.spark, stream.schema))


def _get_month_cutoffs(batch: DataFrame) -> list[str]:
    months = batch.select(dates.month_id("loaded_at").alias("month_id")).dropna()
    return [f"{month}-01" for month in sorted(partitions_of(months, "month_id"))[1:]]
