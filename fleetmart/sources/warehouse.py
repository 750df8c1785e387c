"""Atomic commits for Parquet tables, so that a failed job never exposes partial writes.

Overwriting a Parquet directory is not atomic, and dynamic partition overwrite cannot empty a
partition. Instead, every write goes to a new directory, and a small manifest, written last, lists
the directories that make up each table::

    <root>/<table>/write=<id>/status=accepted/month_id=2024-01/part-*.parquet
    <root>/<table>/write=<id>/status=quarantined/month_id=2024-01/part-*.parquet
    <root>/_manifests/0000000007.json

Superseded directories are left in place so that running queries are unaffected. Tables must
therefore be read through ``Snapshot.read``, not as plain Parquet directories.
"""

import json
import uuid
from collections import Counter
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from fleetmart.operators.constraints import REJECT_REASON
from fleetmart.operators.sets import empty_dataframe
from fleetmart.session import new_scratch_path, map_concurrently, small_scan_tasks
from fleetmart.sources.folders import HadoopFolder

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
MANIFESTS_DIR = "_manifests"
FINISHED_MARKER = "_FINISHED"

# Partition values to select. None selects all partitions.
PartitionFilter = Container[str] | None


class TableLayout(NamedTuple):
    """Physical table layout: partitioned by ``partition``, with files sorted by ``order``.

    ``gather`` rebalances rows before the write to produce fewer, well-sized files. This suits
    aggregates, where every task holds a few rows of each month. Event rows arrive roughly in time
    order and make up most of the data, so they are written without a shuffle.
    """

    partition: str
    order: tuple[str, ...] = ()
    gather: bool = True


def partitions_of(rows: DataFrame, column: str) -> set[str]:
    """Collect the distinct values of a partition column. The result is small: one per partition."""
    return {value for (value,) in rows.select(column).distinct().collect()}


class Snapshot:
    """A consistent view of the stored tables and their job metadata (``notes``)."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping, notes: Mapping):
        self.spark = spark
        self.root = root
        self.notes = dict(notes)
        self._tables = dict(tables)
        self._folder = HadoopFolder(spark, root)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def read(self, table: str, partitions: PartitionFilter = None) -> DataFrame:
        """Read the accepted rows of ``table``, pruning to ``partitions`` before listing files."""
        return self._scan(table, self._folders(table, ACCEPTED, partitions)).drop(
            REJECT_REASON
        )

    def read_quarantined(
        self, table: str, partitions: PartitionFilter = None
    ) -> DataFrame:
        """Read the quarantined rows of ``table``, each with its ``reject_reason``."""
        return self._scan(table, self._folders(table, QUARANTINED, partitions))

    def read_with_quarantined(
        self, table: str, partitions: PartitionFilter = None
    ) -> DataFrame:
        """Read both accepted and quarantined rows. Accepted rows have a null ``reject_reason``."""
        df = self._scan(table, self._folders(table, partitions=partitions))
        if REJECT_REASON in df.columns:
            return df
        return df.withColumn(REJECT_REASON, lit(None).cast("string"))

    def schema(self, table: str) -> StructType:
        """Return the stored schema of ``table``, with ``reject_reason`` if it has a quarantine."""
        if table not in self:
            raise LookupError(f"no job has stored {table} in {self.root}")
        return StructType.fromJson(self._tables[table]["schema"])

    def partitions(self, table: str) -> set[str]:
        """Return the partitions of ``table`` that contain accepted rows."""
        return set(self.writes_per_partition(table))

    def writes_per_partition(self, table: str) -> Counter[str]:
        """Count the separate writes that make up each partition's accepted rows."""
        return Counter(
            _parse_partition(folder) for folder in self._folders(table, ACCEPTED)
        )

    def create_views(self, *tables: str) -> None:
        """Register the given tables (default: all) as temp views for ``spark.sql``."""
        for table in tables or self:
            self.read(table).createOrReplaceTempView(table)

    def _folders(
        self, table: str, status: str | None = None, partitions: PartitionFilter = None
    ) -> list[str]:
        return [
            folder
            for folder in self._tables.get(table, {}).get("folders", [])
            if status in (None, _parse_status(folder))
            and (partitions is None or _parse_partition(folder) in partitions)
        ]

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = self.schema(table)
        if not folders:
            return empty_dataframe(self.spark, schema)
        base_path = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            schema.names
        )


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads within a transaction see its own writes.

    Rows with a non-null ``reject_reason`` are written to the table's quarantine in the same pass.
    """

    def __init__(self, warehouse: "Warehouse", run_id: str | None):
        super().__init__(
            warehouse.spark, warehouse.root, warehouse._tables, warehouse.notes
        )
        self._can_resume = bool(run_id)
        self._run = f"{warehouse.version + 1}.{quote(run_id or 'unnamed', safe='')}"
        self._written: set[str] = set()
        self._own_folders = warehouse._own_folders

    def claim(self, table: str, strategy: str) -> None:
        """Register the load ``strategy`` for ``table``, raising if it already uses another.

        Each incremental strategy relies on its own state, so mixing them would lose or duplicate
        rows.
        """
        registered_strategy = self.notes.setdefault(f"{table}_kept_by", strategy)
        if registered_strategy != strategy:
            raise ValueError(
                f"{table} in {self.root} is kept by {registered_strategy}, not by {strategy}"
            )

    def replace(
        self, table: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> None:
        """Overwrite ``table`` with ``rows``."""
        self._store(table, rows, layout, dropped=self._folders(table))

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> None:
        """Overwrite several independent tables concurrently."""

        def replace_table(table: str) -> None:
            self.replace(table, tables[table], (layouts or {}).get(table))

        map_concurrently(self.spark, replace_table, tables)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout,
        partitions: PartitionFilter,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Partitions left empty are dropped."""
        self._store(
            table, rows, layout, dropped=self._folders(table, partitions=partitions)
        )

    def replace_quarantined(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout,
        partitions: PartitionFilter,
    ) -> None:
        """Overwrite the quarantine of ``partitions`` with invalid ``rows``; append valid ones."""
        self._store(
            table, rows, layout, dropped=self._folders(table, QUARANTINED, partitions)
        )

    def append(
        self, table: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> set[str]:
        """Append ``rows`` to ``table`` and return the partitions that received accepted rows."""
        new_folders = self._store(table, rows, layout, dropped=[])
        return {
            _parse_partition(folder)
            for folder in new_folders
            if layout and _parse_status(folder) == ACCEPTED
        }

    def _store(
        self,
        table: str,
        rows: DataFrame,
        layout: TableLayout | None,
        dropped: list[str],
    ) -> list[str]:
        if table in self._written:
            raise ValueError(f"{table} was already written in this update")
        self._written.add(table)
        resumed_folder = self._finished_write(table) if self._can_resume else None
        write_folder = resumed_folder or self._write(table, rows, layout)
        new_folders = self._subfolders(table, write_folder)
        if layout:
            new_folders = [
                leaf
                for folder in new_folders
                for leaf in self._subfolders(table, folder)
            ]
        if not resumed_folder:
            self._own_folders.update([f"{table}/{folder}" for folder in new_folders])
        retained_folders = sorted(set(self._folders(table)).difference(dropped))
        self._tables[table] = {
            "schema": rows.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
        return new_folders

    def _finished_write(self, table: str) -> str | None:
        """Find a completed but uncommitted write from an earlier attempt of this run, if any."""
        for write_folder in self._folder.names(table):
            is_same_run = write_folder.rpartition(".")[0] == f"write={self._run}"
            if is_same_run and self._folder.exists(
                f"{table}/{write_folder}/{FINISHED_MARKER}"
            ):
                return write_folder
        return None

    def _write(self, table: str, rows: DataFrame, layout: TableLayout | None) -> str:
        write_folder = f"write={self._run}.{uuid.uuid4().hex[:8]}"
        _write_parquet(rows, f"{self.root}/{table}/{write_folder}", layout)
        if self._can_resume:
            self._folder.touch(f"{table}/{write_folder}/{FINISHED_MARKER}")
        return write_folder

    def _subfolders(self, table: str, folder: str) -> list[str]:
        names = self._folder.names(f"{table}/{folder}")
        return [f"{folder}/{name}" for name in names if "=" in name]


class Warehouse(Snapshot):
    """The tables committed under ``root``, which defaults to a new path in the shared directory.

    Only one writer is supported at a time. A conflicting commit fails with ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(
            spark, str(root or new_scratch_path(spark, "warehouse")), {}, {}
        )
        self._own_folders: set[str] = set()
        manifests = [
            name for name in self._folder.names(MANIFESTS_DIR) if name.endswith(".json")
        ]
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        if manifests:
            manifest = json.loads(
                self._folder.read_text(f"{MANIFESTS_DIR}/{manifests[-1]}")
            )
            self._tables = manifest["tables"]
            self.notes = manifest["notes"]

    def unused_folders(self) -> list[str]:
        """List the superseded or uncommitted directories under committed tables.

        They are safe to delete once no job or query is running.
        """
        referenced = {
            f"{table}/{folder}"
            for table in self
            for folder in self._tables[table]["folders"]
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            if any(path.startswith(f"{folder}/") for path in referenced):
                for name in self._folder.names(folder):
                    if "=" in name:
                        yield from find_unreferenced(f"{folder}/{name}")
            elif folder not in referenced:
                yield f"{self.root}/{folder}"

        return [folder for table in self for folder in find_unreferenced(table)]

    def remove_own_superseded(self) -> None:
        """Delete directories written by this instance that are no longer referenced."""
        referenced = {
            f"{table}/{folder}" for table in self for folder in self._folders(table)
        }
        for folder in self._own_folders - referenced:
            self._folder.remove(folder)
        self._own_folders &= referenced

    @contextmanager
    def update(self, run_id: str | None = None) -> Iterator[Transaction]:
        """Open a write-audit-publish transaction that commits on exit unless an error is raised.

        A retry with the same ``run_id`` reuses the table writes that the failed attempt completed.
        Event rows are sorted in their scan tasks, so scan partition size is capped in the block.
        """
        txn = Transaction(self, run_id)
        with small_scan_tasks(self.spark):
            yield txn
        if (txn._tables, txn.notes) == (self._tables, self.notes):
            return
        manifest = json.dumps({"tables": txn._tables, "notes": txn.notes})
        self._folder.publish_text(
            f"{MANIFESTS_DIR}/{self.version + 1:010d}.json", manifest
        )
        self._tables, self.notes, self.version = (
            txn._tables,
            txn.notes,
            self.version + 1,
        )


def _write_parquet(rows: DataFrame, path: str, layout: TableLayout | None) -> None:
    partition_columns = [layout.partition] if layout else []
    if REJECT_REASON in rows.columns:
        status = when(col(REJECT_REASON).isNull(), ACCEPTED).otherwise(QUARANTINED)
        rows = rows.withColumn("status", status)
        partition_columns = ["status", *partition_columns]
    else:
        # Spark would optimize a constant partition column out of the sort, then discard the sort.
        path = f"{path}/status={ACCEPTED}"
    if layout:
        # Rebalancing splits large partitions across tasks and coalesces small ones.
        output_df = rows.hint("rebalance", layout.partition) if layout.gather else rows
        rows = output_df.sortWithinPartitions(*partition_columns, *layout.order)
    rows.write.parquet(path, partitionBy=partition_columns)


def _parse_status(folder: str) -> str:
    return folder.split("/")[1].removeprefix("status=")


def _parse_partition(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
