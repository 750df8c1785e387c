"""Readers that load the source extracts with their declared schemas."""

from dataclasses import dataclass
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    lit,
    regexp_replace,
    size,
    struct,
    udf,
)

from fleetmart.functions import dates
from fleetmart.functions.durations import timestamp_literal
from fleetmart.operators.sets import union_table_hierarchy
from fleetmart.sources import schemas
from fleetmart.sources.folders import HadoopFolder
from fleetmart.sources.landed import CorrectedSource, LandedSource
from fleetmart.sources.months import MonthFilter, filter_by_months
from fleetmart.sources.warehouse import Snapshot, Warehouse

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


class DeliveryError(ValueError):
    """Raised when delivered files do not match the schema declared by their source system."""


@dataclass(frozen=True)
class Extracts:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per source table.

    The directory may also be a warehouse. In that case its landed tables are read instead,
    excluding quarantined rows and including the flight corrections applied there.

    If ``loaded_before`` is set, tables with a load timestamp are read as of that time.
    """

    spark: SparkSession
    folder: str
    loaded_before: str | None = None

    @cached_property
    def stored(self) -> Snapshot:
        """Snapshot of the tables committed in the directory; empty for plain extracts."""
        return Warehouse(self.spark, self.folder)

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists as an extract or a landed table."""
        return table in self.stored or HadoopFolder(self.spark, self.folder).exists(
            f"{table}.parquet"
        )

    def path(self, table: str) -> str:
        """Return the extract path for ``table``."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, months: MonthFilter = None) -> DataFrame:
        """Read ``table`` with its declared schema.

        ``months`` filters flights and other slots by scheduled departure month. For landed tables,
        it also prunes partitions.
        """
        if table in self.stored:
            df = CorrectedSource(LandedSource(self.stored, months), self.stored).read(
                table
            )
        else:
            df = self.spark.read.schema(schemas.get_schema_ddl(table)).parquet(
                self.path(table)
            )
        df = filter_by_months(df, dates.month_id("scheduled_departure"), months)
        if self.loaded_before and "loaded_at" in schemas.TABLE_COLUMNS[table]:
            return df.filter(col("loaded_at") < timestamp_literal(self.loaded_before))
        return df

    def read_checked(self, table: str) -> DataFrame:
        """Read ``table``, raising ``DeliveryError`` if any file has a missing or mistyped column.

        A column missing from only some files still appears in the merged schema and reads as null,
        so the executors also check each file's Parquet footer. Validation reads no rows.
        """
        self._require_columns(table)
        df = self.read(table)
        if len(df.inputFiles()) > 1:
            self._require_columns_in_each_file(table)
        return df

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a file stream with its declared schema."""
        reader = self.spark.readStream.schema(schemas.get_schema_ddl(table)).option(
            "maxFileAge", MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet")

    def all_slots(self, months: MonthFilter = None) -> DataFrame:
        """Union flight, maintenance and other slots, tagged with their source ``table_name``."""
        tables = {
            table: self.read(table, months) for table in schemas.OPERATIONS_TABLES
        }
        return union_table_hierarchy(tables, list(schemas.SLOT_COLUMNS))

    def all_work_orders(self) -> DataFrame:
        """Union forecasted and logbook work orders, tagged with their source ``table_name``."""
        tables = {table: self.read(table) for table in schemas.WORK_ORDER_TABLES}
        return union_table_hierarchy(tables, list(schemas.WORK_ORDER_COLUMNS))

    def _require_columns(self, table: str) -> None:
        path = self.path(table)
        try:
            actual_types = dict(self.spark.read.parquet(path, mergeSchema=True).dtypes)
        except Py4JJavaError as error:
            raise DeliveryError(f"{path}: the files have no common schema") from error
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, declared {expected_type}"
            for name, expected_type in schemas.TABLE_COLUMNS[table].items()
            if actual_types.get(name) != expected_type
        ]
        if mismatches:
            raise DeliveryError(f"{path}: {'; '.join(mismatches)}")

    def _require_columns_in_each_file(self, table: str) -> None:
        read_column_names = udf(
            lambda uri: parquet.read_schema(uri).names, "array<string>"
        )
        uri = regexp_replace("_metadata.file_path", "^s3[an]:", "s3:")
        missing_columns = array_except(
            lit(list(schemas.TABLE_COLUMNS[table])), read_column_names(uri)
        )
        files_df = self.spark.read.load(self.path(table), "binaryFile")
        invalid_df = files_df.select("path", missing_columns.alias("missing")).filter(
            size("missing") > 0
        )
        count, first_invalid = invalid_df.agg(
            F.count("*"), F.min(struct("path", "missing"))
        ).first()
        if count:
            raise DeliveryError(
                f"{count} files lack columns; {first_invalid.path} lacks {first_invalid.missing}"
            )
