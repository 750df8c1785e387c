"""Readers for landed source tables, validated at ingestion and corrected from the change log."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmart.model.changes import apply_changes
from fleetmart.sources import schemas
from fleetmart.sources.warehouse import PartitionFilter, Snapshot

APPLIED_CHANGES = "applied_flight_changes"


class Source(Protocol):
    """Interface for reading source tables with their declared schemas."""

    def read(self, table: str) -> DataFrame:
        """Read ``table``."""


@dataclass(frozen=True)
class LandedSource:
    """Reads the accepted rows ingested into ``tables``, optionally limited to ``partitions``."""

    tables: Snapshot
    partitions: PartitionFilter = None

    def read(self, table: str) -> DataFrame:
        """Read ``table``, converting durations back to seconds."""
        df = self.tables.read(table, self.partitions)
        if "duration" in df.columns:
            df = df.withColumn("duration_seconds", col("duration").cast("long"))
        return df.select(*schemas.TABLE_COLUMNS[table])


@dataclass(frozen=True)
class CorrectedSource:
    """Wraps ``source`` so that its flights reflect all changes applied in ``tables``."""

    source: Source
    tables: Snapshot

    def read(self, table: str) -> DataFrame:
        """Read ``table``, applying any recorded changes if it is the flights table."""
        df = self.source.read(table)
        if table == "flights" and APPLIED_CHANGES in self.tables:
            return apply_changes(df, self.tables.read(APPLIED_CHANGES))
        return df
