"""Change data capture (CDC) for the flights table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fleetmart.operators.joins import lookup_join
from fleetmart.operators.versions import get_latest_records
from fleetmart.sources import schemas

DELETE_OP = "D"


def is_delete() -> Column:
    """Return a predicate that matches delete events in the change log."""
    return col("change_kind") == DELETE_OP


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change for each flight, tolerating out-of-order and duplicate delivery."""
    return get_latest_records(change_log, ["flight_id"], ["change_id"])


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Convert the latest changes, excluding deletes, to flight rows with a ``last_change_id``."""
    return changes.filter(~is_delete()).select(
        *schemas.FLIGHT_COLUMNS,
        col("changed_at").alias("loaded_at"),
        col("change_id").alias("last_change_id"),
    )


def apply_changes(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert or delete each changed flight using its latest change, replacing all its existing rows.

    Updating an unknown flight inserts it, and deleting an unknown flight is a no-op.
    """
    unchanged_df = lookup_join(
        flights, changes.select("flight_id"), "flight_id", "left_anti", salt=True
    )
    return get_upsert_rows(changes).unionByName(unchanged_df, allowMissingColumns=True)
