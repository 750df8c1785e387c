"""Nightly full refresh of all three summaries.

The refresh is a single transaction, so readers see either all old or all new summaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fleetmart.functions.columns import alias_columns, zero_if_null
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.sets import union_all
from fleetmart.plans.summaries import build
from fleetmart.plans.summaries.build import (
    AIRPORT_SUMMARY_TABLE,
    DAILY_SUMMARY_TABLE,
    MONTHLY_SUMMARY_TABLE,
)
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.star import Star
from fleetmart.sources.warehouse import Snapshot, Warehouse


def refresh_complete(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """The nightly job: rebuild all three summaries and report control totals per aircraft."""
    warehouse = Warehouse(spark, output)
    rebuild_all_summaries(warehouse, Extracts(spark, source), run_id)
    warehouse.create_views(
        DAILY_SUMMARY_TABLE, MONTHLY_SUMMARY_TABLE, AIRPORT_SUMMARY_TABLE
    )
    return compute_control_totals(warehouse)


def rebuild_all_summaries(
    warehouse: Warehouse, extracts: Extracts, run_id: str | None = None
) -> None:
    """Atomically overwrite all three summaries and the monthly totals used for KPIs."""
    with warehouse.update(run_id) as update:
        build.rebuild_summaries(
            update, extracts, Star.of(extracts), build.ALL_SUMMARIES
        )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return summary row counts and departure and MAREP totals per aircraft for reconciliation."""
    row_count = lit(1)
    metrics_by_table = {
        DAILY_SUMMARY_TABLE: {
            "daily_rows": row_count,
            "departures": "total_operations",
        },
        MONTHLY_SUMMARY_TABLE: {"monthly_rows": row_count},
        AIRPORT_SUMMARY_TABLE: {
            "airport_rows": row_count,
            "mareps": "maintenance_logbook_count",
        },
    }
    metrics_df = union_all(
        snapshot.read(table).select(REGISTRATION, *alias_columns(columns))
        for table, columns in metrics_by_table.items()
    )
    total_cols = ("daily_rows", "monthly_rows", "departures", "airport_rows", "mareps")
    return metrics_df.groupBy(REGISTRATION).agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in total_cols]
    )
