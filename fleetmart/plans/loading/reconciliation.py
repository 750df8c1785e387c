"""Reconcile the event and aggregate warehouses against the sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmart.functions.columns import zero_if_null
from fleetmart.model.measures import (
    AMOUNT_TYPE,
    REPORTING_COLUMN_MAP,
    UTILIZATION_COLUMN_MAP,
    combine_totals,
    sum_amount_where,
)
from fleetmart.operators.sets import union_with_label
from fleetmart.plans.kpis.activity import compute_monthly_activity
from fleetmart.plans.kpis.reports import aggregate_aircraft_months
from fleetmart.plans.loading.aggregate_warehouse import (
    REPORTING,
    UTILIZATION,
    load_aggregates,
)
from fleetmart.plans.loading.event_warehouse import load_events
from fleetmart.session import run_concurrently
from fleetmart.sources.extracts import Extracts
from fleetmart.sources.landed import CorrectedSource
from fleetmart.sources.star import FACT_TABLES, FACTS, Star
from fleetmart.sources.warehouse import Warehouse

LOADERS = {FACT_TABLES["flight"]: load_events, UTILIZATION: load_aggregates}


def reconcile_warehouses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare each measure's monthly total across the sources and both warehouses.

    Any warehouse missing from ``output`` is loaded first. The event warehouse rejects unknown
    aircraft. The aggregate warehouse also rejects aircraft with missing attributes and reporters
    without a role. Any other discrepancy means that a fact table has lost or gained rows.
    """
    extracts = Extracts(spark, source)
    warehouse = Warehouse(spark, output)
    if pending_loaders := [
        loader for table, loader in LOADERS.items() if table not in warehouse
    ]:
        with warehouse.update() as update:
            run_concurrently(
                spark,
                *[partial(loader, update, extracts) for loader in pending_loaders],
            )
    datasets = {
        "in_sources": compute_monthly_activity(
            Star.derived(CorrectedSource(extracts, warehouse)), FACTS
        ),
        "in_event_warehouse": compute_monthly_activity(Star.stored(warehouse), FACTS),
        "in_aggregate_warehouse": aggregate_aircraft_months(
            *map(warehouse.read, (UTILIZATION, REPORTING))
        ),
    }
    group_keys = ["place", "month_id"]
    measure_names = UTILIZATION_COLUMN_MAP | REPORTING_COLUMN_MAP
    measure_cols = [
        zero_if_null(name).cast(AMOUNT_TYPE).alias(name) for name in measure_names
    ]
    monthly_totals = combine_totals([union_with_label(datasets, "place")], *group_keys)
    unpivoted = monthly_totals.unpivot(group_keys, measure_cols, "measure", "total")
    return unpivoted.groupBy("month_id", "measure").agg(
        *[
            sum_amount_where(col("place") == label, "total").alias(label)
            for label in datasets
        ]
    )
