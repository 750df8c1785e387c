"""Work order analyses: planned work and deferred repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from fleetmart.functions import dates
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.joins import skew_left_join, lookup_join
from fleetmart.sources.extracts import Extracts


def link_work_packages(spark: SparkSession, source: str) -> DataFrame:
    """Left join all work orders to their work packages, marking orders with none as unmatched."""
    extracts = Extracts(spark, source)
    orders = extracts.all_work_orders().select(
        "work_order_id",
        REGISTRATION,
        "kind",
        "work_package_id",
        "execution_date",
        "execution_place",
    )
    column_renames = {
        "execution_date": "package_date",
        "execution_place": "package_place",
    }
    packages = extracts.read("work_packages").withColumnsRenamed(column_renames)
    joined = skew_left_join(orders, packages, "work_package_id")
    return joined.select(*orders.columns, "matched", *column_renames.values())


def deferred_defect_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count open and overdue deferred defects per aircraft and MEL category at each month end.

    Each order is exploded into the month ends on which it was open, avoiding a calendar join.
    """
    orders = Extracts(spark, source).read("logbook_orders")
    latest_report_date = orders.select(F.max("reporting_date")).scalar()
    last_open_month = least(
        dates.absolute_month_index("execution_date") - 1,
        dates.absolute_month_index("newest_report"),
    )
    max_age_months = last_open_month - dates.absolute_month_index("reporting_date")
    snapshots = (
        orders.filter("is_deferred")
        .withColumn("newest_report", latest_report_date)
        .withColumn(
            "age", explode(when(max_age_months >= 0, sequence(lit(0), max_age_months)))
        )
        .withColumn("snapshot_date", last_day(add_months("reporting_date", "age")))
    )
    return snapshots.groupBy("snapshot_date", REGISTRATION, "mel").agg(
        count("*").alias("open_orders"),
        count_if(col("due") < col("snapshot_date")).alias("overdue_orders"),
        F.max(datediff("snapshot_date", "reporting_date")).alias("oldest_days"),
    )


def repair_deadline_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Summarize whether faults were repaired on time, per MEL category and reporting month.

    Repairs dated before their report count as ``misdated`` and are excluded from the other repair
    metrics. Repairs without a due date count as ``no_deadline``. The five status counts sum to
    ``fault_count``.
    """
    orders = Extracts(spark, source).read("logbook_orders")
    repair_date = col("execution_date")
    due_date = col("due")
    days_to_repair = datediff(repair_date, "reporting_date")
    return orders.groupBy(
        "mel", dates.month_id("reporting_date").alias("month_id")
    ).agg(
        count("*").alias("fault_count"),
        count_if((days_to_repair >= 0) & (repair_date <= due_date)).alias("on_time"),
        count_if((days_to_repair >= 0) & (repair_date > due_date)).alias("late"),
        count_if((days_to_repair >= 0) & due_date.isNull()).alias("no_deadline"),
        count_if(repair_date.isNull()).alias("not_done"),
        count_if(days_to_repair < 0).alias("misdated"),
        avg(when(days_to_repair >= 0, days_to_repair)).alias("mean_days_to_repair"),
    )


def planned_work_compliance(spark: SparkSession, source: str) -> DataFrame:
    """Summarize man-hours and deadline compliance of forecasted work per station and planned month.

    Orders with no execution place fall back to their package's. Only those few orders are joined.
    """
    extracts = Extracts(spark, source)
    grouped_packages = extracts.read("work_packages").groupBy("work_package_id")
    package_places = grouped_packages.agg(
        F.min("execution_place").alias("package_place")
    )
    orders = extracts.read("forecasted_orders")
    needs_lookup = isnull("execution_place") & isnotnull("work_package_id")
    enriched = lookup_join(
        orders.filter(needs_lookup),
        package_places,
        "work_package_id",
        "left",
        salt=True,
    )
    all_orders = orders.filter(~needs_lookup).unionByName(
        enriched, allowMissingColumns=True
    )
    execution_date = col("execution_date")
    return all_orders.groupBy(
        coalesce("execution_place", "package_place").alias("station"),
        dates.month_id("planned").alias("month_id"),
    ).agg(
        count("*").alias("order_count"),
        F.sum("forecasted_man_hours").alias("man_hours"),
        count_if(execution_date <= col("deadline")).alias("on_time"),
        count_if(execution_date > col("deadline")).alias("late"),
        count_if(execution_date.isNull()).alias("not_done"),
        avg(datediff(execution_date, "planned")).alias("mean_slip_days"),
    )
