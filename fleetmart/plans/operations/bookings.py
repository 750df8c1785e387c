"""Aircraft slot bookings: booked hours and double bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest

from fleetmart.functions import dates, rules
from fleetmart.functions.durations import HOUR, seconds_to_interval, sum_in_units
from fleetmart.model.dimensions import REGISTRATION
from fleetmart.operators.periods import count_overlaps
from fleetmart.operators.sets import union_table_hierarchy
from fleetmart.sources import schemas
from fleetmart.sources.extracts import Extracts


def scan_slots_with_children(spark: SparkSession, source: str) -> DataFrame:
    """Total slots and booked hours per aircraft, month and kind across all three slot tables."""
    month = dates.month_id("scheduled_departure").alias("month_id")
    slots = Extracts(spark, source).all_slots()
    return slots.groupBy(REGISTRATION, month, "kind").agg(
        count("*").alias("slot_count"),
        count_if(col("table_name") == "slots").alias("parent_only_count"),
        sum_in_units(
            greatest(rules.scheduled_duration(), seconds_to_interval(0)), HOUR
        ).alias("booked_hours"),
    )


def double_booked_slots(spark: SparkSession, source: str) -> DataFrame:
    """Return the periods in which an aircraft has overlapping slots, ignoring cancelled flights."""
    extracts = Extracts(spark, source)
    tables = {table: extracts.read(table) for table in schemas.OPERATIONS_TABLES}
    tables["flights"] = tables["flights"].filter(~col("cancelled").eqNullSafe(True))
    slots = union_table_hierarchy(tables, list(schemas.SLOT_COLUMNS))
    periods = count_overlaps(
        slots, [REGISTRATION], "scheduled_departure", "scheduled_arrival"
    )
    overlapping = periods.filter(col("overlaps") > 0)
    return overlapping.toDF(
        REGISTRATION, "slot_start", "slot_end", "copies", "clash_count"
    )
