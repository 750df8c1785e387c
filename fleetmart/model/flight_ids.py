"""Partition columns for state keyed by flight, derived from the date encoded in the flight ID.

Unlike the departure date, the encoded date is the same on every row for a flight, even after the
flight is rescheduled. Unlike a hash, it keeps the flights of one batch in a few partitions. IDs
without a date prefix are hashed into a separate set of partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, substring, when

ID_MONTH = "id_month"
ID_DAY = "id_day"
DATED_ID_PATTERN = r"\A(0[1-9]|[12][0-9]|3[01])(0[1-9]|1[0-2])[0-9]{2}"
UNDATED_PARTITIONS = 16
# 1-based start position of each two-digit date field in the flight ID.
DAY, MONTH, YEAR = 1, 3, 5


def with_id_month(df: DataFrame) -> DataFrame:
    """Add the month encoded in ``flight_id``, formatted as ``yy-MM``."""
    return df.withColumn(ID_MONTH, _partition_from_flight_id(YEAR, MONTH))


def with_id_day(df: DataFrame) -> DataFrame:
    """Add the date encoded in ``flight_id``, formatted as ``yy-MM-dd``."""
    return df.withColumn(ID_DAY, _partition_from_flight_id(YEAR, MONTH, DAY))


def _partition_from_flight_id(*field_positions: int) -> Column:
    date_partition = concat_ws(
        "-", *[substring("flight_id", start, 2) for start in field_positions]
    )
    hash_partition = concat(
        lit("undated-"), pmod(F.hash("flight_id"), lit(UNDATED_PARTITIONS))
    )
    return when(col("flight_id").rlike(DATED_ID_PATTERN), date_partition).otherwise(
        hash_partition
    )
