"""Operators on half-open time periods, ``[start, end)``.

Overlaps are counted with a sweep-line algorithm. No operator joins periods pairwise, so the
cost stays linear in the row count even when thousands of periods are open at once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from fleetmart.functions.columns import ColumnOrName, as_column, zero_if_null
from fleetmart.functions.durations import DAY, elapsed, seconds_to_interval
from fleetmart.operators.joins import lookup_join, semi_join
from fleetmart.operators.sets import union_all
from fleetmart.operators.timeline import Timeline
from fleetmart.session import cut_lineage


def split_at_midnight(
    periods_df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Explode each period into one row per calendar day, with ``piece_date`` and ``piece_length``.

    ``piece_number`` is the zero-based index of the day within the period. An empty period yields
    one zero-length row. A period that is reversed or has a null bound yields a single row in
    which all three columns are null.
    """
    bounds_df = periods_df.withColumns(
        {"_start": as_column(start), "_end": as_column(end)}
    )
    start_ts, end_ts = col("_start"), col("_end")
    inclusive_end = greatest(start_ts, end_ts - lit(timedelta(microseconds=1)))
    day_offsets = sequence(lit(0), datediff(to_date(inclusive_end), to_date(start_ts)))
    day = date_add(to_date(start_ts), col("piece_number"))
    midnight = day.cast("timestamp_ntz")
    duration = elapsed(
        greatest(start_ts, midnight), least(end_ts, midnight + seconds_to_interval(DAY))
    )
    return (
        bounds_df.withColumn(
            "piece_number", explode_outer(when(start_ts <= end_ts, day_offsets))
        )
        .withColumns(
            {"piece_date": day, "piece_length": when(day.isNotNull(), duration)}
        )
        .drop("_start", "_end")
    )


def merge_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods, transitively."""
    timeline = Timeline.of(periods_df, keys, [start])
    by_start_df = periods_df.groupBy(*keys, start).agg(
        F.max(end).alias(end), *[F.sum(name).alias(name) for name in sums]
    )
    running_max_df = timeline.with_totals_before(by_start_df, maxima=[end])
    follows_gap = coalesce(col(start) > col(f"{end}_before"), lit(True))
    return timeline.summarize_runs(running_max_df, follows_gap, sums, [end]).select(
        *keys, start, end, *sums
    )


def count_overlaps(
    periods_df: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return each distinct non-empty period with its counts of ``copies`` and ``overlaps``.

    A period overlaps every other that starts before its end, except those that end by its start.
    """
    distinct_df = (
        periods_df.filter(col(end) > col(start)).groupBy(*keys, start, end).count()
    )
    is_start = col("is_start")
    boundaries_df = distinct_df.withColumn(
        "is_start", explode(array(lit(False), lit(True)))
    )
    boundaries_df = boundaries_df.withColumns(
        {
            "at": when(is_start, col(start)).otherwise(col(end)),
            "started": when(is_start, col("count")),
            "ended": when(~is_start, col("count")),
        }
    )
    timeline = Timeline.of(periods_df, keys, ["at", "is_start", start, end])
    running_totals_df = timeline.with_totals_before(
        boundaries_df, sums=["started", "ended"]
    )
    signed_count = when(is_start, -zero_if_null("ended_before")).otherwise(
        col("started_before")
    )
    return running_totals_df.groupBy(*keys, start, end).agg(
        F.max("count").alias("copies"), (F.sum(signed_count) - 1).alias("overlaps")
    )


def filter_within_periods(
    df: DataFrame,
    ts_col: str,
    periods_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Return the rows whose timestamp ``ts_col`` falls in at least one period with the same key.

    Adds ``open_periods``, the number of such periods, and ``open_until``, their latest end.
    """
    boundary = inline(
        array(
            struct(col(start).alias(ts_col), lit(1).alias("opened")),
            struct(col(end).alias(ts_col), lit(-1).alias("opened")),
        )
    )
    periods_df = periods_df.filter(col(end) > col(start))
    boundaries_df = (
        periods_df.select(*keys, col(end).alias("until"), boundary)
        .groupBy(*keys, ts_col, lit(False).alias("is_probe"))
        .agg(F.sum("opened").alias("opened"), F.max("until").alias("until"))
    )
    # Pre-filter by date, since most rows fall on days that no period of their key overlaps.
    dated_df = df.withColumn("piece_date", to_date(ts_col))
    period_days_df = split_at_midnight(periods_df, start, end)
    candidates_df = semi_join(
        dated_df, period_days_df, [*keys, "piece_date"], salt=True
    )
    candidates_df = cut_lineage(candidates_df.drop("piece_date"))
    probes_df = candidates_df.select(*keys, ts_col, lit(True).alias("is_probe"))
    events_df = union_all([boundaries_df, probes_df.distinct()])
    timeline = Timeline.of(
        union_all([candidates_df.select(keys), periods_df.select(keys)]),
        keys,
        [ts_col, "is_probe"],
    )
    running_totals_df = timeline.with_totals_before(
        events_df, sums=["opened"], maxima=["until"]
    )
    matched_df = running_totals_df.filter(
        col("is_probe") & (col("opened_before") > 0)
    ).select(
        *keys,
        ts_col,
        col("opened_before").alias("open_periods"),
        col("until_before").alias("open_until"),
    )
    return lookup_join(candidates_df, matched_df, [*keys, ts_col], salt=True)
