"""Skew-tolerant window operations over each key's time-ordered rows.

A window partitioned by key alone would sort all rows of a hot key in one task. Here such a key
is split into time slices that are processed in parallel. Only one or two rows per slice are
shuffled to a single task per key, so that step is bounded by the time range, not the data
volume. Every other key is a single slice, and costs the same as a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, last, max_by, struct, when, xxhash64

from fleetmart.functions.columns import alias_columns
from fleetmart.functions.durations import DAY, elapsed, timestamp_literal
from fleetmart.session import shuffle_tasks

SLICE_COLUMN = "_slice"
SLICES_PER_TASK_AND_YEAR = 4
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and sorted by ``order``.

    ``order`` starts with a non-null timestamp and must be unique within a key, so callers
    deduplicate first. That also prevents duplicates from skewing a single slice. The hot keys
    and the slice width affect only the partitioning, never the result.

    Results keep their slice column, so that a subsequent step needs no extra shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot_key_hashes: Sequence[int]
    slice_seconds: int

    @classmethod
    def of(
        cls, source_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Build a timeline, detecting hot keys with one scan of the key columns of ``source_df``.

        A key is hot if it exceeds one task's share of rows, so there are fewer hot keys than tasks.
        A slice is one day, or shorter if a year has too few days to keep all tasks busy.
        """
        num_tasks = shuffle_tasks(source_df.sparkSession)
        counts_df = source_df.groupBy(xxhash64(*keys).alias("key_hash")).count()
        hot_keys = counts_df.filter(
            col("count") * num_tasks > counts_df.agg(F.sum("count")).scalar()
        ).collect()
        slice_seconds = max(
            1, min(DAY, 365 * DAY // (SLICES_PER_TASK_AND_YEAR * num_tasks))
        )
        return cls(keys, order, [row.key_hash for row in hot_keys], slice_seconds)

    def with_totals_before(
        self, df: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``<name>_before``: the sum or maximum over the key's preceding rows; null if none."""
        aggregates = _build_aggregates(sums, maxima).items()
        across_slices, within_slice = (
            window.rowsBetween(*PRECEDING_FRAME) for window in self._windows()
        )
        carry_in_df = self._per_hot_slice(df, dict(aggregates)).withColumns(
            {name: agg.over(across_slices) for name, agg in aggregates}
        )
        running_totals = {
            f"{name}_before": agg.over(within_slice) for name, agg in aggregates
        }
        return self._after_openings(df, carry_in_df, running_totals)

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the struct ``previous``: ``columns`` of the key's preceding row, or null."""
        across_slices, within_slice = self._windows()
        df = df.withColumn("previous", struct(*columns))
        last_row = {"previous": max_by("previous", struct(*self.order))}
        carry_in_df = self._per_hot_slice(df, last_row).withColumn(
            "previous", lag("previous").over(across_slices)
        )
        return self._after_openings(
            df, carry_in_df, {"previous": lag("previous").over(within_slice)}
        )

    def summarize_runs(
        self,
        df: DataFrame,
        is_run_start: Column,
        sums: Sequence[str] = (),
        maxima: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate consecutive rows into runs, starting a new run where ``is_run_start`` is true.

        A key's first row must start a run. The result has one row per run, with the keys, the
        ``order`` columns of the run's first row, and the aggregates.
        """
        aggregates = alias_columns(_build_aggregates(sums, maxima))
        _, within_slice = self._windows()
        run_start = last(when(is_run_start, struct(*self.order)), ignorenulls=True)
        partial_runs_df = (
            self._sliced(df)
            .withColumn(
                "_run", run_start.over(within_slice.rowsBetween(*CUMULATIVE_FRAME))
            )
            .groupBy(*self.keys, SLICE_COLUMN, "_run")
            .agg(*aggregates)
        )
        runs_df = (
            self._join_fragments(partial_runs_df, aggregates)
            if self.hot_key_hashes
            else partial_runs_df
        )
        return runs_df.select(*self.keys, "_run.*", *sums, *maxima)

    def _join_fragments(
        self, partial_runs_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Merge each partial run that has no start row into the last run of an earlier slice.

        Only those two kinds of run share a partition per key. The rest stay partitioned by slice.
        """
        run = col("_run")
        is_inner = run < F.max(run).over(Window.partitionBy(*self.keys, SLICE_COLUMN))
        merge_window = Window.partitionBy(*self.keys, "_inner_slice").orderBy(
            SLICE_COLUMN, "_run"
        )
        return (
            partial_runs_df.withColumn(
                "_inner_slice", when(is_inner, col(SLICE_COLUMN))
            )
            .withColumn(
                "_run",
                last(run, ignorenulls=True).over(
                    merge_window.rowsBetween(*CUMULATIVE_FRAME)
                ),
            )
            .groupBy(*self.keys, "_run")
            .agg(*aggregates)
        )

    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.hot_key_hashes)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if SLICE_COLUMN in df.columns:
            return df
        epoch_seconds = elapsed(timestamp_literal("1970-01-01"), self.order[0]).cast(
            "long"
        )
        return df.withColumn(
            SLICE_COLUMN,
            when(self._is_hot(), floor(epoch_seconds / self.slice_seconds)),
        )

    def _windows(self) -> tuple[WindowSpec, WindowSpec]:
        """Return the window across a key's slices and the window within one slice."""
        across_slices = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        return across_slices, Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *self.order
        )

    def _per_hot_slice(self, df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        hot_df = self._sliced(df.filter(self._is_hot()))
        return hot_df.groupBy(*self.keys, SLICE_COLUMN).agg(*alias_columns(aggregates))

    def _after_openings(
        self, df: DataFrame, carry_in_df: DataFrame, window_cols: dict[str, Column]
    ) -> DataFrame:
        """Compute ``window_cols``, seeding each slice with the state carried from earlier slices.

        A carry-in row has a null timestamp, so it sorts before the slice's own rows.
        """
        seeded_df = self._sliced(df).unionByName(carry_in_df, allowMissingColumns=True)
        return seeded_df.withColumns(window_cols).filter(col(self.order[0]).isNotNull())


def _build_aggregates(sums: Sequence[str], maxima: Sequence[str]) -> dict[str, Column]:
    return {name: F.sum(name) for name in sums} | {name: F.max(name) for name in maxima}
