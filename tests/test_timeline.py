"""Test the sliced timeline and period operators against brute-force reference results."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetmart.operators import periods
from fleetmart.operators.timeline import SLICE_COLUMN, Timeline
from tests.rows import at, sorted_rows, make_df

HOUR = timedelta(hours=1)
KEYS = ["hot", "hot", "hot", "cold", "other"]
# The test data spans the Unix epoch, where the slice index changes sign.
ORIGIN = at("1969-12-25")
# Each config is (how many of the three keys are treated as hot, slice width in seconds).
SLICING_CONFIGS = {
    "hourly": (3, 3600),
    "daily": (3, 86_400),
    "one slice per sign": (3, 10**9),
    "one key hot": (1, 86_400),
    "no key hot": (0, 86_400),
}


@pytest.fixture(params=SLICING_CONFIGS.values(), ids=SLICING_CONFIGS)
def any_slices(request, monkeypatch):
    num_hot_keys, slice_seconds = request.param
    original_of = Timeline.of

    def patched_of(*args):
        timeline = original_of(*args)
        assert len(timeline.hot_key_hashes) == 3
        hot_key_hashes = timeline.hot_key_hashes[:num_hot_keys]
        return replace(
            timeline, hot_key_hashes=hot_key_hashes, slice_seconds=slice_seconds
        )

    monkeypatch.setattr(Timeline, "of", patched_of)


@pytest.fixture(scope="module")
def marks():
    """Return sorted (key, timestamp, tiebreaker, value) rows."""
    rng = random.Random(7)
    values = [None, 0, 1, 2, 3, 4, 5, 6, 7, 50]
    return sorted(
        (
            rng.choice(KEYS),
            ORIGIN + rng.randrange(150) * 2 * HOUR,
            tiebreaker,
            rng.choice(values),
        )
        for tiebreaker in range(400)
    )


@pytest.fixture(scope="module")
def spans():
    """Return (key, start, end) periods: some reversed, empty, adjacent, duplicated or multi-day."""
    rng = random.Random(11)
    starts = [ORIGIN + rng.randrange(600) * HOUR for _ in range(300)]
    durations = [-1, 0, *[1, 2, 3] * 8, 70]
    rows = [
        (rng.choice(KEYS), start, start + rng.choice(durations) * HOUR)
        for start in starts
    ]
    return rows + rows[:20]


def make_timeline(df):
    return Timeline.of(df, ["key"], ["at", "tie"])


@pytest.mark.usefixtures("any_slices")
class TestAcrossSlicingConfigs:
    def test_with_totals_before(self, spark, marks):
        df = make_df(spark, "key at tie value", marks).withColumn("peak", col("value"))

        result = make_timeline(df).with_totals_before(df, ["value"], ["peak"])

        expected = []
        for index, (key, _, tiebreaker, _) in enumerate(marks):
            preceding = [
                row[3] for row in marks[:index] if row[0] == key and row[3] is not None
            ]
            expected.append(
                (
                    tiebreaker,
                    sum(preceding) if preceding else None,
                    max(preceding, default=None),
                )
            )
        assert sorted_rows(result, "tie", "value_before", "peak_before") == sorted_rows(
            expected
        )

    def test_with_previous(self, spark, marks):
        df = make_df(spark, "key at tie value", marks)

        result = make_timeline(df).with_previous(df, ["tie", "value"])

        expected = [
            (row[2], *(previous[2:] if previous[0] == row[0] else (None, None)))
            for previous, row in zip([(None,), *marks], marks)
        ]
        assert sorted_rows(
            result, "tie", "previous.tie", "previous.value"
        ) == sorted_rows(expected)

    def test_summarize_runs(self, spark, marks):
        expected, run_starts = [], []
        for key, timestamp, tiebreaker, value in marks:
            if value == 50 or not expected or expected[-1][0] != key:
                expected.append([key, timestamp, tiebreaker, 0])
                run_starts.append(tiebreaker)
            expected[-1][-1] += 1
        df = make_df(spark, "key at tie value", marks).withColumn("length", lit(1))

        result = make_timeline(df).summarize_runs(
            df, col("tie").isin(run_starts), ["length"]
        )

        assert sorted_rows(result) == sorted_rows(expected)

    def test_merge_periods(self, spark, spans):
        valid_periods = sorted(row for row in spans if row[2] > row[1])
        df = make_df(spark, "key start end", valid_periods).withColumn("parts", lit(1))

        result = periods.merge_periods(df, ["key"], "start", "end", ["parts"])

        expected = []
        for key, start, end in valid_periods:
            if not expected or expected[-1][0] != key or expected[-1][2] < start:
                expected.append([key, start, end, 0])
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        assert sorted_rows(result) == sorted_rows(expected)

    def test_count_overlaps(self, spark, spans):
        result = periods.count_overlaps(
            make_df(spark, "key a b", spans), ["key"], "a", "b"
        )

        valid_periods = [row for row in spans if row[2] > row[1]]
        expected = [
            (
                key,
                start,
                end,
                n,
                sum(k == key and a < end and start < b for k, a, b in valid_periods)
                - 1,
            )
            for (key, start, end), n in Counter(valid_periods).items()
        ]
        assert sorted_rows(result) == sorted_rows(expected)

    def test_filter_within_periods(self, spark, marks, spans):
        events = [row[:2] for row in marks] + [("hot", None)]
        events_df = make_df(spark, "key at", events)
        periods_df = make_df(spark, "key a b", spans)

        result = periods.filter_within_periods(
            events_df, "at", periods_df, ["key"], "a", "b"
        )

        expected = [
            (key, timestamp, len(ends), max(ends))
            for key, timestamp in events
            if timestamp
            and (ends := [b for k, a, b in spans if k == key and a <= timestamp < b])
        ]
        assert sorted_rows(result) == sorted_rows(expected)


def test_slice_width_decreases_with_more_shuffle_partitions(spark):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", 20_000)
    assert make_timeline(spark.range(1).toDF("key")).slice_seconds == 86_400
    assert (
        365 * 86_400 / make_timeline(large_session.range(1).toDF("key")).slice_seconds
        >= 40_000
    )


def test_only_hot_key_is_sliced(spark):
    rows = [(n % 100 if n % 3 else -1, ORIGIN + n * HOUR, 0) for n in range(3000)]
    df = make_df(spark, "key at tie", rows)

    slice_counts_df = (
        make_timeline(df).with_previous(df, ["at"]).groupBy("key", SLICE_COLUMN).count()
    )

    assert sorted_rows(slice_counts_df.dropna().select("key").distinct()) == [(-1,)]
    assert sorted_rows(slice_counts_df.agg(F.max("count"))) == [(20,)]


@pytest.mark.parametrize(
    ("start", "hours", "pieces"),
    [
        ("2024-03-09 18:00", 36, [(9, 6), (10, 24), (11, 6)]),
        ("2024-03-09 12:00", 12, [(9, 12)]),
        ("2024-03-10 00:00", 0, [(10, 0)]),
    ],
)
def test_split_at_midnight_splits_on_each_day_boundary(spark, start, hours, pieces):
    period_df = make_df(spark, "start end", [(at(start), at(start) + hours * HOUR)])
    result = periods.split_at_midnight(period_df, "start", "end")
    expected = [(date(2024, 3, day), duration * HOUR) for day, duration in pieces]
    assert sorted_rows(result, "piece_date", "piece_length") == expected


def test_split_at_midnight_preserves_total_duration(spark, spans):
    valid_periods = [row for row in set(spans) if row[2] >= row[1]]
    split_df = periods.split_at_midnight(
        make_df(spark, "key start end", valid_periods), "start", "end"
    )
    totals_df = split_df.groupBy("key", "start", "end").agg(F.sum("piece_length"))
    assert sorted_rows(totals_df) == sorted_rows(
        [(key, start, end, end - start) for key, start, end in valid_periods]
    )


def test_split_at_midnight_returns_nulls_for_reversed_or_open_periods(spark):
    df = make_df(
        spark,
        "start end",
        [(ORIGIN, ORIGIN - 50 * HOUR), (ORIGIN, None), (None, ORIGIN)],
    )
    result = periods.split_at_midnight(df, "start", "end")
    assert sorted_rows(result, "piece_date", "piece_length") == [(None, None)] * 3
