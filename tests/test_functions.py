"""Tests for durations, calendar keys and business rules."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from fleetmart.functions import dates, durations, rules
from fleetmart.functions.columns import first_matching_label, safe_ratio
from fleetmart.model.measures import sum_amount
from tests.rows import at, sorted_rows, make_df


@pytest.mark.parametrize("unit", [durations.MINUTE, durations.HOUR, durations.DAY])
def test_rounding_matches_decimal_half_up_around_midpoints(spark, unit):
    micros_per_hundredth = unit * 10_000
    midpoints = [
        step * micros_per_hundredth + micros_per_hundredth // 2
        for step in range(-150, 150)
    ]
    micros = [midpoint + offset for midpoint in midpoints for offset in (-1, 0, 1)]
    micros += random.Random(unit).sample(range(-(10**14), 10**14), 300)
    start = at("2024-03-10 00:30")
    intervals_df = make_df(
        spark, "n start end", [(n, start, start + timedelta(0, 0, n)) for n in micros]
    )

    rounded_df = intervals_df.select(
        "n",
        durations.interval_to_rounded_units(durations.elapsed("start", "end"), unit),
    )

    exact = [(n, Decimal(n) / (unit * 10**6)) for n in micros]
    assert sorted_rows(rounded_df) == sorted_rows(
        [(n, x.quantize(Decimal("0.01"), ROUND_HALF_UP)) for n, x in exact]
    )


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    df = make_df(
        spark, "start end", [(at("2024-03-10 00:30:00.5"), at("2024-03-10 01:30:01"))]
    )

    result = df.select(
        durations.seconds(durations.elapsed("start", "end")),
        dates.format_timestamp("start"),
    )

    assert sorted_rows(result) == [(Decimal("3600.5"), "2024-03-10 00:30:00")]


def test_calendar_keys_match_python_and_round_trip(spark):
    days = [date(2023, 12, 1) + timedelta(offset) for offset in range(500)]
    days += [date(1, 1, 1), date(1969, 12, 31), date(9999, 12, 31)]
    keyed_df = make_df(spark, "day", [(day,) for day in days]).withColumns(
        {"time_id": dates.time_id("day"), "month_id": dates.month_id("day")}
    )

    result = keyed_df.select(
        "*",
        dates.time_id_to_date(),
        dates.time_id_to_month_id(),
        dates.format_ddmmyy("day"),
    )

    assert sorted_rows(result) == sorted_rows(
        [
            (
                day,
                int(str(day).replace("-", "")),
                str(day)[:7],
                day,
                str(day)[:7],
                f"{day:%d%m%y}",
            )
            for day in days
        ]
    )


def test_days_in_month_handles_leap_years(spark):
    months_df = make_df(spark, "month_id", [("2023-02",), ("2024-02",), ("2024-12",)])
    assert sorted_rows(months_df.select(dates.days_in_month())) == [(28,), (29,), (31,)]


@pytest.mark.parametrize(
    ("seconds", "code", "expected"),
    [
        (899, "41", (False, False, False)),
        (900, "41", (True, False, False)),
        (901, None, (True, True, False)),
        (901, " ", (True, True, True)),
        (21_600, "41", (True, False, False)),
        (21_601, "41", (False, False, False)),
    ],
)
def test_delay_rules_differ_at_range_bounds_and_for_null_code(
    spark, seconds, code, expected
):
    scheduled = at("2024-01-01")
    times = [(scheduled, scheduled + timedelta(seconds=seconds))]
    flights_df = make_df(spark, "scheduled_departure actual_departure", times)
    flights_df = flights_df.withColumn("delay_code", lit(code).cast("string"))

    flags_df = flights_df.select(
        rules.is_in_delay_range(rules.delay_minutes()),
        rules.is_strict_delay(),
        rules.is_coded_delay(),
    )

    assert sorted_rows(flags_df) == [expected]


def test_safe_ratio_is_null_for_zero_or_null_denominator(spark):
    df = make_df(spark, "top bottom", [(1, 8), (1, 0), (1, None)])
    assert sorted_rows(df.select(safe_ratio("top", "bottom", per=100))) == [
        (None,),
        (None,),
        (12.5,),
    ]


def test_sum_amount_is_exact_beyond_double_precision(spark):
    values = [Decimal("999999999999999.01"), Decimal("0.01"), Decimal("-0.03"), None]
    total_df = make_df(spark, "value", [(value,) for value in values]).agg(
        sum_amount("value")
    )
    assert sorted_rows(total_df) == [(Decimal("999999999999998.99"),)]


def test_first_matching_label_skips_false_and_null_conditions(spark):
    df = make_df(spark, "a b", [(True, True), (None, True), (False, None)])
    labels_df = df.select(first_matching_label({"a": col("a"), "b": col("b")}))
    assert sorted_rows(labels_df) == [(None,), ("a",), ("b",)]
