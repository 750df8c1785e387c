"""Test that the join operators match plain joins and let Spark split skewed keys."""

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from fleetmart.operators import joins
from fleetmart.operators.sets import union_table_hierarchy, union_distinct_keys
from fleetmart.operators.versions import merge_by_priority, get_latest_records
from tests.comparison import assert_same_rows
from tests.rows import sorted_rows, make_df


@pytest.fixture
def sides(spark):
    left = make_df(spark, "key name", [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    right = make_df(spark, "key detail", [(1, "x"), (1, None), (3, "y"), (None, "z")])
    return left, right


@pytest.fixture
def without_broadcast(spark):
    """A session without auto-broadcast joins, where a few thousand rows trigger skew handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    return session


def make_skewed_df(session):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return session.range(0, 30_000, 1, 8).withColumn("key", key)


def has_skew_join(joined_df):
    joined_df.collect()
    return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows_per_part", [1, 2, 1000])
def test_skew_left_join_fans_out_duplicate_keys_and_keeps_unmatched_rows(
    sides, monkeypatch, rows_per_part
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", rows_per_part)
    expected = [(1, "a", "x", True), (1, "a", None, True)] * 2
    expected += [(2, "b", None, False), (None, "c", None, False)]
    assert sorted_rows(joins.skew_left_join(*sides, "key")) == sorted_rows(expected)


def test_skew_left_join_keeps_rows_when_only_null_key_is_skewed(spark):
    null_key_count = joins.ROWS_PER_PART
    df = spark.range(null_key_count + 2).select(
        when(col("id") < 2, col("id")).alias("key")
    )
    joined_df = joins.skew_left_join(
        df, make_df(spark, "key detail", [(1, "x"), (None, "y")]), "key"
    )
    expected = [
        (None, None, False, null_key_count),
        (0, None, False, 1),
        (1, "x", True, 1),
    ]
    assert sorted_rows(
        joined_df.groupBy("key", "detail", "matched").count()
    ) == sorted_rows(expected)


def test_existence_joins_ignore_duplicate_keys_and_never_match_null(sides):
    assert sorted_rows(joins.semi_join(*sides, "key"), "name") == [("a",), ("a",)]
    assert sorted_rows(joins.anti_join(*sides, "key"), "name") == [("b",), ("c",)]
    flagged_df = joins.flag_key_exists(*sides, "key", "known")
    assert sorted_rows(flagged_df, "name", "known") == [
        ("a", True),
        ("a", True),
        ("b", False),
        ("c", False),
    ]


def test_lookup_join_matches_int_and_bigint_keys(spark):
    int_df = spark.range(2).select(col("id").cast("int"))
    bigint_df = make_df(spark, "id name", [(1, "one"), (2**40, "huge")])
    assert sorted_rows(joins.lookup_join(int_df, bigint_df, "id")) == [(1, "one")]
    assert sorted_rows(joins.lookup_join(bigint_df, int_df, "id")) == [(1, "one")]


def test_star_join_supports_snowflake_schema_and_drops_orphans(spark):
    fact_df = make_df(spark, "day hours", [(1, 5), (9, 7)])
    days_df = make_df(spark, "day month", [(1, "2024-01")])
    months_df = make_df(spark, "month year", [("2024-01", 2024)])
    joined_df = joins.star_join(fact_df, (days_df, "day"), (months_df, "month"))
    assert sorted_rows(joined_df, "year", "hours") == [(2024, 5)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_key_against_aggregated_dimension(
    without_broadcast, how
):
    dim_df = (
        without_broadcast.range(2000).groupBy((col("id") % 400).alias("key")).count()
    )
    assert has_skew_join(
        joins.lookup_join(make_skewed_df(without_broadcast), dim_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(without_broadcast, how):
    skewed_df = make_skewed_df(without_broadcast).withColumn(
        "key", nullif("key", lit(7))
    )
    dim_df = without_broadcast.range(400).selectExpr("int(id) AS key", "-id AS detail")
    salted_df = joins.lookup_join(skewed_df, dim_df, "key", how, salt=True)
    assert_same_rows(salted_df, skewed_df.join(dim_df, "key", how))


def test_salting_distributes_identical_rows_across_partitions(without_broadcast):
    without_broadcast.conf.set("spark.sql.adaptive.enabled", False)
    skewed_df = make_skewed_df(without_broadcast).select("key")
    dim_df = without_broadcast.range(500).toDF("key")

    def get_max_partition_size(salt):
        joined_df = joins.lookup_join(skewed_df, dim_df, "key", salt=salt)
        return max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )

    assert (
        get_max_partition_size(salt=True) < 10_000 < get_max_partition_size(salt=False)
    )


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skew_left_join_distributes_skewed_key_on_either_side(
    without_broadcast, monkeypatch, hot_side
):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 1000)
    without_broadcast.conf.set("spark.sql.adaptive.enabled", False)
    tables = [without_broadcast.range(600).toDF("key")] * 2
    tables[hot_side] = make_skewed_df(without_broadcast).select("key")
    partition_sizes = (
        joins.skew_left_join(*tables, "key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 10_000


def test_hierarchy_union_keeps_duplicates_and_key_union_deduplicates(sides):
    union_df = union_table_hierarchy(dict(zip(["parent", "child"], sides)), ["key"])
    assert (
        sorted_rows(union_df.filter("key = 1"))
        == [("child", 1)] * 2 + [("parent", 1)] * 2
    )
    assert sorted_rows(union_distinct_keys(sides, ["key"])) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark, "key version value", [(1, 1, "old"), (1, 2, None), (2, None, "only")]
    )
    assert sorted_rows(get_latest_records(df, ["key"], ["version"])) == [
        (1, 2, None),
        (2, None, "only"),
    ]


def test_merge_by_priority_takes_non_null_value_from_highest_priority_source(spark):
    primary_df = make_df(
        spark, "key line model serial", [(1, 1, None, "S1"), (2, 2, "A", None)]
    )
    fallback_rows = [(1, 7, "old"), (1, 8, "new"), (1, 9, None), (2, 9, "B")]
    fallback_df = make_df(spark, "key line model", fallback_rows)

    merged_df = merge_by_priority(
        {"best": primary_df, "other": fallback_df}, "key", ["model", "serial"], "line"
    )

    assert sorted_rows(merged_df) == [
        (1, "new", "S1", "other", "best", 2),
        (2, "A", None, "best", None, 2),
    ]
