"""Data quality metrics as simple ratios, and imputation of missing values.

The ratios follow Pipino, Lee and Wang, "Data Quality Assessment" (CACM 45(4), 2002).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from fleetmart.functions.columns import all_of, alias_columns, safe_ratio
from fleetmart.functions.durations import (
    DAY,
    elapsed,
    interval_to_units,
    timestamp_literal,
)
from fleetmart.operators.joins import lookup_join


def completeness(rows: DataFrame) -> DataFrame:
    """Return the non-null rate per column, and under ``*`` the share of rows with no nulls."""
    not_null_checks = {name: col(name).isNotNull() for name in rows.columns}
    checks = not_null_checks | {"*": all_of(not_null_checks.values())}
    return _compute_pass_rates(rows, checks).toDF(
        "column_name", "row_count", "filled_count", "completeness"
    )


def consistency(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the pass rate of each rule and of ``all`` rules combined. A null result passes."""
    rule_checks = {name: coalesce(rule, lit(True)) for name, rule in rules.items()}
    checks = rule_checks | {"all": all_of(rule_checks.values())}
    return _compute_pass_rates(rows, checks).toDF(
        "rule_name", "row_count", "passed_count", "consistency"
    )


def accuracy(
    rows: DataFrame, by: Sequence[str], error: Column, tolerance: float
) -> DataFrame:
    """Return the mean absolute ``error`` and the share of errors within ``tolerance`` per group.

    A row whose error is null counts in ``row_count`` but is not compared.
    """
    abs_error = F.abs(error)
    return rows.groupBy(*by).agg(
        count("*").alias("row_count"),
        count(abs_error).alias("compared_count"),
        avg(abs_error).alias("mean_abs_error"),
        safe_ratio(count_if(abs_error <= tolerance), count(abs_error)).alias(
            "accuracy"
        ),
    )


def timeliness(
    rows: DataFrame, by: Sequence[str], loaded_at: str, as_of: str, rate: float
) -> DataFrame:
    """Return per group the mean age in days at ``as_of`` and the mean ``1 / (1 + rate * age)``."""
    age_days = interval_to_units(elapsed(loaded_at, timestamp_literal(as_of)), DAY)
    with_age_df = rows.withColumn("age", when(age_days < 0, 0.0).otherwise(age_days))
    return with_age_df.groupBy(*by).agg(
        count("*").alias("row_count"),
        F.max(loaded_at).alias("last_loaded_at"),
        avg("age").alias("mean_age_days"),
        avg(1 / (1 + rate * col("age"))).alias("timeliness"),
    )


def impute_constant(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Fill the nulls of ``column`` with ``value``, and flag them in ``<column>_imputed``."""
    return _fill(rows, column, lit(value).cast(rows.schema[column].dataType))


def impute_mean(
    rows: DataFrame, column: str, by: Sequence[str], basis: DataFrame | None = None
) -> DataFrame:
    """Fill nulls with their group's mean in ``basis``, by default ``rows``, and flag them."""
    basis = rows if basis is None else basis
    return _impute_by_group(
        rows, column, by, basis.groupBy(*by).agg(avg(column).alias("_fill"))
    )


def impute_median(
    rows: DataFrame, column: str, by: Sequence[str], basis: DataFrame | None = None
) -> DataFrame:
    """Fill nulls with their group's exact median in ``basis``, by default ``rows``, and flag them.

    The median is computed from a histogram, so its cost scales with distinct values, not rows.
    """
    histogram_df = (rows if basis is None else basis).groupBy(*by, column).count()
    medians_df = histogram_df.groupBy(*by).agg(
        percentile(column, 0.5, col("count")).alias("_fill")
    )
    return _impute_by_group(rows, column, by, medians_df)


def _impute_by_group(
    rows: DataFrame, column: str, by: Sequence[str], fill_values_df: DataFrame
) -> DataFrame:
    imputed_df = _fill(
        lookup_join(rows, fill_values_df, by, "left", salt=True), column, col("_fill")
    )
    return imputed_df.select(*rows.columns, f"{column}_imputed")


def _fill(rows: DataFrame, column: str, fill_value: Column) -> DataFrame:
    is_imputed = col(column).isNull() & fill_value.isNotNull()
    return rows.withColumns(
        {f"{column}_imputed": is_imputed, column: coalesce(column, fill_value)}
    )


def _compute_pass_rates(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return each check's name, row count, pass count and pass rate, using a single scan."""
    pass_counts = [
        struct(*alias_columns({"test": lit(name), "passes": count_if(check)}))
        for name, check in checks.items()
    ]
    counts_df = rows.agg(count("*").alias("rows"), array(*pass_counts).alias("tests"))
    exploded_df = counts_df.select("rows", inline("tests"))
    return exploded_df.select("test", "rows", "passes", safe_ratio("passes", "rows"))
