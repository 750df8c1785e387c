"""Constraint checks as queries. Parquet enforces no constraints, so checks return violations."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    length,
    lit,
    rtrim,
    struct,
    when,
)

from fleetmart.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    first_matching_label,
    alias_columns,
)
from fleetmart.operators.joins import flag_key_exists
from fleetmart.operators.sets import union_all

REJECT_REASON = "reject_reason"
TEXT_TYPE_PATTERN = re.compile(r"(?:var)?char\((\d+)\)")

ViolationCheck = tuple[Column, Mapping[str, Column]]


class ConstraintError(ValueError):
    """Raised when tables about to be published violate primary or foreign key constraints."""


def flag_rejects(df: DataFrame, reject_conditions: Mapping[str, Column]) -> DataFrame:
    """Set ``reject_reason`` to the label of the first matching condition, unless already set."""
    reason = first_matching_label(reject_conditions)
    if REJECT_REASON in df.columns:
        reason = coalesce(REJECT_REASON, reason)
    return df.withColumn(REJECT_REASON, reason)


def flag_orphans(
    df: DataFrame, parent_df: DataFrame, key: str, reason: str, *, salt: bool = False
) -> DataFrame:
    """Flag rows whose ``key`` is missing from ``parent_df`` with the given reject ``reason``."""
    flagged = flag_key_exists(df, parent_df, key, "_has_parent", salt=salt)
    reordered = flagged.select(*df.columns, "_has_parent")
    return flag_rejects(reordered, {reason: ~col("_has_parent")}).drop("_has_parent")


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reject_reason`` column."""
    return df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def is_out_of_domain(column: ColumnOrName, allowed_values: Sequence[str]) -> Column:
    """Check whether a value is not in ``allowed_values``. As in SQL, null is not a violation."""
    return ~as_column(column).isin(*allowed_values)


def is_malformed(column: ColumnOrName, pattern: str) -> Column:
    """Check whether a value fails to fully match ``pattern``. Null is not a violation."""
    return ~as_column(column).rlike(rf"\A(?:{pattern})\z")


def violates_type(name: str, sql_type: str) -> Column:
    """Check whether a value does not fit its declared SQL type. Null is not a violation."""
    return col(name).isNotNull() & _try_cast_column(name, sql_type).isNull()


def find_violations(df: DataFrame, checks: Sequence[ViolationCheck]) -> DataFrame:
    """Return one row per input row and failed check.

    Each check is a violation condition and the output columns that describe it. All conditions
    are evaluated in one scan, and valid rows are filtered out before any structs are built.
    """
    violation_structs = [
        when(condition, struct(*alias_columns(columns)))
        for condition, columns in checks
    ]
    invalid_rows = df.filter(any_of(condition for condition, _ in checks))
    return (
        invalid_rows.select(explode(array(*violation_structs)).alias("found"))
        .dropna()
        .select("found.*")
    )


def find_null_values(
    df: DataFrame, required_columns: Sequence[str], context: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per null in a required column, with ``column_name`` and ``context``."""
    return find_violations(
        df,
        [
            (col(name).isNull(), {"column_name": lit(name), **context})
            for name in required_columns
        ],
    )


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count out-of-domain values, returning ``column_name``, ``bad_value`` and ``row_count``."""
    return bad_values(
        df,
        {
            name: is_out_of_domain(name, allowed_values)
            for name, allowed_values in domains.items()
        },
    )


def bad_values(df: DataFrame, violation_conditions: Mapping[str, Column]) -> DataFrame:
    """Count the values that match their column's violation condition.

    Returns ``column_name``, ``bad_value`` and ``row_count``.
    """
    checks = [
        (condition, {"column_name": lit(name), "bad_value": col(name).cast("string")})
        for name, condition in violation_conditions.items()
    ]
    return _count_rows(find_violations(df, checks), ["column_name", "bad_value"])


def find_format_violations(
    df: DataFrame, patterns: Mapping[str, str], context: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Return one row per malformed value, with ``column_name``, ``context`` and ``bad_value``."""
    checks = [
        (
            is_malformed(name, pattern),
            {"column_name": lit(name), **context, "bad_value": col(name)},
        )
        for name, pattern in patterns.items()
    ]
    return find_violations(df, checks)


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null (``null_key``) or are not unique (``duplicate``)."""
    violation_type = first_matching_label(
        {
            "null_key": any_of(col(key).isNull() for key in keys),
            "duplicate": col("row_count") > 1,
        }
    )
    violations = _count_rows(df, keys).filter(violation_type.isNotNull())
    return violations.select(*keys, violation_type.alias("problem"), "row_count")


def find_foreign_key_violations(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null keys missing from ``parent_df``, with their ``row_count`` per ``by``."""
    key_counts = _count_rows(df.dropna(subset=list(keys)), [*by, *keys])
    return key_counts.join(parent_df.select(*keys).distinct(), list(keys), "left_anti")


def validate_integrity(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    parent_tables: Mapping[str, Sequence[str]],
) -> None:
    """Raise ``ConstraintError`` if any primary key or reference to a parent table is violated.

    Each row emits its primary and foreign keys, and a single aggregation counts the rows that have
    each key as their primary key. Each table is therefore scanned once, regardless of how many
    constraints involve it.
    """
    key_columns = sorted({name for key in primary_keys.values() for name in key})
    target_table = col("target")
    pk_row_count = col("owners")

    def is_target_key_column(target_tables: Iterable[str], name: str) -> Column:
        return target_table.isin(
            [table for table in target_tables if name in primary_keys[table]]
        )

    def extract_keys(table: str) -> DataFrame:
        target_tables = [
            name
            for name in (table, *parent_tables.get(table, ()))
            if name in primary_keys
        ]
        target_key_columns = {
            name for target in target_tables for name in primary_keys[target]
        }
        key_values = {
            name: when(is_target_key_column(target_tables, name), col(name))
            for name in sorted(target_key_columns)
        }
        exploded = tables[table].withColumn("target", explode(lit(target_tables)))
        return exploded.select(
            "target", lit(table).alias("holder"), *alias_columns(key_values)
        )

    grouped_keys = union_all(map(extract_keys, tables)).groupBy("target", *key_columns)
    source_table = col("holder")
    reference_flags = alias_columns(
        {f"in_{child}": bool_or(source_table == child) for child in parent_tables}
    )
    has_null_key = any_of(
        is_target_key_column(primary_keys, name) & isnull(name) for name in key_columns
    )
    violation_conditions = {
        f"key of {table}": (target_table == table)
        & (pk_row_count > when(has_null_key, 0).otherwise(1))
        for table in primary_keys
    }
    is_orphan = (pk_row_count == 0) & ~has_null_key
    for child, parents in parent_tables.items():
        for parent in parents:
            violation_conditions[f"{child} to {parent}"] = (
                (target_table == parent) & col(f"in_{child}") & is_orphan
            )
    key_stats = grouped_keys.agg(
        count_if(source_table == target_table).alias("owners"), *reference_flags
    )
    violation_counts = key_stats.agg(
        *map(count_if, violation_conditions.values())
    ).first()
    if failures := [
        f"{name}: {count}"
        for name, count in zip(violation_conditions, violation_counts)
        if count
    ]:
        raise ConstraintError("; ".join(failures))


def find_type_violations(
    df: DataFrame,
    declared_types: Mapping[str, str],
    context: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Return one row per value that does not fit its declared SQL type.

    The reason is ``too_long``, with the length in ``found``, or ``overflow``, with the value.
    """
    checks = []
    for name, sql_type in declared_types.items():
        is_text = TEXT_TYPE_PATTERN.fullmatch(sql_type)
        output_columns = {
            **context,
            "column_name": lit(name),
            REJECT_REASON: lit("too_long" if is_text else "overflow"),
            "found": (_rtrimmed_length(name) if is_text else col(name)).cast(
                "decimal(18,2)"
            ),
        }
        checks.append((violates_type(name, sql_type), output_columns))
    return find_violations(df, checks)


def cast_to_declared_types(
    df: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Narrow columns to their ``declared`` SQL types, such as ``char(6)`` or ``decimal(5,2)``.

    Extra decimals round half away from zero. A value is never cut or clamped: one that does
    not fit becomes null, and ``reject_reason`` names the first column where that happened.
    """
    reject_conditions = {
        name: violates_type(name, sql_type) for name, sql_type in declared_types.items()
    }
    cast_columns = {
        name: _try_cast_column(name, sql_type)
        for name, sql_type in declared_types.items()
    }
    return flag_rejects(df, reject_conditions).withColumns(cast_columns)


def _count_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _rtrimmed_length(name: str) -> Column:
    """Return the length without trailing spaces, which do not count toward a declared width."""
    return length(rtrim(name))


def _try_cast_column(name: str, sql_type: str) -> Column:
    if text_match := TEXT_TYPE_PATTERN.fullmatch(sql_type):
        return when(_rtrimmed_length(name) <= int(text_match[1]), col(name))
    return col(name).try_cast(sql_type)
