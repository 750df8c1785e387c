"""Union operators for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(null_cols).limit(0)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables, prepending a column with the name of each row's source table."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def union_table_hierarchy(
    tables: Mapping[str, DataFrame], shared_cols: Sequence[str]
) -> DataFrame:
    """Union the tables of an inheritance hierarchy on their shared columns, plus ``table_name``."""
    return union_with_label(
        {name: df.select(*shared_cols) for name, df in tables.items()}
    )


def union_distinct_keys(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys`` across all tables. Nulls compare equal."""
    return union_all(df.select(*keys) for df in tables).distinct()
