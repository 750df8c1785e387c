"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression by its key."""
    return [
        as_column(expression).alias(name) for name, expression in expressions.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the key of the first true condition, or null if none matches."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(None).cast("string"))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return coalesce(value, lit(0))


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int = 1
) -> Column:
    """Return ``per * numerator / denominator`` as a double; null if the divisor is zero or null.

    The numerator is scaled before the cast to double, so only the division introduces rounding.
    """
    scaled = (as_column(numerator) * per).cast("double")
    return try_divide(scaled, as_column(denominator).cast("double"))
