"""Ratios and sums with the null handling that reports need."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from skyledger.functions import ColumnOrName, as_column


def holds(predicate: Column) -> Column:
    """Evaluate a predicate, treating null as false."""
    return coalesce(predicate, lit(False))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow for long lists."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def is_finite(*values: ColumnOrName) -> Column:
    """Check that no value is infinite or NaN (which Spark orders above infinity). Null input returns null."""
    return reduce(operator.and_, (F.abs(value) < float("inf") for value in values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace infinity and NaN with null."""
    return when(is_finite(value), as_column(value))


def round_to_two_decimals(value: ColumnOrName) -> Column:
    """Round half up to the precision of the Gold tables."""
    return F.round(value, 2)


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals, or null if ``whole`` is 0."""
    return round_to_two_decimals(try_divide(part, whole) * 100)


def sum_columns(values: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise."""
    return reduce(operator.add, map(as_column, values))


def sum_columns_null_as_zero(values: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, treating null as 0."""
    return sum_columns(coalesce(value, lit(0)) for value in values)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the aggregate sum of a column, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
