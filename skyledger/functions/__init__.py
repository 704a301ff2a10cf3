"""Native column expressions that accept columns or column names and run in Spark's generated code."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, split

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal of single-line strings. Unlike ``lit`` on a list, it is sent to the JVM in one call."""
    return split(lit("\n".join(values)), "\n")
