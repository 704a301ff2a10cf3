"""Exact table-level and column-level data profiling."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, length, lit

from skyledger.functions import string_array_literal
from skyledger.functions.measures import sum_or_zero

# Narrow numeric types are upcast to these types before their values are compared.
_WIDENED_TYPES = {
    "int": "bigint",
    "smallint": "bigint",
    "tinyint": "bigint",
    "float": "double",
}
_NUMERIC_TYPES = ("bigint", "double")


def layer_profile(
    layers: Mapping[str, DataFrame], control_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return each table's row count, column count and control total (null without a control column)."""
    profiles = (
        layer.agg(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(layer.columns)).alias("column_count"),
            F.sum(control_columns.get(name) or lit(None))
            .cast("double")
            .alias("control_total"),
        )
        for name, layer in layers.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def yearly_totals(
    layers: Mapping[str, DataFrame],
    control_columns: Mapping[str, str],
    **counts: Column,
) -> DataFrame:
    """Return any extra ``counts``, the row count and the control total per table and ``flight_year``."""
    totals = (
        layer.groupBy(
            lit(name).alias("table_name"),
            col("flight_year").cast("bigint").alias("flight_year"),
        ).agg(
            *(count.alias(label) for label, count in counts.items()),
            F.count("*").alias("row_count"),
            F.sum(col(control_columns[name]).cast("double")).alias("control_total"),
        )
        for name, layer in layers.items()
    )
    return reduce(DataFrame.unionByName, totals)


def _value_counts(
    tables: Mapping[str, DataFrame],
    dtype: str,
    columns_by_table: Mapping[str, list[str]],
) -> DataFrame:
    """Count the occurrences of each non-null value in the given columns, all cast to ``dtype``."""
    value_dfs, slots = [], []
    for table, columns in columns_by_table.items():
        cast_exprs = ", ".join(f"CAST(`{column}` AS {dtype})" for column in columns)
        unpivoted = tables[table].selectExpr(
            f"posexplode(array({cast_exprs})) AS (position, value)"
        )
        value_dfs.append(
            unpivoted.selectExpr(f"{len(slots)} + position AS slot", "value")
        )
        slots += [(table, column.lower()) for column in columns]
    table_names, column_names = zip(*slots, strict=True)
    counts = (
        reduce(DataFrame.unionByName, value_dfs)
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .count()
    )
    return counts.select(
        get(string_array_literal(table_names), "slot").alias("table_name"),
        get(string_array_literal(column_names), "slot").alias("column_name"),
        (col("value") if dtype in _NUMERIC_TYPES else lit(None))
        .cast("double")
        .alias("number"),
        length("value" if dtype == "string" else lit(None)).alias("length"),
        "count",
    )


def _row_counts(table: str, df: DataFrame) -> DataFrame:
    """Return the table's row count once per column, including all-null columns."""
    column = explode(string_array_literal(name.lower() for name in df.columns))
    return df.agg(F.count("*").alias("row_count")).withColumns(
        {"table_name": lit(table), "column_name": column}
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: row, non-null, null and distinct counts, numeric range and sum, and max string length.

    Columns of the same type are unpivoted together and aggregated to value counts map-side. Each column is
    read once, and only distinct values are shuffled, partitioned by value rather than by column alone.
    """
    columns_by_type = defaultdict(lambda: defaultdict(list))
    for table, df in tables.items():
        for name, dtype in df.dtypes:
            columns_by_type[_WIDENED_TYPES.get(dtype, dtype)][table].append(name)
    count_dfs = [_row_counts(*table) for table in tables.items()]
    count_dfs += [
        _value_counts(tables, dtype, columns_by_table)
        for dtype, columns_by_table in columns_by_type.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            F.max("row_count").alias("row_count"),
            sum_or_zero("count").alias("filled_count"),
            (F.max("row_count") - sum_or_zero("count")).alias("null_count"),
            F.count("count").alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.sum(col("number") * col("count")).alias("value_sum"),
            F.max("length").alias("max_length"),
        )
    )
