"""Type 2 slowly changing dimensions (SCD2).

A version is valid from ``effective_start_date`` (inclusive) to ``effective_end_date`` (exclusive). The current
version has a null end date and ``is_current`` set. Staging data must have one row per key.

With ``null_safe``, comparisons use null-safe equality, so merges are idempotent. Otherwise they follow SQL null
semantics: a null key matches no row, and a null attribute never counts as changed.
"""

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from skyledger.functions.measures import holds
from skyledger.operators.keys import join_null_safe
from skyledger.operators.sequences import number_runs

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"


def _join(
    left: DataFrame, right: DataFrame, key: str, how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, [key], how)
        if null_safe
        else left.join(right, key, how)
    )


def scd2_initial(staging: DataFrame, as_of: dt.date) -> DataFrame:
    """Create a current version, effective from ``as_of``, for every staged row."""
    return staging.withColumns(
        {START: lit(as_of), END: lit(None).cast("date"), CURRENT: lit(True)}
    )


def scd2_expire(
    dim: DataFrame,
    staging: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    as_of: dt.date,
    null_safe: bool = True,
) -> DataFrame:
    """Return all rows of ``dim``, expiring current versions whose tracked attributes differ in ``staging``."""
    staged = col("_staged")
    change_conditions = (
        ~col(name).eqNullSafe(staged[name]) if null_safe else col(name) != staged[name]
        for name in tracked_columns
    )
    should_expire = holds(
        col(CURRENT) & staged.isNotNull() & reduce(operator.or_, change_conditions)
    )
    return (
        _join(
            dim,
            staging.select(key, struct(*tracked_columns).alias("_staged")),
            key,
            "left",
            null_safe,
        )
        .withColumns(
            {
                END: when(should_expire, as_of).otherwise(col(END)),
                CURRENT: col(CURRENT) & ~should_expire,
            }
        )
        .select(*dim.columns)
    )


def scd2_new_versions(
    updated_dim: DataFrame,
    staging: DataFrame,
    key: str,
    as_of: dt.date,
    null_safe: bool = True,
) -> DataFrame:
    """Return the versions to insert after ``scd2_expire``: staged rows whose key has no current version."""
    current_keys = updated_dim.filter(CURRENT).select(key).distinct()
    return scd2_initial(
        _join(staging, current_keys, key, "left_anti", null_safe), as_of
    )


def scd2_apply(
    dim: DataFrame,
    staging: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    as_of: dt.date,
    null_safe: bool = True,
) -> DataFrame:
    """Merge ``staging`` into ``dim``, preserving history and any keys missing from ``staging``."""
    updated_dim = scd2_expire(dim, staging, key, tracked_columns, as_of, null_safe)
    return updated_dim.unionByName(
        scd2_new_versions(updated_dim, staging, key, as_of, null_safe)
    )


def scd2_history(
    observations: DataFrame, key: str, tracked_columns: Sequence[str], date_col: str
) -> DataFrame:
    """Build the full history from one observation per key and date, as if they were merged day by day.

    Each version also gets ``last_seen``, its last observed date, and an ``observations`` count.
    """
    runs = number_runs(
        observations,
        [key],
        date_col,
        lambda lag: reduce(
            operator.and_, (col(name).eqNullSafe(lag(name)) for name in tracked_columns)
        ),
    )
    versions = runs.groupBy(key, "run", *tracked_columns).agg(
        F.min(date_col).alias(START),
        F.max(date_col).alias("last_seen"),
        count("*").alias("observations"),
    )
    next_start = lead(START).over(Window.partitionBy(key).orderBy("run"))
    return (
        versions.withColumn(END, next_start)
        .withColumn(CURRENT, isnull(END))
        .drop("run")
    )


def scd2_violations(dim: DataFrame, key: str) -> DataFrame:
    """Return the keys that do not have exactly one current version, or whose versions overlap."""
    next_start = lead(START).over(
        Window.partitionBy(key).orderBy(START, asc_nulls_last(END))
    )
    return (
        dim.withColumn(
            "overlap", next_start.isNotNull() & ~holds(col(END) <= next_start)
        )
        .groupBy(key)
        .agg(
            count_if(CURRENT).alias("current_versions"),
            count_if("overlap").alias("overlap_count"),
        )
        .filter("current_versions != 1 OR overlap_count > 0")
    )


def count_active_versions(dim: DataFrame, key: str) -> DataFrame:
    """Count the active ``versions`` per key as of each version start or end date (``since``)."""
    boundaries_expr = f"stack(2, {START}, 1, {END}, -1) AS (since, change)"
    return (
        dim.filter(f"{END} IS NULL OR {END} > {START}")
        .selectExpr(key, boundaries_expr)
        .filter("since IS NOT NULL")
        .groupBy(key, "since")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "versions", F.sum("change").over(Window.partitionBy(key).orderBy("since"))
        )
        .drop("change")
    )
