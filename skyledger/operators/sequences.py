"""Run detection (gaps and islands), running totals and as-of joins over an ordered column.

These windows operate on rows pre-aggregated to one per key and time step (a day, an hour, a clock time). Window
partition size is therefore bounded by the time range, regardless of how many flights a key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    floor,
    isnotnull,
    lag,
    last,
    row_number,
    struct,
)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the ordered ``window`` with a frame from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_preceding(value_col: str, keys: Sequence[str], order_by: str) -> Column:
    """Return the sum of ``value_col`` over the key's preceding rows, or 0 for its first row."""
    return F.sum(value_col).over(
        cumulative_window(Window.partitionBy(*keys).orderBy(order_by))
    ) - col(value_col)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    is_same_run: Callable[[Callable[[str], Column]], Column],
) -> DataFrame:
    """Add ``run``, which numbers each key's maximal runs from 1, and ``starts_run``, which flags their first rows.

    ``is_same_run`` receives a lag function that looks up a column in the previous row. It returns the condition
    under which the current row continues that row's run; null is treated as false.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    continues_run = is_same_run(lambda name: lag(name).over(window)) & (
        row_number().over(window) > 1
    )
    flagged = df.withColumn("starts_run", ~continues_run.eqNullSafe(True))
    return flagged.withColumn(
        "run", count_if("starts_run").over(cumulative_window(window))
    )


def compute_occupancy(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    entries_col: str,
    exits_col: str,
    block_width: int,
) -> DataFrame:
    """Sum ``events`` per key and numeric ``time_col``, and add ``present``: cumulative entries minus exits.

    A series may be too long for one task, so it is split into time blocks that are summed in parallel. Each
    block gets an extra row with its opening balance; only the block totals need a window over the entire key.
    """
    count_columns = [name for name in events.columns if name not in (*keys, time_col)]
    block = floor(col(time_col) / block_width).alias("_block")
    net_change = F.sum(entries_col) - F.sum(exits_col)
    opening_balances = (
        events.groupBy(*keys, block)
        .agg(net_change.alias("_total"))
        .select(
            *keys, "_block", sum_preceding("_total", keys, "_block").alias("_change")
        )
    )
    block_window = cumulative_window(
        Window.partitionBy(*keys, "_block").orderBy(asc_nulls_first(time_col))
    )
    return (
        events.groupBy(*keys, time_col)
        .agg(
            block,
            net_change.alias("_change"),
            *(F.sum(name).alias(name) for name in count_columns)
        )
        .unionByName(opening_balances, allowMissingColumns=True)
        .select(*events.columns, F.sum("_change").over(block_window).alias("present"))
        .filter(isnotnull(time_col))
    )


def join_as_of(
    facts: DataFrame,
    states: DataFrame,
    key: str,
    fact_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each fact to the latest state for its key at or before the fact's time.

    ``states`` must have one row per key and time. A fact with no matching state, or with a null key or time, gets
    nulls. Both sides are unioned and forward-filled per key, which avoids pairing each fact with every state.
    """
    value_columns = [
        name for name in states.columns if name not in (key, state_time_col)
    ]
    state_changes = states.dropna(subset=[key, state_time_col]).select(
        key,
        col(state_time_col).alias(fact_time_col),
        struct(*value_columns).alias("_state"),
    )
    window = cumulative_window(
        Window.partitionBy(key).orderBy(fact_time_col, col("_state").isNull())
    )
    return (
        facts.unionByName(state_changes, allowMissingColumns=True)
        .withColumn("_latest", last("_state", ignorenulls=True).over(window))
        .filter(col("_state").isNull())
        .select(*facts.columns, "_latest.*")
    )
