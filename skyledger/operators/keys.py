"""Deduplication, ranking and join operators that are robust to heavily skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from skyledger.functions import ColumnOrName
from skyledger.functions.measures import sum_or_zero
from skyledger.operators.execution import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    collect_metrics,
    sort_task_count,
    task_count,
)
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY

NUMBERS_PER_CHUNK = 100_000

# Keys with more rows than this are treated as hot keys, so their rows are not all shuffled to one task.
HOT_KEY_COPIES = 10_000


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, with their row number in ``position``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order_by``. Null keys form their own group."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] = FLIGHT_KEY,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Keep one row per key, by default from its latest delivery.

    Ties are broken by a row hash, so the result is deterministic across task retries and reruns.
    """
    order_by = [desc(name) for name in DELIVERY_KEY] if order_by is None else order_by
    return first_per_key(df, keys, [*order_by, xxhash64("*")])


def deduplicate_sorted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Deduplicate and sort by ``keys``, ready for a write partitioned by the first key column.

    Deduplication and the write share one range shuffle and one sort. An eager pass over the keys determines the
    partition count. Only rows with hot keys, if there are any, are sorted and deduplicated before the shuffle.
    """
    key_counts = df.groupBy(xxhash64(*keys)).agg(count("*").alias("copies"))
    is_hot = col("copies") > HOT_KEY_COPIES
    metrics = collect_metrics(
        key_counts,
        hot_keys=count_if(is_hot),
        rows=sum_or_zero(when(is_hot, 1).otherwise(col("copies"))),
    )
    if metrics["hot_keys"]:
        df = drop_known_duplicates(
            df, find_duplicate_keys(df, keys).filter(is_hot), keys, order_by
        )
    partitioned = df.repartitionByRange(
        sort_task_count(df.sparkSession, metrics["rows"]), *keys
    )
    return deduplicate(partitioned, keys, order_by)


def get_new_records(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of ``df`` for each key that is not in ``seen``, sorted by key.

    Seen keys are unioned in and rank first during deduplication, which avoids the shuffle of a separate anti join.
    """
    combined = df.unionByName(
        seen.select(*keys, lit(True).alias("_seen")), allowMissingColumns=True
    )
    return (
        deduplicate_sorted(combined, keys, [desc_nulls_last("_seen")])
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """Return a materialized DataFrame of keys that occur more than once, with their row count in ``copies``."""
    return materialize(
        df.groupBy(*keys).agg(count("*").alias("copies")).filter("copies > 1")
    )


def drop_known_duplicates(
    df: DataFrame,
    duplicate_keys: DataFrame,
    keys: Sequence[str] = FLIGHT_KEY,
    order_by: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Like ``deduplicate``, but shuffle only rows matching ``duplicate_keys`` if it is small enough to broadcast."""
    if not fits_broadcast(duplicate_keys):
        return deduplicate(df, keys, order_by)
    unique, duplicates = (
        join_null_safe(df, broadcast(duplicate_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate(duplicates, keys, order_by))


def add_duplicate_counts(
    df: DataFrame, duplicate_keys: DataFrame, keys: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Add each key's ``copies`` count from ``find_duplicate_keys``, defaulting to 1 for all other keys."""
    joined = join_null_safe(
        df, broadcast_if_small(duplicate_keys, materialized=True), keys, "left"
    )
    return joined.fillna({"copies": 1})


def number_duplicates(
    df: DataFrame,
    keys: Sequence[str] = FLIGHT_KEY,
    order_by: Sequence[str] = DELIVERY_KEY,
    start: int = 1,
) -> DataFrame:
    """Add ``row_num``, a consecutive row number within each key, and ``copies``, the key's row count.

    Ties in ``order_by`` are broken by the remaining columns; rows numbered below ``start`` are dropped.
    Identical rows are aggregated before the window and exploded in chunks afterwards, so no task ever holds all
    the copies of a row.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    key_window = Window.partitionBy(*keys).orderBy(*order_by, *other_columns)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_equal"))
        .withColumns(
            {
                "_last": F.sum("_equal").over(running_window),
                "copies": F.sum("_equal").over(full_window),
            }
        )
        .filter(col("_last") >= start)
    )
    first_row_num = greatest(col("_last") - col("_equal") + 1, lit(start))
    chunks = ranges.withColumn(
        "_first", explode(sequence(first_row_num, "_last", lit(NUMBERS_PER_CHUNK)))
    )
    row_nums = sequence(
        "_first", least(col("_first") + (NUMBERS_PER_CHUNK - 1), "_last")
    )
    return chunks.repartition(task_count(df.sparkSession), *keys, "_first").select(
        *df.columns, explode(row_nums).alias("row_num"), "copies"
    )
