"""Execution tuning that Catalyst cannot handle on its own: checkpoints, size-checked broadcasts and task counts."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, octet_length

from skyledger.functions.measures import sum_columns_null_as_zero, sum_or_zero
from skyledger.session import new_temp_path, is_local, shared_folder

BROADCAST_LIMIT_KEY = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Estimated size of a value in a broadcast hash table, excluding variable-length data.
_BYTES_PER_VALUE = 16

# Rows per task for sorted writes. A full flight row takes about 1 KB of memory.
MIN_SORT_ROWS = 20_000
SORT_ROWS = 250_000
MAX_SORT_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet: more startup overhead than ``materialize``, but compact and fast to rescan.

    The planner also gets the table's actual size, whereas a checkpoint inherits its plan's size estimate.
    """
    path = new_temp_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_metrics(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute the named aggregates over all of ``df`` and return them as a dict."""
    (row,) = df.agg(*(expr.alias(name) for name, expr in aggregates.items())).collect()
    return row.asDict()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the metrics from ``collect_metrics``."""
    materialized_df = materialize(df)
    return materialized_df, collect_metrics(materialized_df, **aggregates)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's estimated size is within ``spark.skyledger.broadcastLimitBytes``."""
    sizes = [lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            sizes.append(octet_length(col(name).cast("string")))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        collect_metrics(df, size=sum_or_zero(sum_columns_null_as_zero(sizes)))["size"]
        <= limit
    )


def broadcast_if_small(df: DataFrame, materialized: bool = False) -> DataFrame:
    """Materialize the lookup side of a join if needed, and broadcast it if it is within the size limit.

    Larger tables are shuffled. Because they are read directly from storage, adaptive query execution can still
    split skewed partitions on the other side of the join.
    """
    materialized_df = df if materialized else materialize(df)
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, executors may not have started yet, so the shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, shuffle_partitions(spark))


def sort_task_count(spark: SparkSession, rows: int) -> int:
    """Choose a task count that lets wide rows sort in memory without producing small files.

    Spark writes a shuffle directly to disk only up to the bypass merge threshold; above it, map tasks buffer rows
    and spill. Partitions therefore grow to ``MAX_SORT_ROWS`` before their count exceeds that threshold.
    """
    target_tasks = max(
        math.ceil(rows / SORT_ROWS), min(task_count(spark), rows // MIN_SORT_ROWS)
    )
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(min(target_tasks, bypass_threshold), math.ceil(rows / MAX_SORT_ROWS), 1)


def ensure_parallelism(scan: DataFrame, among: int = 1) -> DataFrame:
    """Repartition a scan with too few input splits, so expensive per-row work uses all cores.

    ``among`` is the number of scans sharing those cores.
    """
    num_tasks = task_count(scan.sparkSession) // among
    return (
        scan.repartition(num_tasks)
        if 0 < scan.rdd.getNumPartitions() < num_tasks
        else scan
    )
