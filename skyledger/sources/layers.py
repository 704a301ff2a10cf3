"""Helpers for reading and overwriting lake layers and clustering rows for partitioned writes."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger.operators.execution import (
    collect_metrics,
    shuffle_partitions,
    task_count,
)
from skyledger.schemas import DELIVERY_KEY
from skyledger.session import shared_folder
from skyledger.sources.filesystem import (
    SUCCESS_MARKER,
    list_folder,
    exists,
    make_folder,
    move_folder,
    touch,
    work_folder,
)

log = logging.getLogger(__name__)

# Shuffle before a partitioned write if its file count would otherwise exceed both thresholds.
ACCEPTABLE_FILE_COUNT = 1000
MAX_FILES_PER_TASK = 8

# Hashing a few dozen months into a handful of partitions causes skew. Use more and let AQE coalesce them by size.
_FINE_PARTITIONS = 128

# Maximum concurrent output files per task. By default, Spark also assigns a task at most this many input files.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
DEFAULT_OPEN_FILES = 32

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the success marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the success marker for a table whose files, if any, were moved into its folder."""
    make_folder(spark, path)
    touch(spark, f"{path}/{SUCCESS_MARKER}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_layer(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table. Passing a schema keeps partition columns in position and allows reading an empty table."""
    df = spark.read.load(path, file_format, schema)
    return (
        df if schema is None else df.selectExpr(*(f"`{name}`" for name in schema.names))
    )


def write_layer(
    df: DataFrame, path: str, by: Sequence[str] = (), file_format: str = "parquet"
) -> DataFrame:
    """Overwrite a table's data and schema without a shuffle and return the written table."""
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(by),
        partitionOverwriteMode="static",
        **_SUCCESS_MARKER_OPTIONS,
    )
    return read_layer(df.sparkSession, path, df.schema, file_format)


@contextmanager
def scratch_table(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Write ``df`` to a temporary table and yield it, read through ``spark``, for the duration of the block.

    This also detaches a micro-batch from its streaming session, which runs without adaptive query execution.
    """
    with work_folder(spark, shared_folder(spark)) as folder:
        df.write.parquet(f"{folder}/rows")
        yield spark.read.schema(df.schema).parquet(f"{folder}/rows")


def report_skipped_inputs(skipped_inputs: DataFrame, path: str) -> None:
    """Overwrite a job's report of skipped inputs and log a warning if there are any."""
    if not write_layer(skipped_inputs, path).isEmpty():
        log.warning("Some inputs could not be used; see %s", path)


def cluster_by_partition(df: DataFrame, by: Sequence[str] = DELIVERY_KEY) -> DataFrame:
    """Rebalance by partition columns to write fewer, larger files. Spark splits skewed partitions across tasks."""
    return df.hint(
        "rebalance", max(shuffle_partitions(df.sparkSession), _FINE_PARTITIONS), *by
    )


def is_clustered(scan: DataFrame, by: Sequence[str] = DELIVERY_KEY) -> bool:
    """Return whether a scan is already clustered for a partitioned write, as is typical of data loaded by delivery.

    The scan must have enough parallelism and must not produce too many small files. The check reads only the
    partition columns and can avoid a shuffle of all the others.
    """
    assignments = scan.select(
        spark_partition_id().alias("task"),
        xxhash64(spark_partition_id(), *by).alias("file"),
    )
    counts = collect_metrics(
        assignments,
        tasks=approx_count_distinct("task"),
        files=approx_count_distinct("file"),
    )
    is_parallel = 2 * counts["tasks"] > task_count(scan.sparkSession)
    return is_parallel and counts["files"] <= max(
        ACCEPTABLE_FILE_COUNT, MAX_FILES_PER_TASK * counts["tasks"]
    )


def cluster_if_needed(scan: DataFrame, by: Sequence[str] = DELIVERY_KEY) -> DataFrame:
    """Prepare a scan for a partitioned write, shuffling only if it is not already clustered."""
    return scan if is_clustered(scan, by) else cluster_by_partition(scan, by)


def needs_write_sort(scan: DataFrame, by: Sequence[str] = DELIVERY_KEY) -> bool:
    """Return whether any task would reach the concurrent writer limit and have to sort with its writers still open."""
    max_writers = int(
        scan.sparkSession.conf.get(OPEN_FILES_SETTING, str(DEFAULT_OPEN_FILES))
    )
    output_files = scan.select(spark_partition_id().alias("task"), *by).distinct()
    return (
        not output_files.groupBy("task")
        .count()
        .filter(col("count") >= max_writers)
        .isEmpty()
    )


def without_write_sort(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session whose partitioned writes use concurrent writers instead of sorting each task's rows.

    A task that reaches the writer limit sorts its remaining rows. A separate session is needed because Spark only
    exposes this as a session setting, and resetting it would break writes already planned by other threads.
    """
    spark = df.sparkSession
    view_name = f"skyledger_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    write_session.conf.set(OPEN_FILES_SETTING, DEFAULT_OPEN_FILES)
    for name, value in spark.conf.getAll.items() - write_session.conf.getAll.items():
        # Spark rejects changes to static, application-wide configs.
        with suppress(AnalysisException):
            write_session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return write_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = DELIVERY_KEY,
    file_format: str = "parquet",
) -> DataFrame:
    """Cluster ``df`` by partition, overwrite the table with it and return the written table."""
    return write_layer(cluster_by_partition(df, by), path, by, file_format)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Dynamically overwrite the partitions present in ``df``. If the write fails, nothing is replaced."""
    df.write.save(
        path, "parquet", "overwrite", list(by), partitionOverwriteMode="dynamic"
    )


def list_partitions(spark: SparkSession, path: str, by: Sequence[str]) -> list[str]:
    """List a table's relative partition paths, e.g. ``year=2021/month=3``."""
    partitions = [""]
    for column in by:
        children = (
            (parent, name)
            for parent in partitions
            for name in list_folder(spark, f"{path}/{parent}")
        )
        partitions = [
            f"{parent}{name}/"
            for parent, name in children
            if name.startswith(f"{column}=")
        ]
    return [name.rstrip("/") for name in partitions]


def move_partitions(
    spark: SparkSession, source: str, target: str, by: Sequence[str]
) -> None:
    """Append one partitioned table to another by moving its files. A retry moves any remaining files."""
    for partition in list_partitions(spark, source, by):
        move_folder(spark, f"{source}/{partition}", f"{target}/{partition}")
