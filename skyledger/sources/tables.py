"""Readers for the input tables in a data folder.

Each table is read from ``<name>.parquet``, either a file or a folder. If that is missing, there are two fallbacks:
a raw folder ``<name>/`` for tables that hold source files, and the layers written by the jobs themselves.
The output folder of a full refresh can therefore be used as the data folder for the reports.
"""

import datetime as dt
import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from skyledger import schemas
from skyledger.functions.file_names import extract_delivery_period
from skyledger.operators.airlines import get_latest_names
from skyledger.operators.deliveries import is_in_deliveries
from skyledger.operators.execution import broadcast_if_small
from skyledger.operators.features import enrich_flights
from skyledger.operators.quality import DataCheckError
from skyledger.operators.silver import silver_features
from skyledger.sources import folders
from skyledger.sources.filesystem import exists
from skyledger.sources.flight_csv import (
    data_lines,
    filter_delivery_files,
    partition_by_line_blocks,
    read_data_lines,
)
from skyledger.sources.lake import Lake
from skyledger.sources.layers import (
    cluster_if_needed,
    is_clustered,
    is_complete,
    read_layer,
)

log = logging.getLogger(__name__)

INPUT_SCHEMAS = {
    "flights": schemas.FLIGHTS,
    "airports": schemas.AIRPORTS,
    "airline_snapshots": schemas.AIRLINE_SNAPSHOTS,
    "airline_versions": schemas.AIRLINE_DIMENSION,
    "flight_lines": schemas.FLIGHT_LINES,
    "flight_archives": schemas.FLIGHT_ARCHIVES,
    "airport_files": schemas.AIRPORT_FILES,
    "staged_files": schemas.STAGED_FILES,
}

# Cap the input size of each micro-batch so that a backlog is processed in restartable increments.
BATCH_SIZE_SETTING = "spark.skyledger.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3

# Tables that hold whole binary files, mapped to their select expressions over the output of `read_files`.
_BINARY_TABLES = {
    "flight_archives": ("substring_index(path, '/', -1) AS archive_name", "content"),
    "staged_files": ("path", "arrived_at", "content"),
}
_TEXT_TABLES = {
    "flight_lines": folders.read_numbered_lines,
    "airport_files": folders.read_documents,
}

# Fallback folder name for each table.
_FALLBACK_FOLDERS = {"flights": "bronze", "airports": "airports"} | {
    name: name for name in _BINARY_TABLES | _TEXT_TABLES
}


def find_fallback_folder(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's fallback folder if it exists and ``<name>.parquet`` is missing, otherwise None."""
    if name not in _FALLBACK_FOLDERS or exists(spark, f"{data_dir}/{name}.parquet"):
        return None
    folder = f"{data_dir}/{_FALLBACK_FOLDERS[name]}"
    return folder if exists(spark, folder) else None


def _stream_options(spark: SparkSession) -> dict[str, str]:
    return {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark ignores new files with a timestamp more than a week older than the newest file's.
        "maxFileAge": "36500d",
    }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    folder = find_fallback_folder(spark, data_dir, name)
    if folder is None:
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{data_dir}/{name}.parquet"
        )
    if name in _TEXT_TABLES:
        return _TEXT_TABLES[name](spark, folder)
    if name in _BINARY_TABLES:
        return folders.read_files(spark, folder).selectExpr(*_BINARY_TABLES[name])
    return read_layer(spark, folder, INPUT_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the files added to a Parquet table or a raw folder of binary files."""
    folder = find_fallback_folder(spark, data_dir, name)
    options = _stream_options(spark)
    if folder and name in _BINARY_TABLES:
        return folders.read_files(spark, folder, streaming=True, **options).selectExpr(
            *_BINARY_TABLES[name]
        )
    # A file stream source requires a folder or a glob; the braces form a glob that also matches a single file.
    pattern = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir)) + f"/{{{name}.parquet}}"
    )
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(folder or pattern)
    )


def read_flights_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``flights`` clustered by delivery. A stored Bronze folder is already clustered, so it skips the check."""
    flights = read_table(spark, data_dir, "flights")
    return (
        flights
        if find_fallback_folder(spark, data_dir, "flights")
        else cluster_if_needed(flights)
    )


def read_csv_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``file_name`` values of ``flight_lines`` without reading line contents."""
    if folder := find_fallback_folder(spark, data_dir, "flight_lines"):
        return folders.file_names(spark, folder)
    return read_table(spark, data_dir, "flight_lines").select("file_name").distinct()


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``flight_lines`` without ``line_no``, which would require an extra pass over a raw folder."""
    folder = find_fallback_folder(spark, data_dir, "flight_lines")
    lines = (
        folders.read_lines(spark, folder)
        if folder
        else read_table(spark, data_dir, "flight_lines")
    )
    return lines.select("file_name", "line")


def read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``data_lines`` of the monthly CSV files, partitioned so that each task writes few deliveries."""
    if folder := find_fallback_folder(spark, data_dir, "flight_lines"):
        return read_data_lines(spark, folder)
    lines = read_table(spark, data_dir, "flight_lines")
    return (
        data_lines(lines)
        if is_clustered(filter_delivery_files(lines))
        else partition_by_line_blocks(data_lines(lines))
    )


def read_flight_lines_for_files(
    spark: SparkSession, data_dir: str, files: DataFrame
) -> DataFrame:
    """Like ``read_flight_lines``, but read only ``files``, as returned by ``filter_delivery_files``.

    When reading a raw folder, files for other months are not opened.
    """
    file_names = broadcast_if_small(files.select("file_name"))
    if folder := find_fallback_folder(spark, data_dir, "flight_lines"):
        deliveries = files.select(*schemas.DELIVERY_KEY).distinct().collect()

        def is_requested_delivery(file_name: Column) -> Column:
            return is_in_deliveries(
                deliveries, *extract_delivery_period(file_name, "csv").values()
            )

        return read_data_lines(spark, folder, named=is_requested_delivery).join(
            file_names, "file_name", "left_semi"
        )
    return partition_by_line_blocks(
        data_lines(
            read_table(spark, data_dir, "flight_lines").join(
                file_names, "file_name", "left_semi"
            )
        )
    )


def stream_flight_lines(
    spark: SparkSession, data_dir: str, relay_dir: str
) -> DataFrame:
    """Like ``read_flight_lines``, but stream files as they arrive. Hidden files are routed through ``relay_dir``."""
    if folder := find_fallback_folder(spark, data_dir, "flight_lines"):
        return read_data_lines(
            spark, folder, streaming=True, relay=relay_dir, **_stream_options(spark)
        )
    return partition_by_line_blocks(
        data_lines(stream_table(spark, data_dir, "flight_lines"))
    )


def read_airline_names(
    spark: SparkSession, data_dir: str, before: dt.date | None = None
) -> DataFrame | None:
    """Return the latest airline names, optionally ``before`` a date, or None if the snapshot table is missing."""
    if not exists(spark, f"{data_dir}/airline_snapshots.parquet"):
        return None
    snapshots = read_table(spark, data_dir, "airline_snapshots")
    return get_latest_names(
        snapshots if before is None else snapshots.filter(col("snapshot_date") < before)
    )


def _is_in_sync(silver: DataFrame, bronze: DataFrame) -> bool:
    """Return whether every delivery has the same row count in both layers and is at least as recent in Silver."""

    def get_delivery_stats(layer: DataFrame, alias: str) -> DataFrame:
        metrics = struct(
            count("*").alias("rows"),
            F.max("_metadata.file_modification_time").alias("written"),
        )
        return layer.groupBy(*schemas.DELIVERY_KEY).agg(metrics.alias(alias))

    stats = get_delivery_stats(silver, "silver").join(
        get_delivery_stats(bronze, "bronze"), list(schemas.DELIVERY_KEY), "full"
    )
    return stats.filter(
        "(silver.rows = bronze.rows AND silver.written >= bronze.written) IS NOT TRUE"
    ).isEmpty()


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver if it is complete and in sync with Bronze; otherwise derive it from Bronze, without geography.

    Logs a warning if the stored table is unusable, or raises ``DataCheckError`` if there is no Bronze to fall back on.
    """
    path = f"{data_dir}/silver"
    if exists(spark, path):
        has_bronze = exists(
            spark, f"{data_dir}/flights.parquet"
        ) or find_fallback_folder(spark, data_dir, "flights")
        is_committed = is_complete(spark, path) or exists(
            spark, f"{path}/_spark_metadata"
        )
        if is_committed:
            table = Lake(spark, str(data_dir)).silver
            silver = (
                table.read()
                if table.exists()
                else read_layer(spark, path, table.schema)
            )
            if not has_bronze or _is_in_sync(
                silver, read_table(spark, data_dir, "flights")
            ):
                return silver
        elif not has_bronze:
            raise DataCheckError(f"{path} is only partly written.")
        log.warning(
            "%s is %s; deriving Silver from the flights",
            path,
            "out of date" if is_committed else "incomplete",
        )
    return silver_features(read_table(spark, data_dir, "flights"))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Bronze flights, enriched with standardized codes, date parts, statuses and punctuality flags."""
    return enrich_flights(read_table(spark, data_dir, "flights"))
