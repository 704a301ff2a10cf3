"""Batch loads of staged files into the warehouse. Unreadable files and invalid values are logged in ``out/load_log``."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from skyledger.operators.execution import materialize, ensure_parallelism
from skyledger.operators.profiles import column_profile
from skyledger.schemas import GOLD_TARGETS, ROUTE_TARGET
from skyledger.session import output_folder
from skyledger.sources.layers import read_layer, write_layer
from skyledger.sources.ledger import CommitLog
from skyledger.sources.staged_parquet import decode_files, outcomes, select_target_rows
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import (
    DEFAULT_BACKFILL_CUTOFF,
    LOAD_LOG_SCHEMA,
    Warehouse,
    ingest_status,
    record_outcomes,
    find_unprocessed_files,
    validate_loads,
)


def warehouse_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Create the four warehouse tables, load all staged files by column name, and profile every column."""
    warehouse = Warehouse(spark, output_folder(spark, out), namespace)
    warehouse.load(read_table(spark, data_dir, "staged_files"), "bulk")
    tables = {
        target.table: warehouse.table(target).selectExpr(*target.schema.names)
        for target in GOLD_TARGETS
    }
    return column_profile(tables).drop(
        "null_count", "min_number", "max_number", "max_length"
    )


def warehouse_ingest_status(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cut_off: dt.datetime = DEFAULT_BACKFILL_CUTOFF,
) -> DataFrame:
    """Load files that arrived before ``cut_off``, then report each staged file as loaded, failed, pending or ignored."""
    staged_files = read_table(spark, data_dir, "staged_files")
    warehouse = Warehouse(spark, output_folder(spark, out))
    warehouse.load(staged_files.filter(col("arrived_at") < cut_off), "bulk")
    return ingest_status(warehouse, staged_files)


def warehouse_load_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the staged files, reconcile row counts, and count duplicate keys."""
    staged_files = read_table(spark, data_dir, "staged_files")
    warehouse = Warehouse(spark, output_folder(spark, out))
    warehouse.load(staged_files, "bulk")
    return validate_loads(warehouse, staged_files)


def warehouse_route_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert staged route summaries by year and route, keeping the record from the latest file.

    Each row stores its arrival time and source path, so files can be merged in any order. A merge writes
    the next version of ``out/current_routes``, which is committed by its entry in the merge log.
    """
    folder = output_folder(spark, out)
    merge_key = ROUTE_TARGET.key
    log = CommitLog(spark, f"{folder}/merge_log", LOAD_LOG_SCHEMA)
    step = log.next_step()
    files = find_unprocessed_files(
        read_table(spark, data_dir, "staged_files"), log, [ROUTE_TARGET]
    )
    decoded = materialize(decode_files(ensure_parallelism(files), ROUTE_TARGET))

    routes = select_target_rows(decoded, ROUTE_TARGET).withColumn(
        "versions", lit(1).cast("bigint")
    )
    if step:
        routes = routes.unionByName(
            read_layer(spark, f"{folder}/current_routes/{step - 1}", routes.schema)
        )
    value_cols = [name for name in ROUTE_TARGET.schema.names if name not in merge_key]
    latest_record = F.max(struct("arrived_at", "path", "row_index", *value_cols))
    merged = routes.groupBy(*merge_key).agg(
        latest_record.alias("newest"), F.sum("versions").alias("versions")
    )

    current_routes = write_layer(
        merged.select(*merge_key, "newest.*", "versions"),
        f"{folder}/current_routes/{step}",
    )
    record_outcomes(outcomes(decoded), log)
    return current_routes.select(
        *ROUTE_TARGET.schema.names, col("path").alias("source_path"), "versions"
    )
