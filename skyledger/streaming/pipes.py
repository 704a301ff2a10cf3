"""Continuous ingestion of staged files into the warehouse."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, lit

from skyledger.operators.execution import broadcast_if_small
from skyledger.operators.profiles import yearly_totals
from skyledger.plans.warehouse.refresh import full_refresh_raw_to_warehouse
from skyledger.schemas import (
    AIRLINE_TARGET,
    AIRPORT_TARGET,
    DELAY_CAUSE_TARGET,
    GOLD_TARGETS,
    ROUTE_TARGET,
)
from skyledger.session import output_folder
from skyledger.sources.folders import list_hidden_files
from skyledger.sources.tables import find_fallback_folder, read_table, stream_table
from skyledger.sources.warehouse import DEFAULT_BACKFILL_CUTOFF, GOLD_LOAD_ID, Warehouse
from skyledger.streaming.sinks import run_micro_batches

# The column summed to produce each table's control total.
CONTROL_COLUMNS = {
    AIRLINE_TARGET.table: "total_distance_travelled",
    ROUTE_TARGET.table: "number_of_flights",
    AIRPORT_TARGET.table: "total_departure",
    DELAY_CAUSE_TARGET.table: "total_minutes_delayed",
}


def _ingest_staged_files(
    data_dir: str,
    warehouse: Warehouse,
    phase: str,
    file_filter: Column,
    every: str | None,
) -> None:
    """Load staged files matching ``file_filter``. Only paths are streamed, so loaded files are never read again."""
    spark = warehouse.spark

    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        batch_paths = broadcast_if_small(batch, materialized=True)
        warehouse.load(
            read_table(spark, data_dir, "staged_files").join(
                batch_paths, "path", "left_semi"
            ),
            phase,
        )

    # The streaming source skips empty and hidden files, so load them each time the stream starts.
    folder = find_fallback_folder(spark, data_dir, "staged_files")
    if folder and (hidden_files := list_hidden_files(spark, folder)) is not None:
        warehouse.load(hidden_files.filter(file_filter), phase)
    # The checkpoint tracks processed files, so streams with different target tables must not share one.
    checkpoint = f"{warehouse.folder}/progress/{phase}/{'-'.join(target.table for target in warehouse.targets)}"
    path_stream = (
        stream_table(spark, data_dir, "staged_files").filter(file_filter).select("path")
    )
    run_micro_batches(path_stream, load_batch, checkpoint, every)


def backfill(data_dir: str, warehouse: Warehouse, cut_off: dt.datetime) -> None:
    """Load the staged files in ``data_dir`` that arrived before ``cut_off``, then stop."""
    _ingest_staged_files(
        data_dir, warehouse, "backfill", col("arrived_at") < cut_off, every=None
    )


def auto_ingest(data_dir: str, warehouse: Warehouse, every: str | None = None) -> None:
    """Load staged files in ``data_dir`` as they arrive, skipping those processed by a bulk load or backfill."""
    _ingest_staged_files(data_dir, warehouse, "live", lit(True), every)


def _compute_yearly_totals(warehouse: Warehouse, **counts: Column) -> DataFrame:
    return yearly_totals(
        {target.table: warehouse.table(target) for target in GOLD_TARGETS},
        CONTROL_COLUMNS,
        **counts,
    )


def warehouse_auto_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Load Gold files into the four warehouse tables as they are staged, and return yearly totals per table.

    One stream monitors all four folders. Unreadable files and invalid cells are recorded in ``out/load_log`` and do
    not fail the job.
    """
    warehouse = Warehouse(spark, output_folder(spark, out), namespace)
    auto_ingest(data_dir, warehouse, every)
    return _compute_yearly_totals(warehouse, files=count_distinct("source_path"))


def refresh_then_auto_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run a full warehouse refresh, then ingest staged files incrementally. Return yearly totals for both."""
    folder = output_folder(spark, out)
    full_refresh_raw_to_warehouse(spark, data_dir, folder, namespace=namespace)
    warehouse = Warehouse(spark, folder, namespace)
    auto_ingest(data_dir, warehouse, every)
    is_refreshed = col("load_id") == GOLD_LOAD_ID
    return _compute_yearly_totals(
        warehouse,
        refresh_rows=count_if(is_refreshed),
        ingested_rows=count_if(~is_refreshed),
    )


def warehouse_backfill_and_resume(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    cut_off: dt.datetime = DEFAULT_BACKFILL_CUTOFF,
) -> DataFrame:
    """Backfill the route files staged before ``cut_off``, then ingest the rest, loading each file exactly once."""
    warehouse = Warehouse(spark, output_folder(spark, out), targets=[ROUTE_TARGET])
    backfill(data_dir, warehouse, cut_off)
    auto_ingest(data_dir, warehouse, every)
    return warehouse.table(ROUTE_TARGET).select(
        *ROUTE_TARGET.schema.names, "source_path", "load_phase"
    )
