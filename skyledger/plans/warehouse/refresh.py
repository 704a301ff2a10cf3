"""End-to-end full refresh: raw files, Bronze, Silver, Gold, warehouse tables and dimensions."""

import datetime as dt
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from skyledger.functions.file_names import is_delivery
from skyledger.operators.airlines import build_airline_staging
from skyledger.operators.calendar import date_dimension
from skyledger.operators.execution import broadcast_if_small, materialize
from skyledger.operators.profiles import layer_profile
from skyledger.operators.quality import DataCheckError
from skyledger.operators.scd2 import START
from skyledger.operators.silver import build_silver
from skyledger.plans.dimensions.airlines import (
    DEFAULT_RUN_DATE,
    airline_dimension_scd2_merge,
)
from skyledger.plans.ingest.airports import store_airports
from skyledger.schemas import (
    AIRLINE_TARGET,
    AIRPORT_TARGET,
    DELAY_CAUSE_TARGET,
    DELIVERY_KEY,
    GOLD_TARGETS,
    ROUTE_TARGET,
    GoldTarget,
)
from skyledger.session import output_folder, run_concurrently
from skyledger.sources import catalog
from skyledger.sources.dimension import AirlineDimension
from skyledger.sources.flight_csv import parse_bronze_rows, data_lines, read_data_lines
from skyledger.sources.folders import file_names, read_documents
from skyledger.sources.lake import Lake, gold_rows
from skyledger.sources.landing import land_by_filename, land_documents
from skyledger.sources.layers import write_layer, write_partitioned
from skyledger.sources.tables import (
    find_fallback_folder,
    read_airline_names,
    read_table,
)
from skyledger.sources.warehouse import Warehouse

# Tables included in the refresh report, each mapped to the column summed for its control total.
REPORTED_TABLES = {
    "bronze": "distance",
    "silver": "haversine_distance_km",
    AIRLINE_TARGET.table: "total_distance_travelled",
    ROUTE_TARGET.table: "total_on_time_flights",
    AIRPORT_TARGET.table: "total_departure",
    DELAY_CAUSE_TARGET.table: "total_minutes_delayed",
    "airline_dimension": None,
    "date_dimension": None,
}

# Pairs of layers whose row counts must match.
_EQUAL_ROW_COUNTS = (
    ("data_lines", "bronze"),
    ("bronze", "silver"),
    *((target.folder, target.table) for target in GOLD_TARGETS),
    ("silver", "the route totals"),
)


def full_refresh_raw_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild every layer in ``out`` from the source files, and profile the output tables.

    Warehouse loads, the airline merge and incremental loads can all continue from the same ``out``. A later refresh
    overwrites its own warehouse rows, and preserves rows from staged files and the airline dimension's history.
    """
    airline_names = read_airline_names(spark, data_dir)
    return _run_full_refresh(
        spark, data_dir, output_folder(spark, out), run_date, airline_names, namespace
    )


def refresh_then_airline_merge(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    refresh_date: dt.date = dt.date(2022, 1, 1),
    merge_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Build the airline dimension with a full refresh, then run an SCD2 merge as of ``merge_date``.

    The refresh uses only airline snapshots dated before ``refresh_date``. The job is idempotent.
    """
    folder = output_folder(spark, out)
    _run_full_refresh(
        spark,
        data_dir,
        folder,
        refresh_date,
        read_airline_names(spark, data_dir, before=refresh_date),
    )
    # A null airline code never matches, so without a null-safe join each rerun would insert another version for it.
    null_key_rows = (
        AirlineDimension(spark, folder)
        .read()
        .filter(isnull("airline_code") & (col(START) == merge_date))
    )
    return airline_dimension_scd2_merge(
        spark, data_dir, folder, merge_date, null_safe=not null_key_rows.isEmpty()
    )


def _run_full_refresh(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    run_date: dt.date,
    airline_names: DataFrame | None,
    namespace: str | None = None,
) -> DataFrame:
    lines = find_fallback_folder(spark, data_dir, "flight_lines") or read_table(
        spark, data_dir, "flight_lines"
    )
    return run_pipeline(
        lines,
        read_table(spark, data_dir, "airport_files"),
        folder,
        run_date,
        airline_names,
        namespace,
    )


def run_pipeline(
    lines: DataFrame | str,
    airport_files: DataFrame,
    folder: str,
    run_date: dt.date,
    airline_names: DataFrame | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run all stages, reconcile row counts between layers, and return the profile of the output tables.

    ``lines`` is a DataFrame of numbered lines, which are landed as files first, or a folder of CSV files, which are
    read in place. Each stage reads the previous stage's persisted output and overwrites its own, so an interrupted
    run can safely be restarted. Independent stages run concurrently.
    """
    spark = airport_files.sparkSession
    lake = Lake(spark, folder)
    lake.begin_rebuild()
    (files, layers), airports, (warehouse, date_dim) = run_concurrently(
        spark,
        partial(_ingest_flights, lines, lake),
        partial(_ingest_airports, airport_files, folder),
        partial(_prepare_warehouse, spark, folder, namespace),
    )
    silver = write_layer(
        build_silver(layers["bronze"], airports), f"{folder}/silver", DELIVERY_KEY
    )

    def publish(target: GoldTarget) -> dict[str, DataFrame]:
        table = lake.gold(target)
        gold = write_partitioned(
            gold_rows(target, silver, airports), table.path, table.by
        )
        return {
            target.folder: gold,
            target.table: warehouse.publish(target, table.path),
        }

    def load_dimension() -> dict[str, DataFrame]:
        staged_airlines = build_airline_staging(silver, run_date, airline_names)
        return {
            "airline_dimension": AirlineDimension(spark, folder, namespace).catch_up(
                staged_airlines, run_date
            )
        }

    for outputs in run_concurrently(
        spark, *(partial(publish, target) for target in GOLD_TARGETS), load_dimension
    ):
        layers.update(outputs)
    layers.update(silver=silver, date_dimension=date_dim)
    profile = profile_and_validate_layers(layers)
    lake.record_rebuild(files)
    return profile.filter(profile.table_name.isin(*REPORTED_TABLES))


def _filter_by_file_names(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows whose ``file_name`` is in ``files``, which must already be materialized."""
    return rows.join(
        broadcast_if_small(files.select("file_name"), materialized=True),
        "file_name",
        "left_semi",
    )


def _ingest_flights(
    lines: DataFrame | str, lake: Lake
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the Bronze layer, and return its source file names and the layers to reconcile."""
    if isinstance(lines, str):
        files = materialize(
            file_names(lake.spark, lines).filter(is_delivery("file_name", "csv"))
        )
        source_lines = landed_lines = _filter_by_file_names(
            read_data_lines(lake.spark, lines), files
        )
    else:
        landing_dir = f"{lake.folder}/landing"
        files = (
            land_by_filename(lines, landing_dir)
            .filter("status = 'landed'")
            .select("file_name")
        )
        # The landing directory may also contain files left over from earlier runs.
        source_lines = data_lines(lines)
        landed_lines = _filter_by_file_names(
            read_data_lines(lake.spark, landing_dir, lineSep="\n"), files
        )
    return files, {
        "data_lines": source_lines,
        "bronze": write_layer(
            parse_bronze_rows(landed_lines), lake.bronze.path, DELIVERY_KEY
        ),
    }


def _ingest_airports(files: DataFrame, folder: str) -> DataFrame:
    landing_dir = f"{folder}/airport_landing"
    landed_files = land_documents(files, landing_dir)
    return store_airports(
        _filter_by_file_names(
            read_documents(files.sparkSession, landing_dir), landed_files
        ),
        folder,
    )


def _prepare_warehouse(
    spark: SparkSession, folder: str, namespace: str | None
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, folder, namespace)
    date_dim = date_dimension(spark).hint("rebalance")
    table_name = f"{warehouse.namespace}.date_dimension"
    return warehouse, catalog.create_table_as(
        date_dim, table_name, f"{folder}/date_dimension"
    )


def profile_and_validate_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``layer_profile`` of ``layers``, raising ``DataCheckError`` if their row counts do not reconcile."""
    profile = materialize(
        layer_profile(
            layers, {**REPORTED_TABLES, ROUTE_TARGET.folder: "number_of_flights"}
        )
    )
    counts = {}
    for layer in profile.collect():
        counts[layer.table_name] = layer.row_count
        if layer.table_name == ROUTE_TARGET.folder:
            counts["the route totals"] = int(layer.control_total or 0)
    for source, target in _EQUAL_ROW_COUNTS:
        if source in counts and target in counts and counts[source] != counts[target]:
            raise DataCheckError(
                f"{counts[source]} rows of {source} became {counts[target]} in {target}."
            )
    return profile
