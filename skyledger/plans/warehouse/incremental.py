"""Incremental loads of new files through all layers. Cost scales with the new rows and the partitions they affect."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from skyledger.operators.execution import materialize, collect_metrics
from skyledger.operators.profiles import yearly_totals
from skyledger.operators.quality import DataCheckError
from skyledger.operators.silver import build_silver
from skyledger.plans.ingest.airports import store_airports
from skyledger.plans.warehouse.refresh import (
    REPORTED_TABLES,
    profile_and_validate_layers,
)
from skyledger.schemas import (
    AIRPORT_TARGET,
    AIRPORTS,
    DELIVERY_KEY,
    GOLD_TARGETS,
    ROUTE_TARGET,
    GoldTarget,
    flat_schema,
)
from skyledger.session import output_folder, run_concurrently
from skyledger.sources.airport_json import parse_airport_files
from skyledger.sources.flight_csv import parse_bronze_rows, filter_delivery_files
from skyledger.sources.lake import Lake, symmetric_difference
from skyledger.sources.layers import (
    is_complete,
    mark_complete,
    move_partitions,
    read_layer,
    write_layer,
)
from skyledger.sources.tables import (
    read_csv_names,
    read_flight_lines_for_files,
    read_table,
)
from skyledger.sources.warehouse import Warehouse

_MONTHS_SCHEMA = flat_schema("flight_year int, flight_month int")

_CONTROL_COLUMNS = {
    **REPORTED_TABLES,
    ROUTE_TARGET.table: "number_of_airlines_on_route",
}


def _sync_airports(files: DataFrame, lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Propagate any airport changes to the existing layers, then store and return the airport list."""
    spark = lake.spark
    path = f"{lake.folder}/airports"
    if lake.silver.exists():
        airports = materialize(parse_airport_files(files))
        if (
            is_complete(spark, path)
            and symmetric_difference(
                read_layer(spark, path, AIRPORTS), airports
            ).isEmpty()
        ):
            return airports
        lake.restate_geography(airports)
        warehouse.publish(AIRPORT_TARGET, lake.gold(AIRPORT_TARGET).path)
    return store_airports(files, lake.folder)


def _stage_increment(lines: DataFrame, airports: DataFrame, staging_dir: str) -> None:
    """Write the increment's Bronze rows, Silver rows and affected flight months to a staging directory."""
    bronze = write_layer(
        parse_bronze_rows(lines), f"{staging_dir}/bronze", DELIVERY_KEY
    )
    silver = write_layer(
        build_silver(bronze, airports), f"{staging_dir}/silver", DELIVERY_KEY
    )
    run_concurrently(
        lines.sparkSession,
        lambda: write_layer(
            silver.select(*_MONTHS_SCHEMA.names).distinct(), f"{staging_dir}/months"
        ),
        lambda: profile_and_validate_layers(
            {"data_lines": lines, "bronze": bronze, "silver": silver}
        ),
    )


def _commit_increment(lake: Lake, warehouse: Warehouse, logged: DataFrame) -> None:
    """Move a logged step's staged files into Bronze and Silver, and recompute affected Gold partitions. Idempotent."""
    spark = lake.spark
    staging_dir = (
        f"{lake.folder}/arriving/{collect_metrics(logged, step=F.max('step'))['step']}"
    )
    for name, table in {"bronze": lake.bronze, "silver": lake.silver}.items():
        move_partitions(spark, f"{staging_dir}/{name}", table.path, DELIVERY_KEY)
        mark_complete(spark, table.path)
    affected_months = read_layer(
        spark, f"{staging_dir}/months", _MONTHS_SCHEMA
    ).collect()
    airports = read_layer(spark, f"{lake.folder}/airports", AIRPORTS)

    def refresh_target(target: GoldTarget) -> dict[str, DataFrame]:
        lake.restate_gold(target, airports, affected_months)
        gold = lake.gold(target)
        return {
            target.folder: gold.read(),
            target.table: warehouse.publish(target, gold.path),
        }

    layers = {"bronze": lake.bronze.read(), "silver": lake.silver.read()}
    for refreshed_layers in run_concurrently(
        spark, *(partial(refresh_target, target) for target in GOLD_TARGETS)
    ):
        layers.update(refreshed_layers)
    profile_and_validate_layers(layers)


def _load_new_files(lake: Lake, data_dir: str, csv_names: DataFrame) -> DataFrame:
    """Load the listed files that are not yet in the lake, and return each table's totals by flight year."""
    if lake.is_being_rebuilt():
        raise DataCheckError(
            f"A full refresh of {lake.folder} has not finished. Run it again first."
        )
    spark, log = lake.spark, lake.file_log
    warehouse = Warehouse(spark, lake.folder)
    commit = partial(_commit_increment, lake, warehouse)
    log.apply_latest(commit)
    airports = _sync_airports(
        read_table(spark, data_dir, "airport_files"), lake, warehouse
    )

    new_files = materialize(
        filter_delivery_files(csv_names).join(
            lake.loaded_files(), "file_name", "left_anti"
        )
    )
    if not new_files.isEmpty():
        step = log.next_step()
        _stage_increment(
            read_flight_lines_for_files(spark, data_dir, new_files),
            airports,
            f"{lake.folder}/arriving/{step}",
        )
        log.write_ahead(lambda: new_files.withColumn("step", lit(step)), commit)

    bronze = lake.bronze.read().withColumn("flight_year", year("flightdate"))
    published = {target.table: warehouse.published(target) for target in GOLD_TARGETS}
    return yearly_totals(
        {"bronze": bronze, "silver": lake.silver.read(), **published}, _CONTROL_COLUMNS
    )


def load_new_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV files not yet in ``out`` into Bronze, Silver, Gold and the warehouse, and return yearly totals.

    Files are tracked by name, so an additional file for a loaded month is also detected. Only new rows are appended,
    and only the affected Gold months and route years are recomputed. The tables then match those of a full refresh,
    whose output this job can also continue from. Changes to the airport list are propagated as well.

    New rows are staged and recorded in a write-ahead log before commit, so the next run completes an interrupted one.
    """
    return _load_new_files(
        Lake(spark, output_folder(spark, out)),
        data_dir,
        read_csv_names(spark, data_dir),
    )


def incremental_raw_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    new_from_year: int = 2022,
) -> DataFrame:
    """Load the first file of each month before ``new_from_year``, then the rest, and return layer totals per run.

    Both runs behave like ``load_new_deliveries``. Their totals are persisted in ``out/run_totals``, so a restarted
    job still reports the first run's original totals.
    """
    lake = Lake(spark, output_folder(spark, out))
    csv_names = read_csv_names(spark, data_dir)
    first_path, second_path = (
        f"{lake.folder}/run_totals/{run_number}" for run_number in (1, 2)
    )
    if not is_complete(spark, first_path):
        older_months = (
            filter_delivery_files(csv_names)
            .filter(col("year") < new_from_year)
            .groupBy(*DELIVERY_KEY)
        )
        write_layer(
            _load_new_files(
                lake, data_dir, older_months.agg(F.min("file_name").alias("file_name"))
            ),
            first_path,
        )
    second_totals = write_layer(_load_new_files(lake, data_dir, csv_names), second_path)
    first_totals = read_layer(spark, first_path, second_totals.schema)
    return first_totals.selectExpr("1 AS run_number", "*").unionByName(
        second_totals.selectExpr("2 AS run_number", "*")
    )
