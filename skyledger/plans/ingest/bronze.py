"""Jobs that load CSV lines and ZIP archives into the typed Bronze table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.functions.file_names import is_delivery
from skyledger.operators.execution import (
    broadcast_if_small,
    materialize,
    ensure_parallelism,
)
from skyledger.operators.profiles import layer_profile
from skyledger.schemas import DELIVERY_KEY
from skyledger.session import output_folder
from skyledger.sources import flight_csv
from skyledger.sources.archives import read_zipped_csv, find_invalid_archives
from skyledger.sources.folders import file_manifest
from skyledger.sources.landing import land_by_filename
from skyledger.sources.layers import report_skipped_inputs, write_layer
from skyledger.sources.ledger import CommitLog
from skyledger.sources.tables import read_flight_lines, read_table


def bronze_flights_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse every data line of the monthly CSV files and overwrite ``out/bronze``, partitioned by delivery.

    No rows are dropped: values that cannot be cast to the column type become null. Returns the stored table.
    """
    bronze = flight_csv.parse_bronze_rows(read_flight_lines(spark, data_dir))
    return write_layer(bronze, f"{output_folder(spark, out)}/bronze", DELIVERY_KEY)


def landing_zone_profile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the monthly files to the landing zone and profile the files, raw rows and typed rows a CSV reader sees.

    The control totals are bytes for files and miles for typed rows. A fourth row, ``data_lines``, counts the lines
    that Bronze loads, including the whitespace-only lines and hidden files that a standard CSV reader skips.
    """
    landing_dir = f"{output_folder(spark, out)}/landing"
    land_by_filename(read_table(spark, data_dir, "flight_lines"), landing_dir)
    raw = flight_csv.read_flights_csv(spark, landing_dir)
    layers = {
        "files": file_manifest(spark, landing_dir),
        "raw": raw,
        "bronze": flight_csv.build_bronze(raw),
    }
    layers["data_lines"] = flight_csv.read_data_lines(
        spark, landing_dir, lineSep="\n"
    ).select("line")
    return layer_profile(layers, {"files": "size_bytes", "bronze": "distance"})


def bronze_strict_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate every field of each monthly CSV and load only fully valid files into ``out/strict_bronze``.

    Returns one validation result per file, including the first invalid line of each rejected file.
    """
    lines = read_table(spark, data_dir, "flight_lines")
    validation_results = materialize(
        flight_csv.validate_files(ensure_parallelism(lines))
    )
    flight_csv.load_strictly(
        lines, f"{output_folder(spark, out)}/strict_bronze", validation_results
    )
    return validation_results.drop("all_plain")


def corrupt_record_quarantine(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Idempotently append lines with no flight number to ``out/quarantine`` and return that table."""
    corrupt = flight_csv.find_corrupt_records(
        flight_csv.data_lines(read_table(spark, data_dir, "flight_lines"))
    )
    quarantine = CommitLog(
        spark, f"{output_folder(spark, out)}/quarantine", corrupt.schema
    )
    quarantine.append(
        quarantine.without_recorded(corrupt, "file_name", "line_no").hint("rebalance")
    )
    quarantine.compact()
    return quarantine.read()


def archives_to_bronze(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the monthly ZIP files directly into ``out/bronze`` and return totals per delivery and airline.

    Each row records its source archive in ``file_name``. Archives that are unreadable or contain no CSV are listed
    in ``out/rejected_archives``.
    """
    output_dir = output_folder(spark, out)
    archives = read_table(spark, data_dir, "flight_archives")
    monthly_archives = archives.filter(is_delivery("archive_name", "zip"))
    # Each archive is extracted by one task. Repartition to parallelize parsing, which is far more expensive.
    lines = flight_csv.partition_by_line_blocks(
        flight_csv.data_lines(
            read_zipped_csv(ensure_parallelism(monthly_archives)), "zip"
        )
    )
    bronze = write_layer(
        flight_csv.parse_bronze_rows(lines, "file_name"),
        f"{output_dir}/bronze",
        DELIVERY_KEY,
    )
    archive_totals = materialize(
        bronze.groupBy(
            *DELIVERY_KEY, "reporting_airline", col("file_name").alias("archive_name")
        ).agg(count("*").alias("rows"), F.sum("distance").alias("distance"))
    )
    # Reopen only the archives that produced no rows, to determine the rejection reason.
    loaded_archives = broadcast_if_small(
        archive_totals.select("archive_name"), materialized=True
    )
    rejected_archives = find_invalid_archives(
        monthly_archives.join(loaded_archives, "archive_name", "left_anti")
    )
    report_skipped_inputs(rejected_archives, f"{output_dir}/rejected_archives")
    return archive_totals.groupBy(*DELIVERY_KEY, "reporting_airline").agg(
        count("*").alias("archives"),
        F.sum("rows").alias("row_count"),
        F.sum("distance").alias("total_distance"),
    )
