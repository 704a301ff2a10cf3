"""Jobs that load and upsert the airport reference table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.airports import (
    DOMESTIC_COUNTRY,
    filter_country,
    upsert_airports,
)
from skyledger.operators.execution import materialize
from skyledger.schemas import AIRPORTS
from skyledger.session import output_folder, run_concurrently
from skyledger.sources.airport_json import parse_airport_files, unreadable_airport_files
from skyledger.sources.layers import report_skipped_inputs, write_layer
from skyledger.sources.ledger import CommitLog
from skyledger.sources.tables import read_table


def report_unreadable(files: DataFrame, output_dir: str) -> None:
    """Record files that are not complete JSON arrays in ``output_dir/unreadable_airport_files``."""
    report_skipped_inputs(
        unreadable_airport_files(files), f"{output_dir}/unreadable_airport_files"
    )


def store_airports(files: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/airports`` with airports from all countries and report unreadable files."""
    airports, _ = run_concurrently(
        files.sparkSession,
        lambda: write_layer(parse_airport_files(files), f"{output_dir}/airports"),
        lambda: report_unreadable(files, output_dir),
    )
    return airports


def airport_reference_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    country: str = DOMESTIC_COUNTRY,
) -> DataFrame:
    """Load the airport JSON files into ``out/airports`` and return the rows for ``country``, including duplicates."""
    airports = store_airports(
        read_table(spark, data_dir, "airport_files"), output_folder(spark, out)
    )
    return filter_country(airports, country)


def airport_reference_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming airports into the reference table and report the action taken for each airport code.

    The result is committed as a new version in ``out/airport_versions``. The first upsert starts from ``airports``.
    """
    output_dir = output_folder(spark, out)
    files = read_table(spark, data_dir, "airport_files")
    version_log = CommitLog(spark, f"{output_dir}/airport_versions", AIRPORTS)
    existing = (
        version_log.latest()
        if version_log.steps()
        else read_table(spark, data_dir, "airports")
    )
    merged = materialize(upsert_airports(existing, parse_airport_files(files)))
    run_concurrently(
        spark,
        lambda: version_log.append(merged),
        lambda: report_unreadable(files, output_dir),
    )
    return merged
