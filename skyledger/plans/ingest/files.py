"""Jobs that extract, land and audit the monthly files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace

from skyledger.operators import deliveries
from skyledger.operators.deliveries import MIN_EXPECTED_ROWS
from skyledger.operators.execution import broadcast_if_small, ensure_parallelism
from skyledger.schemas import flat_schema
from skyledger.session import output_folder
from skyledger.sources.archives import extract_csv_files
from skyledger.sources.filesystem import exists
from skyledger.sources.folders import file_names
from skyledger.sources.landing import land_by_filename
from skyledger.sources.ledger import CommitLog
from skyledger.sources.tables import read_csv_lines, read_csv_names, read_table

_UNPACK_REPORT_SCHEMA = flat_schema("""
    archive_name string, csv_name string, status string, member_name string,
    size_bytes bigint, row_count bigint, looks_good boolean
""")


def unpack_monthly_archives(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_rows: int = MIN_EXPECTED_ROWS,
) -> DataFrame:
    """Extract the first CSV of each monthly ZIP to ``out/unpacked`` and append a report to ``out/unpack_reports``.

    An archive whose CSV was delivered directly or extracted by an earlier run is marked ``skipped`` without being
    opened. The target directory is listed before any task starts, so task retries cannot change the report.
    """
    output_dir = output_folder(spark, out)
    target_dir = f"{output_dir}/unpacked"
    report_log = CommitLog(spark, f"{output_dir}/unpack_reports", _UNPACK_REPORT_SCHEMA)
    existing_csvs = read_csv_names(spark, data_dir)
    if exists(spark, target_dir):
        existing_csvs = existing_csvs.union(file_names(spark, target_dir))
    existing_csvs = broadcast_if_small(existing_csvs.toDF("csv_name"))

    csv_name = replace("archive_name", lit(".zip"), lit(".csv"))
    archives = read_table(spark, data_dir, "flight_archives").withColumn(
        "csv_name", csv_name
    )
    skipped = archives.join(existing_csvs, "csv_name", "left_semi").select(
        "archive_name", lit("skipped").alias("status")
    )
    extracted = extract_csv_files(
        ensure_parallelism(archives).join(existing_csvs, "csv_name", "left_anti"),
        target_dir,
    )
    report = extracted.unionByName(skipped, allowMissingColumns=True)
    return report_log.append(
        report.withColumns(
            {"csv_name": csv_name, "looks_good": deliveries.looks_good(min_rows)}
        )
    )


def land_monthly_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each monthly CSV to ``out/landing/year=/month=`` based on its file name, skipping unrecognized names."""
    lines = read_table(spark, data_dir, "flight_lines")
    return land_by_filename(lines, f"{output_folder(spark, out)}/landing")


def file_row_audit(
    spark: SparkSession, data_dir: str, min_rows: int = MIN_EXPECTED_ROWS
) -> DataFrame:
    """Report each delivered file's size and row count to detect truncated downloads."""
    return deliveries.audit_file_row_counts(read_csv_lines(spark, data_dir), min_rows)


def pending_months(
    spark: SparkSession,
    data_dir: str,
    year: int = 2022,
    months: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """List the requested months with no CSV for each feed, flagging those with a ZIP archive available."""
    csv_months = deliveries.delivered_months(
        read_csv_names(spark, data_dir), "file_name", "csv"
    )
    archives = read_table(spark, data_dir, "flight_archives")
    archive_months = deliveries.delivered_months(archives, "archive_name", "zip")
    requested_months = deliveries.requested_months(
        csv_months.union(archive_months), year, months
    )
    return (
        deliveries.pending_months(requested_months, csv_months)
        .join(
            archive_months.withColumn("archive_waiting", lit(True)),
            requested_months.columns,
            "left",
        )
        .fillna({"archive_waiting": False})
    )
