"""Parse monthly CSV files, from directories or rows of ``file_name`` and ``line``, into raw and Bronze rows.

Raw rows store every field as a string; Bronze rows are typed. In both, ``year`` and ``month`` come from the
delivery period rather than the flight record.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    format_string,
    get,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from skyledger.functions import csv_cells
from skyledger.functions.file_names import extract_delivery_period, is_delivery
from skyledger.operators.execution import broadcast_if_small
from skyledger.schemas import DELIVERY_KEY, FLIGHTS
from skyledger.sources.folders import (
    NameFilter,
    read_lines_after_header,
    readable_path_filter,
)
from skyledger.sources.layers import cluster_by_partition, overwrite_partitions

RAW_COLUMNS = (*FLIGHTS.names, csv_cells.TRAILING_CELL)
FLIGHT_NUMBER = "flight_number_reporting_airline"
IS_DATA_LINE = "line_no > 1 AND line != ''"
LINES_PER_BLOCK = 50_000


def filter_delivery_files(lines_df: DataFrame, extension: str = "csv") -> DataFrame:
    """Keep rows whose ``file_name`` is a valid delivery name, and add the ``year`` and ``month`` parsed from it."""
    return lines_df.filter(is_delivery("file_name", extension)).withColumns(
        extract_delivery_period("file_name", extension)
    )


def data_lines(lines_df: DataFrame, extension: str = "csv") -> DataFrame:
    """Return the numbered lines of validly named delivery files, excluding headers and empty lines."""
    return filter_delivery_files(lines_df.filter(IS_DATA_LINE), extension)


def partition_by_line_blocks(
    lines_df: DataFrame, partition_cols: Sequence[str] = DELIVERY_KEY
) -> DataFrame:
    """Cluster numbered lines for a partitioned write, splitting large files into blocks for separate tasks.

    Spark sizes partitions by bytes alone, and parsing a line costs far more than its compressed size suggests.
    """
    blocks_df = lines_df.withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
    return cluster_by_partition(blocks_df, [*partition_cols, "block"]).drop("block")


def read_data_lines(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    named: NameFilter | None = None,
    **options: str,
) -> DataFrame:
    """Recursively read the ``data_lines`` under ``folder``. Uses a single pass, so lines are not numbered."""
    named = named or partial(is_delivery, extension="csv")
    lines_df = read_lines_after_header(spark, folder, streaming, named, **options)
    return lines_df.filter("line != ''").withColumns(
        extract_delivery_period("file_name", "csv")
    )


def read_flights_csv(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read raw rows from ``year=/month=`` partition directories, skipping whitespace-only lines."""
    column_defs = [
        f"own_{name} string" if name in DELIVERY_KEY else f"{name} string"
        for name in RAW_COLUMNS
    ]
    schema = ", ".join([*column_defs, *(f"{name} int" for name in DELIVERY_KEY)])
    raw_df = spark.read.csv(landing_path, schema, header=True, **csv_cells.DIALECT)
    return raw_df.filter(readable_path_filter()).selectExpr(*RAW_COLUMNS)


def parse_raw_rows(lines_df: DataFrame, *lineage_cols: str) -> DataFrame:
    """Split ``data_lines`` into the 110 raw columns, followed by ``lineage_cols``."""
    select_exprs = (
        name if name in DELIVERY_KEY else f"get(cells, {index}) AS {name}"
        for index, name in enumerate(RAW_COLUMNS)
    )
    return lines_df.withColumn("cells", csv_cells.split_cells("line")).selectExpr(
        *select_exprs, *lineage_cols
    )


def build_bronze(raw_df: DataFrame, schema: StructType = FLIGHTS) -> DataFrame:
    """Cast raw rows to ``schema``. Values that cannot be cast become null; no rows are dropped."""
    cast_exprs = {
        field.name: csv_cells.cast_cell_sql(field.name, field.dataType.simpleString())
        for field in schema
    }
    return raw_df.selectExpr(
        *(
            name if name in DELIVERY_KEY else f"{expr} AS {name}"
            for name, expr in cast_exprs.items()
        )
    )


def parse_bronze_rows(
    lines_df: DataFrame,
    *lineage_cols: str,
    schema: StructType = FLIGHTS,
    known_plain: Column | bool = False,
) -> DataFrame:
    """Parse ``data_lines`` directly into typed Bronze columns, followed by ``lineage_cols``."""
    select_exprs = (
        name if name in DELIVERY_KEY else f"flight.{name}" for name in schema.names
    )
    return lines_df.withColumn(
        "flight", csv_cells.parse_line("line", schema, known_plain)
    ).selectExpr(*select_exprs, *lineage_cols)


def flag_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Add ``corrupt_record``: the row's comma-joined non-null values if it has no flight number, otherwise null.

    All double quotes are stripped, including any that became part of a value because of an unbalanced quote.
    """
    record_expr = f"replace(concat_ws(',', {', '.join(RAW_COLUMNS)}), '\"')"
    return raw_df.selectExpr(
        "*", f"IF({FLIGHT_NUMBER} IS NULL, {record_expr}, NULL) AS corrupt_record"
    )


def find_corrupt_records(lines_df: DataFrame) -> DataFrame:
    """Return the source location and ``corrupt_record`` of the ``data_lines`` that have no flight number."""
    index = RAW_COLUMNS.index(FLIGHT_NUMBER)
    is_flight_number_missing = (
        csv_cells.is_cell_possibly_missing("line", index)
        & get(csv_cells.split_cells("line"), index).isNull()
    )
    raw_df = parse_raw_rows(
        lines_df.filter(is_flight_number_missing), "file_name", "line_no"
    )
    return flag_corrupt_records(raw_df).select(
        "file_name", "line_no", *DELIVERY_KEY, "corrupt_record"
    )


def validate_files(lines_df: DataFrame, schema: StructType = FLIGHTS) -> DataFrame:
    """Return data and malformed line counts and an ``accepted`` flag for each validly named delivery file.

    ``all_plain`` is true if every data line can be parsed on the fast path without further checks.
    """
    is_data_line = F.expr(IS_DATA_LINE)
    needs_slow_path = col("is_odd")
    return (
        filter_delivery_files(lines_df)
        .withColumn(
            "is_odd", is_data_line & ~csv_cells.is_fast_path_eligible("line", schema)
        )
        .withColumn(
            "bad_line",
            when(
                needs_slow_path & csv_cells.has_schema_mismatch("line", schema),
                col("line_no"),
            ),
        )
        .groupBy("file_name")
        .agg(
            count_if(is_data_line).alias("data_lines"),
            count("bad_line").alias("malformed_lines"),
            F.min("bad_line").alias("first_bad_line"),
            (count("bad_line") == 0).alias("accepted"),
            (count_if(needs_slow_path) == 0).alias("all_plain"),
        )
    )


def _fail_on_malformed(lines_df: DataFrame, schema: StructType) -> DataFrame:
    error_expr = raise_error(
        format_string("Malformed line in %s: %s", "file_name", "line")
    )
    is_malformed = ~csv_cells.is_fast_path_eligible(
        "line", schema
    ) & csv_cells.has_schema_mismatch("line", schema)
    return lines_df.withColumn(
        "line", when(is_malformed, error_expr).otherwise(col("line"))
    )


def read_flights_strict(
    spark: SparkSession, folder: str, schema: StructType = FLIGHTS
) -> DataFrame:
    """Read the monthly files under ``folder`` as typed rows. Reading any field of a malformed line fails the job."""
    return parse_bronze_rows(
        _fail_on_malformed(read_data_lines(spark, folder), schema), schema=schema
    )


def load_strictly(
    lines_df: DataFrame, path: str, validation_df: DataFrame | None = None
) -> None:
    """Load files into Bronze, overwriting each file's previous load. Any malformed line fails the whole load.

    Given ``validation_df`` from ``validate_files``, only accepted files are loaded and lines are not revalidated.
    """
    lines_df = data_lines(lines_df)
    if validation_df is None:
        bronze_df = parse_bronze_rows(
            _fail_on_malformed(
                partition_by_line_blocks(lines_df, ["file_name"]), FLIGHTS
            ),
            "file_name",
        )
    else:
        accepted_files_df = broadcast_if_small(
            validation_df.filter("accepted").select("file_name", "all_plain"),
            materialized=True,
        )
        valid_lines_df = partition_by_line_blocks(
            lines_df.join(accepted_files_df, "file_name"), ["file_name"]
        )
        bronze_df = parse_bronze_rows(
            valid_lines_df, "file_name", known_plain=col("all_plain")
        )
    overwrite_partitions(bronze_df, path, [*DELIVERY_KEY, "file_name"])
