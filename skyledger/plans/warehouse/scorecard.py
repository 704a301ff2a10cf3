"""Quarterly airline scorecard built from the warehouse tables and the airline dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    last_day,
    lit,
    make_date,
    try_divide,
)

from skyledger.functions.labels import UNKNOWN_AIRLINE
from skyledger.operators.keys import first_per_key
from skyledger.operators.scd2 import END, START
from skyledger.schemas import AIRLINE_TARGET, DELAY_CAUSE_TARGET, GoldTarget
from skyledger.session import output_folder
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import Warehouse

_AIRLINE_QUARTER_KEY = ("flight_year", "quarter_number", "airline_code")


def _get_latest_monthly_records(
    warehouse: Warehouse, target: GoldTarget, measure: str
) -> DataFrame:
    """Deduplicate an append-only table by key, keeping the last row from the latest file."""
    is_valid = "airline_code IS NOT NULL AND flight_year BETWEEN 1 AND 9999 AND flight_month BETWEEN 1 AND 12"
    latest_first = [desc(name) for name in ("arrived_at", "source_path", "row_index")]
    monthly = first_per_key(
        warehouse.table(target).filter(is_valid), target.key, latest_first
    )
    return monthly.withColumn(
        "quarter_number", expr("int((flight_month + 2) DIV 3)")
    ).select(*_AIRLINE_QUARTER_KEY, measure)


def warehouse_airline_scorecard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report each airline's quarterly miles and delay from the warehouse, using its name as of quarter end.

    The airline and delay-cause tables are loaded first; unreadable files are recorded in ``out/load_log``.
    """
    warehouse = Warehouse(
        spark, output_folder(spark, out), targets=[AIRLINE_TARGET, DELAY_CAUSE_TARGET]
    )
    warehouse.load(read_table(spark, data_dir, "staged_files"), "bulk")
    quarterly_totals = (
        _get_latest_monthly_records(
            warehouse, AIRLINE_TARGET, "total_distance_travelled"
        )
        .unionByName(
            _get_latest_monthly_records(
                warehouse, DELAY_CAUSE_TARGET, "total_minutes_delayed"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_AIRLINE_QUARTER_KEY)
        .agg(
            F.sum("total_distance_travelled").alias("distance_miles"),
            F.sum("total_minutes_delayed").alias("delay_minutes"),
        )
    )
    airline_versions = (
        read_table(spark, data_dir, "airline_versions")
        .groupBy(col("airline_code").alias("named_code"), START, END)
        .agg(F.max("airline_name").alias("airline_name"))
    )
    quarter_end = last_day(make_date("flight_year", 3 * col("quarter_number"), lit(1)))
    join_condition = (
        expr("airline_code = named_code")
        & (col(START) <= quarter_end)
        & (isnull(END) | (quarter_end < col(END)))
    )
    measure_cols = ("distance_miles", "delay_minutes")
    return (
        quarterly_totals.join(airline_versions, join_condition, "left")
        .groupBy(*_AIRLINE_QUARTER_KEY, *measure_cols)
        .agg(
            coalesce(F.max("airline_name"), lit(UNKNOWN_AIRLINE)).alias("airline_name")
        )
        .select(*_AIRLINE_QUARTER_KEY, "airline_name", *measure_cols)
        .withColumn(
            "delay_per_1000_miles",
            try_divide(1000 * col("delay_minutes"), "distance_miles"),
        )
    )
