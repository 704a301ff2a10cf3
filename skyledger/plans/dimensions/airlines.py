"""SCD2 airline dimension jobs: initial load, merge, history rebuild and point-in-time queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from skyledger.functions import string_array_literal
from skyledger.functions.labels import AIRLINE_NAMES, UNKNOWN_AIRLINE, airline_name
from skyledger.functions.measures import holds, sum_or_zero
from skyledger.operators import scd2
from skyledger.operators.airlines import build_airline_staging, get_names_per_snapshot
from skyledger.operators.execution import materialize
from skyledger.operators.gold import monthly_airline_kpi
from skyledger.operators.quality import require_no_violations
from skyledger.operators.sequences import join_as_of
from skyledger.session import output_folder
from skyledger.sources.dimension import AirlineDimension
from skyledger.sources.layers import write_layer
from skyledger.sources.tables import (
    read_airline_names,
    read_flights,
    read_silver,
    read_table,
)

DEFAULT_RUN_DATE = dt.date(2023, 1, 1)


def _build_staging_airlines(
    spark: SparkSession, data_dir: str, run_date: dt.date
) -> DataFrame:
    """Stage airlines for ``run_date`` with their latest registered names, or built-in names if there is no registry."""
    names = read_airline_names(spark, data_dir)
    return build_airline_staging(
        monthly_airline_kpi(read_silver(spark, data_dir)), run_date, names
    )


def builtin_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up airline names in the built-in carrier list, and report which airlines are unlisted or have no flights."""
    flights = read_flights(spark, data_dir).select(
        "airline_code", lit(1).alias("flights")
    )
    listed_airlines = spark.range(1).select(
        explode(string_array_literal(list(AIRLINE_NAMES))).alias("airline_code"), lit(0)
    )
    return (
        flights.union(listed_airlines)
        .groupBy("airline_code")
        .agg(
            airline_name("airline_code").alias("airline_name"),
            holds(col("airline_code").isin(*AIRLINE_NAMES)).alias("listed"),
            isnotnull("airline_code").alias("is_carrier_flight"),
            F.sum("flights").alias("flights"),
        )
    )


def airline_dimension_initial_load(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    namespace: str | None = None,
) -> DataFrame:
    """Create ``out/airline_dimension`` with one current version for each airline in the monthly Gold table.

    An existing dimension is left unchanged, so a rerun cannot overwrite history from later merges.
    """
    dimension = AirlineDimension(spark, output_folder(spark, out), namespace)
    return dimension.create(
        _build_staging_airlines(spark, data_dir, run_date), run_date
    )


def airline_dimension_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    null_safe: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Merge staged airlines into ``out/airline_dimension``, expiring renamed versions and inserting new ones.

    Uses the dimension in ``out`` from an initial load, full refresh or earlier merge, and otherwise starts from
    ``airline_versions``. Unless ``null_safe`` is set, every merge inserts a row for the null airline code.
    """
    dimension = AirlineDimension(spark, output_folder(spark, out), namespace)
    initial_versions = (
        None if dimension.exists() else read_table(spark, data_dir, "airline_versions")
    )
    return dimension.merge(
        _build_staging_airlines(spark, data_dir, run_date),
        run_date,
        null_safe,
        initial_versions,
    )


def airline_history_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rebuild ``out/airline_history`` from all registry snapshots, validating consistency before writing."""
    names = get_names_per_snapshot(read_table(spark, data_dir, "airline_snapshots"))
    versions = scd2.scd2_history(
        names, "airline_code", ["airline_name"], "snapshot_date"
    )
    history = materialize(
        versions.select(
            "airline_code", "airline_name", scd2.START, scd2.END, scd2.CURRENT
        )
    )
    require_no_violations(
        scd2.scd2_violations(history, "airline_code"),
        "The airline history is inconsistent",
    )
    return write_layer(history, f"{output_folder(spark, out)}/airline_history")


def _aggregate_daily_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_flights(spark, data_dir)
        .groupBy("airline_code", "flightdate")
        .agg(
            count("*").alias("flights"),
            F.sum("on_time_flight").alias("on_time_flights"),
        )
    )


def flights_by_airline_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and on-time flights by each airline's registered name as of the flight date."""
    names = get_names_per_snapshot(read_table(spark, data_dir, "airline_snapshots"))
    return (
        join_as_of(
            _aggregate_daily_flights(spark, data_dir),
            names,
            "airline_code",
            "flightdate",
            "snapshot_date",
        )
        .fillna({"airline_name": UNKNOWN_AIRLINE})
        .groupBy("airline_code", "airline_name")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("on_time_flights").alias("on_time_flights"),
            F.min("flightdate").alias("first_flightdate"),
            F.max("flightdate").alias("last_flightdate"),
        )
    )


def airline_dimension_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that a join to the airline dimension would drop, match once or duplicate."""
    dimension = read_table(spark, data_dir, "airline_versions")
    active_counts = scd2.count_active_versions(dimension, "airline_code")
    version_count = coalesce("versions", lit(0))
    coverage = {
        "uncovered": version_count == 0,
        "covered_once": version_count == 1,
        "covered_many": version_count > 1,
    }
    current_counts = dimension.groupBy("airline_code").agg(
        count_if(scd2.CURRENT).alias("current_versions")
    )
    return (
        join_as_of(
            _aggregate_daily_flights(spark, data_dir),
            active_counts,
            "airline_code",
            "flightdate",
            "since",
        )
        .groupBy("airline_code")
        .agg(
            F.sum("flights").alias("flights"),
            *(
                sum_or_zero(when(condition, col("flights"))).alias(name)
                for name, condition in coverage.items()
            ),
        )
        .join(current_counts, "airline_code", "left")
        .fillna({"current_versions": 0})
    )
