"""Jobs that build the Gold tables from Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, when

from skyledger.functions.measures import sum_columns_null_as_zero, sum_or_zero
from skyledger.operators import gold
from skyledger.operators.airports import get_domestic_airports
from skyledger.schemas import (
    AIRLINE_TARGET,
    AIRPORT_TARGET,
    DELAY_CAUSE_TARGET,
    FLIGHT_MONTH_KEY,
    ROUTE_TARGET,
    GoldTarget,
)
from skyledger.session import output_folder
from skyledger.sources.catalog import register_view
from skyledger.sources.layers import write_layer
from skyledger.sources.tables import read_silver, read_table


def _write_gold_table(df: DataFrame, target: GoldTarget, out: str | None) -> DataFrame:
    return write_layer(df, f"{output_folder(df.sparkSession, out)}/{target.folder}")


def gold_monthly_airline_kpi(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite ``out/gold_airline`` with the distance flown per airline and month."""
    return _write_gold_table(
        gold.monthly_airline_kpi(read_silver(spark, data_dir)), AIRLINE_TARGET, out
    )


def gold_annual_route_performance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite ``out/gold_route_kpi`` with traffic, delay and on-time metrics per route and year."""
    return _write_gold_table(
        gold.annual_route_performance(read_silver(spark, data_dir)), ROUTE_TARGET, out
    )


def gold_airport_departure_kpi(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite ``out/gold_airport_departure_kpi`` with departure metrics per domestic airport and month."""
    airports = read_table(spark, data_dir, "airports")
    return _write_gold_table(
        gold.airport_departure_kpi(read_silver(spark, data_dir), airports),
        AIRPORT_TARGET,
        out,
    )


def gold_delay_cause_breakdown(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite ``out/gold_delay_cause`` with arrival delay minutes by cause, per airline and month."""
    return _write_gold_table(
        gold.delay_cause_breakdown(read_silver(spark, data_dir)),
        DELAY_CAUSE_TARGET,
        out,
    )


def monthly_airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's monthly flights, disruptions and on-time performance, ranked by code for display."""
    return gold.rank_airlines(
        gold.monthly_airline_performance(read_silver(spark, data_dir))
    )


def median_arrival_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median arrival delay per airline and month, which is robust to outliers."""
    return gold.median_arrival_delay(read_silver(spark, data_dir))


def clean_flight_count(
    spark: SparkSession, data_dir: str, view: str = "silver_flights"
) -> DataFrame:
    """Register Silver as a temporary view and count the flights that were neither cancelled nor delayed."""
    return gold.clean_flight_count(register_view(read_silver(spark, data_dir), view))


def gold_coverage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly Gold totals against Silver.

    The airport table excludes flights whose origin is not a known domestic airport. The delay cause table has no
    column for airspace (NAS) delay, and short delays have no reported cause.
    """
    is_late = expr("NOT is_cancelled AND arrdelayminutes > 0")
    delay_metrics = {
        "late_minutes": col("arrdelayminutes"),
        "listed_cause_minutes": sum_columns_null_as_zero(gold.REPORTED_CAUSES.values()),
        "airspace_minutes": col("nasdelay"),
    }
    origin_totals = (
        read_silver(spark, data_dir)
        .groupBy(*FLIGHT_MONTH_KEY, "origin_code")
        .agg(
            count("*").alias("rows"),
            *(
                F.sum(when(is_late, column)).alias(name)
                for name, column in delay_metrics.items()
            ),
        )
    )
    domestic_airports = get_domestic_airports(read_table(spark, data_dir, "airports"))
    return (
        origin_totals.join(domestic_airports, col("origin_code") == col("iata"), "left")
        .groupBy(*FLIGHT_MONTH_KEY)
        .agg(
            F.sum("rows").alias("silver_rows"),
            sum_or_zero(when(isnotnull("iata"), col("rows"))).alias("airport_rows"),
            sum_or_zero(when(isnull("iata"), col("rows"))).alias("dropped_rows"),
            *(sum_or_zero(name).alias(name) for name in delay_metrics),
        )
        .selectExpr(
            "*",
            "late_minutes - listed_cause_minutes - airspace_minutes AS unexplained_minutes",
        )
    )
