"""Reports per route and per scheduled service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    least,
    min_by,
    struct,
    when,
)

from skyledger.functions.measures import sum_or_zero
from skyledger.operators.execution import materialize
from skyledger.operators.features import filter_not_null, filter_late_arrivals
from skyledger.operators.keys import top_per_key
from skyledger.operators.sequences import number_runs
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights

SERVICE_KEY = ("reporting_airline", "flight_number_reporting_airline", "origin", "dest")


def route_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each route as new, dropped or continued relative to the prior year, where both years have data."""
    yearly = materialize(
        filter_not_null(read_flights(spark, data_dir), "flightdate", *ROUTE_KEY)
        .groupBy("flight_year", *ROUTE_KEY)
        .agg(count("*").alias("flights"), avg("on_time_flight").alias("on_time_share"))
    )
    prior_year = yearly.selectExpr(
        "flight_year + 1 AS flight_year",
        *ROUTE_KEY,
        "flights AS prior_flights",
        "on_time_share AS prior_on_time_share",
    )
    comparable_years = yearly.select("flight_year").intersect(
        prior_year.select("flight_year").distinct()
    )
    status = (
        when(isnull("prior_flights"), "new")
        .when(isnull("flights"), "dropped")
        .otherwise("continued")
    )
    return (
        yearly.join(prior_year, ["flight_year", *ROUTE_KEY], "full")
        .join(comparable_years, "flight_year", "left_semi")
        .withColumn("status", status)
        .fillna(0, ["flights", "prior_flights"])
        .select(
            "flight_year",
            *ROUTE_KEY,
            "status",
            "flights",
            "prior_flights",
            "on_time_share",
            "prior_on_time_share",
        )
    )


def worst_routes_per_airline(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each airline's top routes by arrival delay minutes, with their cumulative share of its delay."""
    airline_window = Window.partitionBy("airline_code")
    route_delays = (
        filter_not_null(
            filter_late_arrivals(read_flights(spark, data_dir)),
            "airline_code",
            *ROUTE_KEY,
        )
        .groupBy("airline_code", *ROUTE_KEY)
        .agg(
            count("*").alias("late_flights"),
            F.sum("arrdelayminutes").alias("late_minutes"),
        )
        .withColumn("all_minutes", F.sum("late_minutes").over(airline_window))
    )
    share = F.sum("late_minutes").over(airline_window.orderBy("position")) / col(
        "all_minutes"
    )
    return top_per_key(
        route_delays, ["airline_code"], [desc("late_minutes"), *ROUTE_KEY], top
    ).select(
        "airline_code",
        "position",
        *ROUTE_KEY,
        "late_flights",
        "late_minutes",
        share.alias("cumulative_share"),
    )


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the airline count, market leader and Herfindahl index for each airport pair and year."""
    market_key = ("flight_year", "airport_a", "airport_b")
    airline_flights = col("own")
    total_flights = F.sum("own")
    return (
        filter_not_null(read_flights(spark, data_dir), "flightdate", "airline_code")
        .filter("origin_code != destination_code")
        .withColumns(
            {"airport_a": least(*ROUTE_KEY), "airport_b": greatest(*ROUTE_KEY)}
        )
        .groupBy(*market_key, "airline_code")
        .agg(count("*").alias("own"))
        .groupBy(*market_key)
        .agg(
            total_flights.alias("flights"),
            count("*").alias("airlines"),
            min_by("airline_code", struct(-airline_flights, "airline_code")).alias(
                "leading_airline"
            ),
            (F.max(airline_flights) / total_flights).alias("leading_share"),
            (F.sum(F.pow(airline_flights, 2)) / F.pow(total_flights, 2)).alias(
                "concentration"
            ),
        )
    )


def route_block_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact percentiles of gate-to-gate time with the schedule to identify padded and tight timetables.

    Percentiles are computed from a histogram of elapsed minutes to avoid sorting a busy route's flights.
    """
    keys = ("airline_code", *ROUTE_KEY)
    route_window = Window.partitionBy(*keys)
    histogram = (
        filter_not_null(
            read_flights(spark, data_dir), *keys, "actualelapsedtime", "crselapsedtime"
        )
        .groupBy(*keys, "actualelapsedtime")
        .agg(
            count("*").alias("rows"),
            F.sum("crselapsedtime").alias("scheduled"),
            count_if(expr("actualelapsedtime <= crselapsedtime")).alias("within"),
        )
        .withColumn(
            "rows_so_far", F.sum("rows").over(route_window.orderBy("actualelapsedtime"))
        )
        .withColumn("all_rows", F.sum("rows").over(route_window))
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = col("rows_so_far") * 100 >= col("all_rows") * percent
        return F.min(when(meets_threshold, col("actualelapsedtime"))).alias(
            f"p{percent}_minutes"
        )

    return histogram.groupBy(*keys).agg(
        F.sum("rows").alias("flights"),
        compute_percentile(50),
        compute_percentile(90),
        (F.sum("scheduled") / F.sum("rows")).alias("avg_scheduled_minutes"),
        (F.sum("within") / F.sum("rows")).alias("within_schedule_share"),
    )


def flight_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each service's longest streak of consecutive operating days with a late or cancelled flight."""
    daily_status = (
        filter_not_null(read_flights(spark, data_dir), *FLIGHT_KEY)
        .groupBy(*FLIGHT_KEY)
        .agg((F.min("on_time_flight") == 0).alias("is_bad"))
    )
    # Put the highest-cardinality column first to speed up the sort.
    window_keys = (
        "flight_number_reporting_airline",
        "reporting_airline",
        "origin",
        "dest",
    )
    runs = (
        number_runs(
            daily_status,
            window_keys,
            "flightdate",
            lambda previous: col("is_bad") == previous("is_bad"),
        )
        .groupBy(*SERVICE_KEY, "run", "is_bad")
        .agg(
            count("*").alias("days"),
            F.min("flightdate").alias("first"),
            F.max("flightdate").alias("last"),
        )
    )
    streak = when(col("is_bad"), struct("days", -col("run"), "first", "last"))
    return (
        runs.groupBy(*SERVICE_KEY)
        .agg(
            F.sum("days").alias("operating_days"),
            sum_or_zero(streak["days"]).alias("bad_days"),
            F.max(streak)["days"].alias("longest_streak"),
            F.max(streak)["first"].alias("streak_start"),
            F.max(streak)["last"].alias("streak_end"),
        )
        .filter("bad_days > 0")
    )
