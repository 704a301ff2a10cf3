"""Airline comparison reports. All window functions run over aggregated rows rather than individual flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    isnotnull,
    try_divide,
    when,
    year,
)

from skyledger.functions.clock import valid_minutes
from skyledger.functions.measures import sum_or_zero
from skyledger.operators.features import (
    add_cancellation_reason,
    add_delay_bucket,
    exclude_cancelled,
    filter_not_null,
)
from skyledger.operators.gold import rank_airlines
from skyledger.schemas import FLIGHT_MONTH_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights


def airline_punctuality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly on-time share, with the change in rank since the previous calendar month."""
    monthly_stats = (
        filter_not_null(read_flights(spark, data_dir), "flightdate", "airline_code")
        .groupBy(*FLIGHT_MONTH_KEY, "airline_code")
        .agg(count("*").alias("flights"), avg("on_time_flight").alias("on_time_share"))
    )
    airline_window = Window.partitionBy("airline_code").orderBy(
        expr("flight_year * 12 + flight_month")
    )
    return (
        rank_airlines(monthly_stats, desc("on_time_share"))
        .withColumnRenamed("monthly_rank", "punctuality_rank")
        .withColumn(
            "previous_rank",
            first("punctuality_rank").over(airline_window.rangeBetween(-1, -1)),
        )
        .withColumn("places_gained", col("previous_rank") - col("punctuality_rank"))
    )


def arrival_delay_bucket_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of flights across arrival delay buckets per airline and year."""
    group_keys = ("flight_year", "airline_code")
    return (
        add_delay_bucket(read_flights(spark, data_dir))
        .groupBy(*group_keys, col("arrival_delay_category_bucket").alias("bucket"))
        .agg(count("*").alias("flights"))
        .withColumn(
            "share",
            col("flights") / F.sum("flights").over(Window.partitionBy(*group_keys)),
        )
    )


def cancellation_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airline's monthly cancellations by reason, as shares of cancellations and of all flights."""
    group_keys = (*FLIGHT_MONTH_KEY, "airline_code")
    airline_month_window = Window.partitionBy(*group_keys)
    cancellations = col("cancellations")
    return (
        add_cancellation_reason(read_flights(spark, data_dir))
        .groupBy(*group_keys, "cancellation_reason")
        .agg(
            count_if("is_cancelled").alias("cancellations"), count("*").alias("flights")
        )
        .withColumns(
            {
                "share_of_cancellations": try_divide(
                    cancellations, F.sum(cancellations).over(airline_month_window)
                ),
                "share_of_flights": cancellations
                / F.sum("flights").over(airline_month_window),
            }
        )
        .filter(cancellations > 0)
        .drop("flights")
    )


def cancellation_rebooking_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a cancelled flight's airline flies the same route later that day, and the wait time."""
    route_day_keys = ("flightdate", *ROUTE_KEY, "airline_code")
    later_flights_window = (
        Window.partitionBy(*route_day_keys)
        .orderBy(desc("leaves"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_minutes = F.min(when(col("is_flown"), col("leaves"))).over(
        later_flights_window
    ) - col("leaves")
    cancelled_count = col("cancelled")
    rebookable_count = when(isnotnull("wait"), cancelled_count)
    return (
        filter_not_null(
            read_flights(spark, data_dir).withColumn(
                "leaves", valid_minutes("crsdeptime")
            ),
            *route_day_keys,
            "leaves"
        )
        .groupBy(*route_day_keys, "leaves")
        .agg(
            count_if("is_cancelled").alias("cancelled"),
            bool_or(~col("is_cancelled")).alias("is_flown"),
        )
        .withColumn("wait", wait_minutes)
        .filter(cancelled_count > 0)
        .groupBy(year("flightdate").alias("flight_year"), "airline_code")
        .agg(
            F.sum(cancelled_count).alias("cancellations"),
            sum_or_zero(rebookable_count).alias("with_later_flight"),
            (F.sum(cancelled_count * col("wait")) / F.sum(rebookable_count)).alias(
                "avg_wait_minutes"
            ),
            F.max("wait").alias("max_wait_minutes"),
        )
    )


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's arrival delay with that of its competitors on the same routes in the same year.

    Competitor totals are the route totals minus the airline's own, which avoids a self-join.
    """
    flights = filter_not_null(
        read_flights(spark, data_dir),
        "airline_code",
        *ROUTE_KEY,
        "flightdate",
        "arrdelayminutes"
    )
    route_window = Window.partitionBy("flight_year", *ROUTE_KEY)
    flight_count = col("flights")
    delay_minutes = col("minutes")
    compared_count = when(isnotnull("benchmark"), flight_count)
    return (
        exclude_cancelled(flights)
        .groupBy("flight_year", *ROUTE_KEY, "airline_code")
        .agg(count("*").alias("flights"), F.sum("arrdelayminutes").alias("minutes"))
        .withColumn(
            "benchmark",
            try_divide(
                F.sum(delay_minutes).over(route_window) - delay_minutes,
                F.sum(flight_count).over(route_window) - flight_count,
            ),
        )
        .groupBy("airline_code")
        .agg(
            F.sum(flight_count).alias("flights"),
            sum_or_zero(compared_count).alias("compared_flights"),
            (
                F.sum(when(isnotnull("benchmark"), delay_minutes))
                / F.sum(compared_count)
            ).alias("own_delay"),
            (F.sum(col("benchmark") * flight_count) / F.sum(compared_count)).alias(
                "rival_delay"
            ),
        )
    )
