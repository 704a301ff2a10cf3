"""Date dimension and calendar-based flight reports."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    year,
)

from skyledger.functions.measures import sum_or_zero
from skyledger.operators.calendar import FIRST_DAY, LAST_DAY, date_dimension
from skyledger.operators.execution import materialize, materialize_with_metrics
from skyledger.operators.features import filter_not_null
from skyledger.operators.gold import distinct_airlines
from skyledger.session import output_folder
from skyledger.sources.layers import write_layer
from skyledger.sources.tables import read_flights, read_table


def calendar_flight_coverage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the date dimension to ``out/date_dimension`` and return it with daily flight counts.

    The default date range is extended in whole years to cover every flight date.
    """
    dated_flights = filter_not_null(
        read_table(spark, data_dir, "flights"), "flightdate"
    )
    daily_counts, year_range = materialize_with_metrics(
        dated_flights.groupBy(col("flightdate").alias("full_date")).agg(
            count("*").alias("flights")
        ),
        first=least(year(F.min("full_date")), lit(FIRST_DAY.year)),
        last=greatest(year(F.max("full_date")), lit(LAST_DAY.year)),
    )
    dates = date_dimension(
        spark, dt.date(year_range["first"], 1, 1), dt.date(year_range["last"], 12, 31)
    )
    date_dim = write_layer(
        dates.hint("rebalance"), f"{output_folder(spark, out)}/date_dimension"
    )
    return date_dim.join(daily_counts, "full_date", "left").fillna({"flights": 0})


def season_weekend_punctuality(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
) -> DataFrame:
    """Aggregate on-time performance and weather delay by year, season, weekend flag and airline.

    Flights outside the date range are retained with null date dimension attributes.
    """
    daily_totals = (
        read_flights(spark, data_dir)
        .groupBy(col("flightdate").alias("full_date"), "airline_code")
        .agg(
            count("*").alias("flights"),
            F.sum("on_time_flight").alias("on_time"),
            F.sum("weatherdelay").alias("weather"),
        )
    )
    return (
        daily_totals.join(
            date_dimension(spark, start_date, end_date), "full_date", "left"
        )
        .groupBy("year_number", "season_weather", "weekend_flag", "airline_code")
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("on_time") / F.sum("flights")).alias("on_time_share"),
            sum_or_zero("weather").alias("weather_minutes"),
        )
    )


def daily_airline_traffic(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
) -> DataFrame:
    """Return daily and year-to-date flight counts per airline, filling missing dates with zero flights."""
    daily_counts = materialize(
        filter_not_null(read_flights(spark, data_dir), "airline_code")
        .groupBy("airline_code", col("flightdate").alias("full_date"))
        .agg(
            count("*").alias("flights"),
            count_if("is_cancelled").alias("cancelled_flights"),
        )
    )
    date_spine = distinct_airlines(daily_counts).withColumn(
        "full_date", explode(sequence(lit(start_date), lit(end_date)))
    )
    ytd_window = Window.partitionBy("airline_code", year("full_date")).orderBy(
        "full_date"
    )
    return (
        date_spine.join(daily_counts, ["airline_code", "full_date"], "left")
        .fillna(0)
        .select(
            "airline_code",
            "full_date",
            (datediff("full_date", lit(start_date)) + 1).alias("day_number"),
            "flights",
            "cancelled_flights",
            F.sum("flights").over(ytd_window).alias("year_to_date_flights"),
        )
    )
