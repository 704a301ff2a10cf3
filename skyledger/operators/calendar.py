"""Number series, date series and the calendar dimension."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayname,
    lit,
    month,
    monthname,
    quarter,
    weekday,
    year,
)

from skyledger.functions.dates import season, weekend_flag

# Default date range of the calendar dimension, inclusive.
FIRST_DAY = dt.date(2021, 1, 1)
LAST_DAY = dt.date(2022, 12, 31)


def number_series(spark: SparkSession, n: int = 100) -> DataFrame:
    """Generate a ``num`` column from 1 to ``n``, inclusive."""
    return spark.range(1, n + 1).toDF("num")


def date_series(spark: SparkSession, start: dt.date, days: int) -> DataFrame:
    """Generate a ``full_date`` column with ``days`` consecutive dates from ``start``."""
    start_date = lit(start.isoformat()).cast("date")
    offset = (col("num") - 1).cast("int")
    return number_series(spark, days).select(
        date_add(start_date, offset).alias("full_date")
    )


def add_calendar_columns(df: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Add the calendar dimension attributes, using ISO weekday numbering (Monday is 1)."""
    return df.withColumns(
        {
            "year_number": year(date_col),
            "month_number": month(date_col),
            "month_name": monthname(date_col),
            "day_of_week_number": weekday(date_col) + 1,
            "day_of_week_name": dayname(date_col),
            "quarter_number": quarter(date_col),
            "weekend_flag": weekend_flag(date_col),
            "season_weather": season(date_col),
            "year_month": date_format(date_col, "yyyy-MM"),
        }
    )


def date_dimension(
    spark: SparkSession, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY
) -> DataFrame:
    """Build the calendar dimension with one row per day from ``start`` to ``end``, inclusive."""
    return add_calendar_columns(date_series(spark, start, (end - start).days + 1))
