"""Airport traffic forecasting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from skyledger.operators.execution import materialize
from skyledger.operators.features import filter_not_null
from skyledger.sources.tables import read_flights

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.85

# Weight of the same-weekday mean in the forecast; the remainder goes to the overall daily mean.
WEEKDAY_WEIGHT = 0.5


def airport_departure_forecast(
    spark: SparkSession,
    data_dir: str,
    history_end: dt.date = dt.date(2022, 12, 3),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily departures per airport, alongside actuals and a weekly seasonal naive baseline.

    The forecast is an exponentially weighted mean over the weeks since the airport's first flight. It is computed
    as a weighted sum, so days without flights need no rows and no time series has to be collected on one node.
    """
    daily_counts = materialize(
        filter_not_null(read_flights(spark, data_dir), "origin", "flightdate")
        .groupBy("origin_code", datediff("flightdate", lit(history_end)).alias("day"))
        .agg(count("*").alias("departures"))
    )
    weekday = pmod("day", 7).alias("weekday")
    weeks_ago = floor(-col("day") / 7)
    weekday_stats = (
        daily_counts.filter("day <= 0")
        .groupBy("origin_code", weekday)
        .agg(
            F.sum(col("departures") * F.pow(WEEKLY_DECAY, weeks_ago)).alias("weighted"),
            F.sum(when(weeks_ago == 0, col("departures"))).alias("naive_departures"),
            F.max(weeks_ago + 1).alias("weeks"),
        )
    )
    airport_stats = weekday_stats.groupBy("origin_code").agg(
        (F.sum("weighted") / 7).alias("any_day"),
        ((1 - F.pow(WEEKLY_DECAY, F.max("weeks"))) / (1 - WEEKLY_DECAY)).alias(
            "total_weight"
        ),
    )
    blended_sum = WEEKDAY_WEIGHT * col("weighted") + (1 - WEEKDAY_WEIGHT) * col(
        "any_day"
    )
    return (
        airport_stats.withColumn("day", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("weekday", weekday)
        .join(weekday_stats, ["origin_code", "weekday"], "left")
        .join(daily_counts.filter("day > 0"), ["origin_code", "day"], "left")
        .fillna(0)
        .select(
            "origin_code",
            date_add(lit(history_end), "day").alias("forecast_date"),
            col("departures").alias("actual_departures"),
            "naive_departures",
            (blended_sum / col("total_weight")).alias("forecast_departures"),
        )
    )
