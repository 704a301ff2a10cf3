"""Airport-level reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    upper,
    xxhash64,
)

from skyledger.functions.clock import hour_of_day, is_valid_clock, valid_minutes
from skyledger.functions.measures import is_finite, sum_or_zero
from skyledger.operators.airports import get_domestic_airports
from skyledger.operators.execution import materialize
from skyledger.operators.features import (
    IS_DISRUPTION,
    disruption_counts,
    filter_not_null,
)
from skyledger.operators.gold import QUANTILE_ACCURACY, null_if_cancelled
from skyledger.operators.nearest import nearest_neighbours
from skyledger.operators.sequences import number_runs
from skyledger.schemas import DIVERSION_SLOTS, FLIGHT_MONTH_KEY
from skyledger.session import output_folder
from skyledger.sources.layers import write_layer
from skyledger.sources.tables import read_flights, read_table

# Each aircraft HyperLogLog sketch has at most 2 ** 14 registers, giving a standard error of about 0.8%.
SKETCH_BITS = 14


def _read_departures(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    return filter_not_null(
        read_flights(spark, data_dir), "origin", "flightdate", *required_columns
    )


def departure_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departure delays by airport, day of week and scheduled hour."""
    departure_hour = hour_of_day(valid_minutes("crsdeptime")).alias("departure_hour")
    return (
        _read_departures(spark, data_dir)
        .filter(is_valid_clock("crsdeptime"))
        .groupBy("origin_code", "day_of_week", departure_hour)
        .agg(
            count("*").alias("departures"),
            F.sum("departure_on_time_flight").alias("on_time_departures"),
            avg(null_if_cancelled("depdelayminutes")).alias("avg_departure_delay"),
        )
    )


def state_airport_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure metrics per airport, with subtotals per state and year and a grand total."""
    group_keys = ("flight_year", "state", "origin_code")
    # Pre-aggregate by airport and aircraft, because a rollup replicates its input once per level.
    per_aircraft = (
        read_flights(spark, data_dir)
        .withColumnRenamed("originstate", "state")
        .groupBy(*group_keys, "tail_number")
        .agg(
            count("*").alias("rows"),
            count_if("is_cancelled").alias("cancelled"),
            F.sum("departure_on_time_flight").alias("on_time"),
        )
    )
    metrics = {
        "departures": F.sum("rows"),
        "cancelled_departures": F.sum("cancelled"),
        "aircraft": count_distinct("tail_number"),
        "on_time_share": F.sum("on_time") / F.sum("rows"),
    }
    level = get(lit(["airport", "state", "year", "total"]), bit_count(grouping_id()))
    return (
        per_aircraft.rollup(*group_keys)
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *group_keys, *metrics)
    )


def airport_rolling_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's rolling on-time departure share over the 28 calendar days ending on each day with flights."""
    rolling_window = (
        Window.partitionBy("origin_code")
        .orderBy(unix_date("flightdate"))
        .rangeBetween(-27, 0)
    )
    rolling_departures = F.sum("departures").over(rolling_window)
    rolling_on_time = F.sum("on_time").over(rolling_window)
    return (
        _read_departures(spark, data_dir)
        .groupBy("origin_code", "flightdate")
        .agg(
            count("*").alias("departures"),
            F.sum("departure_on_time_flight").alias("on_time"),
        )
        .withColumns(
            {
                "departures_28d": rolling_departures,
                "on_time_share_28d": rolling_on_time / rolling_departures,
            }
        )
        .drop("on_time")
    )


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive days on which most of an airport's departures were cancelled or delayed."""
    disrupted_days = (
        _read_departures(spark, data_dir)
        .groupBy("origin_code", "flightdate")
        .agg(*disruption_counts(), sum_or_zero("weatherdelay").alias("weather_minutes"))
        .filter(IS_DISRUPTION)
    )
    episodes = number_runs(
        disrupted_days,
        ["origin_code"],
        "flightdate",
        lambda previous: datediff("flightdate", previous("flightdate")) == 1,
    )
    return (
        episodes.groupBy("origin_code", "run")
        .agg(
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
            count("*").cast("int").alias("days"),
            *(
                F.sum(name).alias(name)
                for name in ("departures", "disrupted", "weather_minutes")
            ),
        )
        .drop("run")
    )


def diversion_airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize diversion landings and ground time by scheduled destination and diversion airport."""
    stack_args = ", ".join(
        f"{n}, div{n}airport, div{n}wheelsoff, div{n}totalgtime"
        for n in DIVERSION_SLOTS
    )
    return (
        read_flights(spark, data_dir)
        .filter(" OR ".join(f"div{n}airport IS NOT NULL" for n in DIVERSION_SLOTS))
        .selectExpr(
            "destination_code",
            f"stack({len(DIVERSION_SLOTS)}, {stack_args}) AS (slot, airport, takeoff, minutes)",
        )
        .filter("airport IS NOT NULL")
        .groupBy("destination_code", upper("airport").alias("diversion_code"))
        .agg(
            count("*").alias("landings"),
            count_if(col("slot") == 1).alias("first_landings"),
            count("takeoff").alias("continued"),
            avg("minutes").alias("avg_ground_minutes"),
        )
    )


def nearest_alternate_airports(
    spark: SparkSession, data_dir: str, alternates: int = 3
) -> DataFrame:
    """Find each destination's nearest domestic alternate airports for diversions, with their arrival counts."""
    arrival_counts = (
        read_flights(spark, data_dir)
        .groupBy(col("destination_code").alias("id"))
        .agg(count("*").alias("alternate_arrivals"))
    )
    airports = materialize(
        get_domestic_airports(read_table(spark, data_dir, "airports"))
        .filter(is_finite("lat", "lon"))
        .selectExpr("iata AS id", "lat", "lon")
        .join(arrival_counts, "id", "left")
        .fillna({"alternate_arrivals": 0})
    )
    return (
        nearest_neighbours(
            airports.filter("alternate_arrivals > 0"), airports, alternates
        )
        .join(airports.selectExpr("id AS neighbour", "alternate_arrivals"), "neighbour")
        .selectExpr(
            "id AS destination_code",
            "position",
            "neighbour AS alternate_code",
            "distance_km",
            "alternate_arrivals",
        )
    )


def airport_delay_quantiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate p50, p90 and p99 departure delay per airport and year, using one quantile sketch per group."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "depdelay", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _read_departures(spark, data_dir, "depdelay")
        .groupBy("flight_year", "origin_code")
        .agg(
            count("*").alias("measured_flights"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def distinct_aircraft_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct aircraft count at each airport per month, per year and overall.

    One HyperLogLog sketch per airport and month is written to ``out/aircraft_sketches``. Longer periods are
    computed by merging the stored sketches, without rescanning the flights.
    """
    # The sketch ignores empty strings, so hash first to count an empty tail number like any other value.
    sketch = hll_sketch_agg(xxhash64("tail_number"), SKETCH_BITS)
    monthly_sketches = (
        _read_departures(spark, data_dir, "tail_number")
        .groupBy("origin_code", *FLIGHT_MONTH_KEY)
        .agg(count("*").alias("departures"), sketch.alias("sketch"))
    )
    stored_sketches = write_layer(
        monthly_sketches, f"{output_folder(spark, out)}/aircraft_sketches"
    )
    group_keys = ["origin_code", *FLIGHT_MONTH_KEY]
    return (
        stored_sketches.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            get(lit(["month", "year", "all"]), bit_count(grouping_id())).alias("level"),
            F.sum("departures").alias("departures"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft"),
        )
        .select("level", *group_keys, "departures", "aircraft")
    )
