"""Reports that track individual aircraft by tail number."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    min_by,
    struct,
    when,
)

from skyledger.functions.clock import minute_of_day, valid_minutes
from skyledger.functions.measures import holds, sum_or_zero
from skyledger.operators.features import exclude_cancelled, filter_not_null
from skyledger.operators.scd2 import scd2_history
from skyledger.operators.sequences import number_runs
from skyledger.schemas import DELIVERY_KEY, FLIGHT_MONTH_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights

AIRCRAFT_DAY_KEY = ("tail_number", "flightdate")
LEG_KEY = (*AIRCRAFT_DAY_KEY, "crsdeptime")


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround times per airport, and count breaks where the next leg's origin does not match the arrival airport.

    Legs are deduplicated by aircraft, date and scheduled departure, keeping the latest delivery.
    """
    legs = (
        filter_not_null(exclude_cancelled(read_flights(spark, data_dir)), *LEG_KEY)
        .groupBy(*LEG_KEY)
        .agg(
            F.max(struct(*DELIVERY_KEY, "deptime", "arrtime", *ROUTE_KEY)).alias("leg")
        )
        .withColumn(
            "next",
            lead("leg").over(
                Window.partitionBy(*AIRCRAFT_DAY_KEY).orderBy("crsdeptime")
            ),
        )
    )
    is_turnaround = holds(col("leg.destination_code") == col("next.origin_code"))
    ground_minutes = when(
        is_turnaround,
        minute_of_day(valid_minutes("next.deptime") - valid_minutes("leg.arrtime")),
    )
    return (
        legs.filter("next IS NOT NULL AND leg.destination_code IS NOT NULL")
        .groupBy(col("leg.destination_code").alias("airport_code"))
        .agg(
            count_if(is_turnaround).alias("turns"),
            count_if(~is_turnaround).alias("breaks"),
            count(ground_minutes).alias("timed_turns"),
            avg(ground_minutes).alias("avg_ground_minutes"),
            F.min(ground_minutes).alias("min_ground_minutes"),
        )
    )


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chain of late-aircraft delays to its root leg, per aircraft and day."""
    legs = (
        filter_not_null(exclude_cancelled(read_flights(spark, data_dir)), *LEG_KEY)
        .groupBy(*LEG_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("arrdelayminutes", "lateaircraftdelay", "origin_code")
            )
        )
    )
    is_root = col("starts_run")
    root_columns = {
        "root_crsdeptime": "crsdeptime",
        "root_origin": "origin_code",
        "root_delay": "arrdelayminutes",
    }
    return (
        number_runs(
            legs, AIRCRAFT_DAY_KEY, "crsdeptime", lambda _: col("lateaircraftdelay") > 0
        )
        .groupBy(*AIRCRAFT_DAY_KEY, "run")
        .agg(
            *(
                F.max(when(is_root, col(column))).alias(name)
                for name, column in root_columns.items()
            ),
            count_if(~is_root).alias("later_legs"),
            F.sum(when(~is_root, col("lateaircraftdelay"))).alias("inherited_minutes"),
        )
        .filter("later_legs > 0")
        .drop("run")
    )


def aircraft_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each aircraft's operator, defined as the airline that flew it most each day."""
    daily_operators = (
        filter_not_null(
            read_flights(spark, data_dir), *AIRCRAFT_DAY_KEY, "airline_code"
        )
        .groupBy(*AIRCRAFT_DAY_KEY, "airline_code")
        .count()
        # Repartition by aircraft so the daily aggregation and the SCD2 history share one shuffle.
        .repartition("tail_number")
        .groupBy(*AIRCRAFT_DAY_KEY)
        .agg(
            min_by("airline_code", struct(-col("count"), "airline_code")).alias(
                "airline_code"
            )
        )
    )
    return scd2_history(
        daily_operators, "tail_number", ["airline_code"], "flightdate"
    ).selectExpr(
        "tail_number",
        "airline_code",
        "effective_start_date AS first_day",
        "last_seen AS last_day",
        "effective_end_date",
        "observations AS active_days",
    )


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active fleet size and utilization per airline and month.

    Each aircraft-month is reduced to one row with a bitmask of days flown, from which all distinct counts are derived.
    """
    group_keys = (*FLIGHT_MONTH_KEY, "airline_code")
    aircraft_days = F.sum(bit_count("days_flown"))
    daily_aircraft_counts = (
        expr(f"sum(bit_get(days_flown, {day}))") for day in range(1, 32)
    )
    return (
        filter_not_null(
            exclude_cancelled(read_flights(spark, data_dir)),
            *AIRCRAFT_DAY_KEY,
            "airline_code",
        )
        .groupBy(*group_keys, "tail_number")
        .agg(
            expr("bit_or(shiftleft(1L, day(flightdate)))").alias("days_flown"),
            count("*").alias("legs"),
            F.sum("airtime").alias("air_minutes"),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("aircraft"),
            aircraft_days.alias("aircraft_days"),
            (F.sum("legs") / aircraft_days).alias("legs_per_day"),
            (sum_or_zero("air_minutes") / 60 / aircraft_days).alias(
                "air_hours_per_day"
            ),
            greatest(*daily_aircraft_counts).alias("peak_aircraft"),
        )
    )
