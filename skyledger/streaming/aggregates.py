"""Streaming aggregations by airline, airport and aircraft.

All state consists of mergeable aggregates. Rows are partially aggregated before the shuffle, and results do not
depend on row order or micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    struct,
    zeroifnull,
)

from skyledger.functions.clock import (
    timeline_minute_to_date,
    hour_of_day,
    minute_of_day,
    to_timeline_minute,
)
from skyledger.functions.dates import year_month_number
from skyledger.functions.measures import round_to_two_decimals
from skyledger.operators.features import (
    IS_DISRUPTION,
    enrich_flights,
    exclude_cancelled,
    filter_not_null,
)
from skyledger.operators.sequences import number_runs
from skyledger.schemas import DELIVERY_KEY, FLIGHT_MONTH_KEY
from skyledger.session import output_folder
from skyledger.sources.tables import stream_table
from skyledger.streaming.sinks import aggregate_stream_to_table, upsert_stream

ALERT_WINDOW_HOURS = 3
REST_MINUTES = 480


def _stream_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = enrich_flights(stream_table(spark, data_dir, "flights"))
    return flights.withColumn(
        "departure", to_timeline_minute("flightdate", "crsdeptime")
    )


def stream_monthly_airline_kpi(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Upsert each airline's monthly KPIs into ``out/monthly_airline_kpi``, including updates to past months."""
    keys = (*FLIGHT_MONTH_KEY, "airline_code")
    monthly_kpis = (
        _stream_flights(spark, data_dir)
        .groupBy(*keys)
        .agg(
            count("*").alias("total_flights"),
            count_if("is_cancelled").alias("cancelled_flights"),
            F.sum("on_time_flight").alias("on_time_flights"),
            round_to_two_decimals(F.sum("distance")).alias("total_distance_travelled"),
            round_to_two_decimals(avg("distance")).alias("avg_distance_travelled"),
        )
    )
    path = f"{output_folder(spark, out)}/monthly_airline_kpi"
    return upsert_stream(monthly_kpis, path, keys, ["flight_year"], every)


def stream_airport_delay_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Alert on each sliding three-hour window in which most of an airport's departures are disrupted.

    The stream stores hourly counts per airport in ``out/airport_hours``, and alerts are derived from adjacent hours
    on read. A batch therefore updates only the months it contains, and late-arriving rows for on-time flights
    can clear an alert automatically.
    """
    departures = filter_not_null(
        _stream_flights(spark, data_dir), "origin_code", "departure"
    ).select(
        "origin_code",
        floor(col("departure") / 60).alias("hour"),
        year_month_number(timeline_minute_to_date("departure")).alias("period"),
        lit(1).cast("bigint").alias("departures"),
        (1 - col("departure_on_time_flight")).cast("bigint").alias("disrupted"),
    )
    combiners = {"departures": F.sum, "disrupted": F.sum}
    window_starts = array(
        *((col("hour") - offset) * 60 for offset in range(ALERT_WINDOW_HOURS))
    )
    return (
        aggregate_stream_to_table(
            departures,
            f"{output_folder(spark, out)}/airport_hours",
            combiners,
            ["period"],
            every,
        )
        .withColumn("start", explode(window_starts))
        .groupBy(
            "origin_code",
            timeline_minute_to_date("start").alias("window_date"),
            hour_of_day("start").alias("window_hour"),
        )
        .agg(*(F.sum(name).alias(name) for name in combiners))
        .filter(IS_DISRUPTION)
    )


def stream_aircraft_last_position(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    every: str | None = None,
    shards: int = 8,
) -> DataFrame:
    """Upsert each aircraft's latest flown leg into ``out/aircraft_positions``.

    A late-arriving older leg never overwrites a newer one. The table has ``shards`` partitions, and the number of
    write tasks for each scales with its size. Do not change ``shards`` when resuming from a checkpoint.
    """
    flights = exclude_cancelled(_stream_flights(spark, data_dir))
    leg = struct(
        "flightdate", "crsdeptime", *DELIVERY_KEY, "destination_code", "arrdelay"
    )
    positions = (
        filter_not_null(flights, "tail_number", "flightdate", "crsdeptime", "dest")
        .groupBy("tail_number")
        .agg(F.max(leg).alias("leg"), count("*").alias("rows_seen"))
        .selectExpr(
            "tail_number",
            "leg.flightdate AS last_flightdate",
            "leg.crsdeptime AS last_crsdeptime",
            "leg.destination_code AS last_airport",
            "leg.arrdelay AS last_arrdelay",
            "rows_seen",
            f"pmod(hash(tail_number), {shards}) AS shard",
        )
    )
    path = f"{output_folder(spark, out)}/aircraft_positions"
    return upsert_stream(positions, path, ["tail_number"], ["shard"], every).drop(
        "shard"
    )


def stream_aircraft_duty_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Sessionize each aircraft's departures, ending a duty session at a gap of eight hours or more.

    Time is bucketed into slots as long as the session gap, so departures in one slot always share a session. The
    stream stores one summary per aircraft and slot in ``out/duty_slots``, and sessions are derived from adjacent
    slots on read. A late row that merges two sessions therefore updates one stored row and needs no retractions.
    """
    slot = floor(col("departure") / REST_MINUTES)
    legs = filter_not_null(
        exclude_cancelled(_stream_flights(spark, data_dir)), "tail_number", "departure"
    ).select(
        "tail_number",
        slot.alias("slot"),
        year_month_number(timeline_minute_to_date(slot * REST_MINUTES)).alias("period"),
        col("departure").alias("first"),
        col("departure").alias("last"),
        lit(1).cast("bigint").alias("legs"),
        zeroifnull("airtime").alias("air_minutes"),
    )
    combiners = {"first": F.min, "last": F.max, "legs": F.sum, "air_minutes": F.sum}
    slot_summaries = aggregate_stream_to_table(
        legs, f"{output_folder(spark, out)}/duty_slots", combiners, ["period"], every
    )
    sessions = number_runs(
        slot_summaries,
        ["tail_number"],
        "slot",
        lambda previous: col("first") - previous("last") < REST_MINUTES,
    )
    return (
        sessions.groupBy("tail_number", "run")
        .agg(
            timeline_minute_to_date(F.min("first")).alias("start_date"),
            minute_of_day(F.min("first")).alias("start_minute"),
            (F.max("last") - F.min("first")).alias("span_minutes"),
            F.sum("legs").alias("legs"),
            F.sum("air_minutes").alias("air_minutes"),
        )
        .drop("run")
    )
