"""Reports on concurrent traffic: flights in progress, departure peaks, taxi queues and connections.

Each report could be written as a range self-join on flights. Instead, flights are aggregated into event counts
per timestamp, and a cumulative sum over time gives the same results without generating flight pairs.
"""

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    nullif,
    sequence,
    struct,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from skyledger.functions import string_array_literal
from skyledger.functions.clock import (
    MINUTES_PER_DAY,
    timeline_minute_to_date,
    hour_of_day,
    minute_of_day,
    to_timeline_minute,
)
from skyledger.functions.measures import is_finite, sum_or_zero
from skyledger.operators.airports import get_domestic_airports, join_origin_airport
from skyledger.operators.execution import broadcast_if_small
from skyledger.operators.features import filter_not_null
from skyledger.operators.sequences import compute_occupancy
from skyledger.schemas import FLIGHT_MONTH_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights, read_table

PEAK_MINUTES = 60

# The first timeline minute that overflows the date type.
MAX_TIMELINE_MINUTE = 2**31 * MINUTES_PER_DAY

# A connection needs a scheduled layover in this range, and is missed if less than MIN_TRANSFER minutes remain.
MIN_LAYOVER = 45
MAX_LAYOVER = 180
MIN_TRANSFER = 30
TRANSFER_WINDOW_MINUTES = MAX_LAYOVER - MIN_LAYOVER + 1

# Time zones can put local arrival time up to this many minutes before departure; more implies an overnight flight.
MAX_CLOCK_SETBACK = 240


def _read_scheduled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights with an origin and a valid schedule, adding ``departure`` as a local timeline minute."""
    flights = filter_not_null(
        read_flights(spark, data_dir), "origin", "flightdate", "crsdeptime"
    )
    return filter_not_null(
        flights.withColumn("departure", to_timeline_minute("flightdate", "crsdeptime")),
        "departure",
    )


def _day_index(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _get_airport_timezones(airports: DataFrame) -> DataFrame:
    """Return ``iata`` and ``tz`` for domestic airports with an IANA time zone that Spark supports."""
    iana_names = string_array_literal(sorted(zoneinfo.available_timezones()))
    timezones = (
        get_domestic_airports(airports)
        .select("iata", "tz")
        .filter(array_contains(iana_names, col("tz")))
    )
    return broadcast_if_small(
        timezones.filter("try_make_timestamp(2000, 1, 1, 0, 0, 0, tz) IS NOT NULL")
    )


def utc_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local schedules to UTC and count departures, arrivals and flights in progress per hour.

    Arrivals beyond the supported date range are grouped into a final row with a null date and hour.
    """
    timezones = _get_airport_timezones(read_table(spark, data_dir, "airports"))
    departure_utc = to_utc_timestamp(
        timestamp_seconds(col("departure") * 60), col("tz")
    )
    flights = _read_scheduled_departures(spark, data_dir).filter(
        (col("crselapsedtime") > 0) & is_finite("crselapsedtime")
    )
    hourly = (
        join_origin_airport(flights, timezones)
        .withColumn("leaves", unix_seconds(departure_utc) / 60)
        .selectExpr(
            "stack(2, leaves, 1, 0, leaves + crselapsedtime, 0, 1) AS (minute, departures, arrivals)"
        )
        .groupBy(
            (floor(least("minute", lit(MAX_TIMELINE_MINUTE)) / 60) * 60).alias("start")
        )
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    hour_start = nullif("start", lit(MAX_TIMELINE_MINUTE))
    return compute_occupancy(
        hourly, [], "start", "departures", "arrivals", block_width=365 * MINUTES_PER_DAY
    ).select(
        timeline_minute_to_date(hour_start).alias("utc_date"),
        hour_of_day(hour_start).alias("utc_hour"),
        "departures",
        "arrivals",
        col("present").alias("under_way"),
    )


def airport_peak_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute sliding window with the most scheduled departures for each airport and month.

    Windows are partitioned by day. A departure just after midnight is replicated to the previous day, whose
    last windows include it, and a departure at 2400 is replicated to the next day.
    """
    minute = col("departure")
    sliding_window = (
        Window.partitionBy("origin_code", "day")
        .orderBy(minute)
        .rangeBetween(0, PEAK_MINUTES - 1)
    )
    peak_start = max_by(minute, struct("held", -minute))
    return (
        _read_scheduled_departures(spark, data_dir)
        .groupBy("origin_code", *FLIGHT_MONTH_KEY, "flightdate", minute)
        .count()
        .withColumn(
            "day",
            explode(sequence(_day_index(minute - PEAK_MINUTES), _day_index(minute))),
        )
        .withColumn("held", F.sum("count").over(sliding_window))
        .filter(col("day") == unix_date("flightdate"))
        .groupBy("origin_code", *FLIGHT_MONTH_KEY)
        .agg(
            F.max("held").alias("peak_departures"),
            timeline_minute_to_date(peak_start).alias("peak_date"),
            minute_of_day(peak_start).alias("peak_minute"),
        )
    )


def taxi_queue_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average taxi-out time by airport and number of aircraft already taxiing at gate departure."""
    events = (
        _read_scheduled_departures(spark, data_dir)
        .filter((col("taxiout") > 0) & is_finite("depdelay", "taxiout"))
        .withColumn("off_gate", col("departure") + col("depdelay"))
        .selectExpr(
            "origin_code",
            "stack(2, off_gate, 1, 0, taxiout, off_gate + taxiout, 0, 1, 0d) "
            "AS (instant, joining, taking_off, taxi_minutes)",
        )
    )
    return (
        compute_occupancy(
            events,
            ["origin_code"],
            "instant",
            "joining",
            "taking_off",
            block_width=7 * MINUTES_PER_DAY,
        )
        .filter("joining > 0")
        .groupBy("origin_code", (col("present") - col("joining")).alias("queue_length"))
        .agg(
            F.sum("joining").alias("flights"),
            (F.sum("taxi_minutes") / F.sum("joining")).alias("avg_taxi_minutes"),
        )
    )


def _add_transfer_windows(legs: DataFrame) -> DataFrame:
    """Add each arrival's transfer window bounds (``opens``, ``ends``) and earliest feasible connection (``mended``).

    A ``late`` arrival misses connections departing before ``mended``; a cancelled or diverted one misses them all.
    """
    same_day = col("same_day_arrival")
    arrival = col("arrival")
    is_overnight = same_day < col("departure") - MAX_CLOCK_SETBACK
    delay = when(expr("is_cancelled OR is_diverted"), float("inf")).otherwise(
        zeroifnull("arrdelay")
    )
    ready_offset = ceil(
        least(greatest(delay + MIN_TRANSFER, lit(MIN_LAYOVER)), lit(MAX_LAYOVER + 1))
    )
    return (
        legs.withColumn(
            "arrival",
            when(is_overnight, same_day + MINUTES_PER_DAY).otherwise(same_day),
        )
        .withColumns(
            {
                "opens": arrival + MIN_LAYOVER,
                "mended": arrival + ready_offset,
                "ends": arrival + MAX_LAYOVER,
            }
        )
        .withColumn("late", expr("int(mended > opens)"))
    )


def _build_hub_events(transfer_windows: DataFrame) -> DataFrame:
    """Expand flights into departure, window-open and missed-connection events by day and minute.

    ``leaving`` marks a departure and ``feeding`` the start of a transfer window. ``failing`` is +1 when an arrival
    starts missing connections and -1 when it stops. Arrival events are replicated to every day that the transfer
    window overlaps, with ``minute`` relative to the start of that day.
    """
    stack_expr = """stack(3,
        origin_code, destination_code, departure, 1, 0, 0, departure, departure,
        destination_code, origin_code, opens, 0, 1, late, opens, ends,
        destination_code, origin_code, mended, 0, 0, -late, opens, ends
    ) AS (airport_code, far_end, minute, leaving, feeding, failing, since, through)"""
    return (
        transfer_windows.selectExpr("airline_code", stack_expr)
        .filter("leaving != 0 OR feeding != 0 OR failing != 0")
        .withColumn(
            "day",
            explode(sequence(_day_index(col("since")), _day_index(col("through")))),
        )
        .withColumn("minute", col("minute") - col("day") * MINUTES_PER_DAY)
    )


def _add_open_window_counts(events: DataFrame, name: str, *keys: str) -> DataFrame:
    """Add counts of open (``<name>_open``) and missed (``<name>_failing``) transfer windows per key and minute.

    Windows have a fixed length, so no close event is needed: each closes ``TRANSFER_WINDOW_MINUTES`` after opening.
    """
    timeline = Window.partitionBy(*keys).orderBy("minute")

    def running_sum(delta_col: str, offset: int = Window.currentRow) -> Column:
        return zeroifnull(
            F.sum(delta_col).over(
                timeline.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    open_count = running_sum("feeding") - running_sum(
        "feeding", -TRANSFER_WINDOW_MINUTES
    )
    return events.withColumns(
        {f"{name}_open": open_count, f"{name}_failing": running_sum("failing")}
    )


def hub_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections for each airline and airport.

    A departure connects with every arrival whose transfer window is open at that minute, excluding arrivals
    from its own destination. Both counts are running sums partitioned by airline, airport and day.
    """
    legs = filter_not_null(
        _read_scheduled_departures(spark, data_dir), "airline_code", *ROUTE_KEY
    )
    legs = filter_not_null(
        legs.withColumn(
            "same_day_arrival", to_timeline_minute("flightdate", "crsarrtime")
        ),
        "same_day_arrival",
    )

    hub_day_key = ("airport_code", "airline_code", "day")

    def count_connections(state: str) -> Column:
        return col("leaving") * (col(f"all_{state}") - col(f"far_end_{state}"))

    return (
        _build_hub_events(_add_transfer_windows(legs))
        .groupBy("far_end", *hub_day_key, "minute")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("feeding", "failing", "leaving")
            )
        )
        .transform(_add_open_window_counts, "all", *hub_day_key)
        .transform(_add_open_window_counts, "far_end", *hub_day_key, "far_end")
        .groupBy("airport_code", "airline_code")
        .agg(
            F.sum(count_connections("open")).alias("connections"),
            F.sum(count_connections("failing")).alias("broken_connections"),
        )
        .filter("connections > 0")
    )
