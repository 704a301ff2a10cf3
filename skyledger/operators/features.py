"""Row-level flight features: derived Silver columns and the filters built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    expr,
    month,
    quarter,
    upper,
    when,
)

from skyledger.functions.clock import (
    hhmm_to_clock,
    hhmm_to_minutes,
    hhmm_to_minutes_safe,
)
from skyledger.functions.labels import (
    CANCELLATION_REASONS,
    delay_category,
    lookup_label,
)
from skyledger.functions.measures import holds

# Standardized (upper-cased) Silver code columns, mapped to their Bronze source columns.
STANDARD_CODES = {
    "airline_code": "iata_code_reporting_airline",
    "origin_code": "origin",
    "destination_code": "dest",
}

# Silver status flags, mapped to their SQL predicates.
STATUS_RULES = {
    "is_cancelled": "cancelled = 1",
    "is_diverted": "diverted = 1",
    "is_departure_delayed": "depdel15 = 1",
    "is_arrival_delayed": "arrivaldelaygroups > 0",
}

# The 0/1 on-time flags aggregated in Gold tables and reports.
ON_TIME_RULES = {
    "on_time_flight": "NOT (is_cancelled OR is_arrival_delayed)",
    "departure_on_time_flight": "NOT (is_cancelled OR is_departure_delayed)",
}

# An airport is disrupted when at least this many departures, and more than half of all, are cancelled or delayed.
MIN_DISRUPTED = 2
IS_DISRUPTION = f"disrupted >= {MIN_DISRUPTED} AND 2 * disrupted > departures"

_DATE_PARTS = {
    "flight_year": F.year,
    "flight_month": month,
    "flight_quarter": quarter,
    "day_of_week": dayofweek,
}

_TIME_CONVERTERS = {
    "time_std": hhmm_to_clock,
    "minutes": hhmm_to_minutes,
    "minutes_safe": hhmm_to_minutes_safe,
}


def add_standard_codes(df: DataFrame) -> DataFrame:
    """Add upper-cased airline and airport codes. Whitespace is preserved so audits can still detect it."""
    return df.withColumns(
        {name: upper(source) for name, source in STANDARD_CODES.items()}
    )


def add_date_parts(df: DataFrame) -> DataFrame:
    """Add the year, month, quarter and weekday (Sunday is 1) derived from ``flightdate``."""
    return df.withColumns(
        {name: extract("flightdate") for name, extract in _DATE_PARTS.items()}
    )


def add_status_flags(df: DataFrame) -> DataFrame:
    """Add the four boolean status flags. Null inputs evaluate to false."""
    return df.withColumns(
        {name: holds(expr(rule)) for name, rule in STATUS_RULES.items()}
    )


def add_on_time_flags(silver: DataFrame) -> DataFrame:
    """Add 0/1 on-time flags for arrival and departure. A diverted flight without arrival data counts as on time."""
    return silver.withColumns(
        {name: expr(rule).cast("int") for name, rule in ON_TIME_RULES.items()}
    )


def add_clock_columns(df: DataFrame) -> DataFrame:
    """Add the scheduled departure and arrival times as ``HH:MM`` strings and as minutes after midnight."""
    return df.withColumns(
        {
            f"crs_{event}_{suffix}": convert(f"crs{event}time")
            for suffix, convert in _TIME_CONVERTERS.items()
            for event in ("dep", "arr")
        }
    )


def add_delay_bucket(df: DataFrame, minutes: str = "arrdelayminutes") -> DataFrame:
    """Add the arrival delay category; cancellation takes precedence over any delay.

    The feed floors ``arrdelayminutes`` at 0. Pass ``minutes="arrdelay"`` to identify early arrivals.
    """
    bucket = when(expr(STATUS_RULES["is_cancelled"]), "Cancelled").otherwise(
        delay_category(minutes)
    )
    return df.withColumn("arrival_delay_category_bucket", bucket)


def add_cancellation_reason(df: DataFrame) -> DataFrame:
    """Add the label for the cancellation code, or null if the code has no exact match."""
    return df.withColumn(
        "cancellation_reason", lookup_label("cancellationcode", CANCELLATION_REASONS)
    )


def enrich_flights(bronze: DataFrame) -> DataFrame:
    """Enrich Bronze with the standardized codes, date parts, status flags and on-time flags used by most reports."""
    return add_on_time_flags(
        add_status_flags(add_date_parts(add_standard_codes(bronze)))
    )


def disruption_counts() -> tuple[Column, Column]:
    """Return the aggregates used by ``IS_DISRUPTION``: ``departures`` and ``disrupted`` (cancelled or delayed)."""
    return count("*").alias("departures"), F.sum(
        1 - col("departure_on_time_flight")
    ).alias("disrupted")


def filter_year(df: DataFrame, year: int) -> DataFrame:
    """Filter to one delivery year. On a partitioned table, the other partitions are pruned."""
    return df.filter(col("year") == year)


def exclude_cancelled(silver: DataFrame) -> DataFrame:
    """Keep the flights that were not cancelled."""
    return silver.filter("NOT is_cancelled")


def filter_late_arrivals(silver: DataFrame) -> DataFrame:
    """Keep non-cancelled flights with any arrival delay, including delays under 15 minutes."""
    return exclude_cancelled(silver).filter("arrdelayminutes > 0")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
