"""Column expressions for numeric HHMM clock times and timeline minutes.

A timeline minute is the number of minutes since 1970-01-01 00:00 local time. As a plain integer, it is
independent of the session time zone and ignores daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    unix_date,
    when,
)

from skyledger.functions import ColumnOrName, as_column

MINUTES_PER_DAY = 1440
END_OF_DAY = 2400


def is_valid_clock(clock: ColumnOrName) -> Column:
    """Check that an HHMM value is between 0 and 2400 with minutes below 60. Null input returns null."""
    clock = as_column(clock)
    return clock.between(0, END_OF_DAY) & (clock % 100 < 60)


def hhmm_to_clock(clock: ColumnOrName) -> Column:
    """Format HHMM as ``HH:MM``: 905 becomes ``09:05`` and 2400 becomes ``24:00``. Null input returns null."""
    digits = as_column(clock).cast("string")
    width = greatest(length(digits), lit(4))
    return overlay(lpad(digits, width, "0"), lit(":"), width - 1, 0)


def hhmm_to_minutes(clock: ColumnOrName) -> Column:
    """Convert HHMM to minutes after midnight without validation; 2400 becomes 1440."""
    clock = as_column(clock)
    return 60 * floor(clock / 100) + clock % 100


def hhmm_to_minutes_safe(clock: ColumnOrName) -> Column:
    """Convert HHMM to minutes after midnight, treating 2400 as minute 0."""
    clock = as_column(clock)
    return when(clock == END_OF_DAY, 0).otherwise(hhmm_to_minutes(clock))


def valid_minutes(clock: ColumnOrName) -> Column:
    """Convert HHMM to minutes after midnight (0 to 1440), returning null for invalid values."""
    return when(is_valid_clock(clock), hhmm_to_minutes(clock))


def to_timeline_minute(date: ColumnOrName, clock: ColumnOrName) -> Column:
    """Convert a date and HHMM time to a timeline minute, or null if either is invalid. 2400 means end of day."""
    return unix_date(date).cast("bigint") * MINUTES_PER_DAY + valid_minutes(clock)


def timeline_minute_to_date(minute: ColumnOrName) -> Column:
    """Convert a timeline minute to a date."""
    return date_from_unix_date(floor(as_column(minute) / MINUTES_PER_DAY).cast("int"))


def minute_of_day(minute: ColumnOrName) -> Column:
    """Extract the minute of the day (0 to 1439) from a timeline minute."""
    return pmod(as_column(minute), MINUTES_PER_DAY).cast("int")


def hour_of_day(minute: ColumnOrName) -> Column:
    """Extract the hour of the day (0 to 23) from a timeline minute."""
    return floor(minute_of_day(minute) / 60).cast("int")
