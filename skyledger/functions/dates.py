"""Column expressions that derive calendar attributes from a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, weekday

from skyledger.functions import ColumnOrName
from skyledger.functions.labels import lookup_label

# Months in each reporting season.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4),
    "Summer": (5, 6, 7),
    "Monsoon": (8, 9, 10, 11),
}


def weekend_flag(date: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date) >= 5


def season(date: ColumnOrName) -> Column:
    """Return the reporting season for a date."""
    return lookup_label(
        F.month(date),
        {month: name for name, months in SEASON_MONTHS.items() for month in months},
    )


def year_month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Format the unpadded month label used in Gold tables, such as ``2021-1``. Empty if both inputs are null."""
    return concat_ws("-", year, month)


def year_month_number(date: ColumnOrName) -> Column:
    """Convert a date to a sortable YYYYMM integer, such as 202101."""
    return F.year(date) * 100 + F.month(date)
