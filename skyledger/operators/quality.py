"""Data quality flags for flights, and checks that fail a job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from skyledger.functions.measures import sum_columns, holds

# The seven Silver quality flags and the SQL conditions that set them.
QUALITY_RULES = {
    "flightdate_null": "flightdate IS NULL",
    "reporting_airline_null": "reporting_airline IS NULL",
    "origin_null": "origin IS NULL",
    "dest_null": "dest IS NULL",
    "dep_delay_flag": "depdelay IS NULL",
    "same_origin_destination": "origin = dest",
    "is_domestic_flag": "originstate IS NOT NULL AND deststate IS NOT NULL",
}

# The two Silver completeness flags.
NULL_RULES = {"flightnull": "depdelay IS NULL", "originnull": "origin IS NULL"}


class DataCheckError(Exception):
    """Raised when stored data violates a condition that a job guarantees."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with a few sample rows if ``violations`` is not empty."""
    if examples := violations.head(5):
        raise DataCheckError(f"{message}, for example: {examples}")


def _add_flags(df: DataFrame, rules: Mapping[str, str], total_col: str) -> DataFrame:
    flags = {name: holds(expr(rule)).cast("int") for name, rule in rules.items()}
    return df.withColumns({**flags, total_col: sum_columns(flags.values())})


def add_null_flags(df: DataFrame) -> DataFrame:
    """Add the 0/1 completeness flags and their sum ``total_nulls``."""
    return _add_flags(df, NULL_RULES, "total_nulls")


def add_quality_flags(
    df: DataFrame, rules: Mapping[str, str] = QUALITY_RULES
) -> DataFrame:
    """Add a 0/1 column for each SQL condition in ``rules``, and their sum ``total_null_count``."""
    return _add_flags(df, rules, "total_null_count")


def label_validity(df: DataFrame, max_flags: int = 2) -> DataFrame:
    """Add ``is_data_clean``: ``INVALID`` if more than ``max_flags`` flags are set, else ``VALID``."""
    is_invalid = col("total_null_count") > max_flags
    return df.withColumn(
        "is_data_clean", when(is_invalid, "INVALID").otherwise("VALID")
    )


def validity_summary(
    df: DataFrame, rules: Mapping[str, str] = QUALITY_RULES, max_flags: int = 2
) -> DataFrame:
    """Return the row count, per-flag counts and validity label, grouped by the number of flags set."""
    counts = (
        add_quality_flags(df, rules)
        .groupBy("total_null_count")
        .agg(
            count("*").alias("row_count"), *(F.sum(name).alias(name) for name in rules)
        )
    )
    return label_validity(counts, max_flags).select(
        "total_null_count", "is_data_clean", "row_count", *rules
    )
