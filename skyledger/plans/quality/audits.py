"""Read-only audits for missing, duplicate and inconsistent data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    least,
    pmod,
    trim,
    upper,
    when,
)

from skyledger.functions.clock import MINUTES_PER_DAY, is_valid_clock, valid_minutes
from skyledger.functions.geo import KM_PER_MILE
from skyledger.functions.labels import CANCELLATION_REASONS
from skyledger.functions.measures import (
    sum_columns,
    sum_columns_null_as_zero,
    holds,
    sum_or_zero,
)
from skyledger.operators import quality
from skyledger.operators.airports import DOMESTIC_COUNTRY, add_geography
from skyledger.operators.features import filter_not_null
from skyledger.operators.gold import REPORTED_CAUSES
from skyledger.operators.keys import number_duplicates
from skyledger.operators.profiles import column_profile
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY
from skyledger.sources.tables import read_flights, read_table

MINUTE_TOLERANCE = 0.001


def flight_validity_summary(
    spark: SparkSession, data_dir: str, max_flags: int = 2
) -> DataFrame:
    """Count flights by the number of quality flags raised (out of seven) and whether they are still valid."""
    return quality.validity_summary(
        read_table(spark, data_dir, "flights"), max_flags=max_flags
    )


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that duplicates an earlier row's flight key, with its source delivery."""
    flight_keys = read_table(spark, data_dir, "flights").select(
        *FLIGHT_KEY, *DELIVERY_KEY
    )
    return number_duplicates(flight_keys, start=2).select(
        *FLIGHT_KEY, "row_num", *DELIVERY_KEY, "copies"
    )


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per Bronze column: null count, distinct count, numeric range and maximum string length."""
    profile = column_profile({"flights": read_table(spark, data_dir, "flights")})
    return profile.drop("table_name", "filled_count", "value_sum")


def airline_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each airline with its counts of code spellings, flights, aircraft and origins, and its active date range."""
    distinct_columns = {
        "spellings": "iata_code_reporting_airline",
        "aircraft": "tail_number",
        "origins": "origin_code",
    }
    # Pre-aggregate the flights, because Spark replicates the input rows for each distinct count.
    pre_aggregated = (
        read_flights(spark, data_dir)
        .groupBy("airline_code", *distinct_columns.values())
        .agg(
            count("*").alias("rows"),
            F.min("flightdate").alias("first"),
            F.max("flightdate").alias("last"),
        )
    )
    roster = pre_aggregated.groupBy("airline_code").agg(
        *(
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
        F.sum("rows").alias("flights"),
        F.min("first").alias("first_flightdate"),
        F.max("last").alias("last_flightdate"),
    )
    return roster.select(
        "airline_code",
        "spellings",
        "flights",
        "aircraft",
        "origins",
        "first_flightdate",
        "last_flightdate",
    )


def unmatched_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport codes with no domestic airport match (and so no coordinates in Silver), with the reason."""
    code_counts = (
        read_table(spark, data_dir, "flights")
        .unpivot([], ["origin", "dest"], "side", "code")
        .groupBy("side", "code")
        .agg(count("*").alias("flights"))
        .withColumn("cleaned", upper(trim("code")))
    )
    airport_lookup = (
        read_table(spark, data_dir, "airports")
        .filter("iata != ''")
        .groupBy("iata")
        .agg(bool_or(col("country").eqNullSafe(DOMESTIC_COUNTRY)).alias("is_domestic"))
    )
    reason = (
        when(~holds(col("cleaned") != ""), "missing")
        .when(col("is_domestic"), "spelling")
        .when(~col("is_domestic"), "not_domestic")
        .otherwise("unlisted")
    )
    return (
        code_counts.join(
            airport_lookup.filter("is_domestic"),
            col("code") == col("iata"),
            "left_anti",
        )
        .join(airport_lookup, col("cleaned") == col("iata"), "left")
        .select("side", "code", reason.alias("reason"), "flights")
    )


def _consistency_rules() -> dict[str, Column]:
    """Return a violation predicate per consistency rule; each is null where its inputs are missing."""
    has_valid_times = least(
        *map(is_valid_clock, ("crsdeptime", "deptime", "crsarrtime", "arrtime"))
    )
    departure_diff = (
        valid_minutes("crsdeptime") + col("depdelay") - valid_minutes("deptime")
    )
    wrapped_departure_diff = least(
        pmod(departure_diff, MINUTES_PER_DAY), pmod(-departure_diff, MINUTES_PER_DAY)
    )
    elapsed_diff = col("actualelapsedtime") - sum_columns(
        ["taxiout", "airtime", "taxiin"]
    )
    unattributed_delay = col("arrdelayminutes") - sum_columns_null_as_zero(
        [*REPORTED_CAUSES.values(), "nasdelay"]
    )
    return {
        "bad_clock": ~has_valid_times,
        "departure_mismatch": wrapped_departure_diff > MINUTE_TOLERANCE,
        "elapsed_mismatch": F.abs(elapsed_diff) > MINUTE_TOLERANCE,
        "cause_mismatch": (col("arrdelayminutes") >= 15)
        & (F.abs(unattributed_delay) > MINUTE_TOLERANCE),
        "bad_reason": col("is_cancelled")
        & ~holds(col("cancellationcode").isin(*CANCELLATION_REASONS)),
    }


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with inconsistent times, durations, delay causes or cancellation codes per reporting airline."""
    rules = _consistency_rules()
    return (
        read_flights(spark, data_dir)
        .withColumns(rules)
        .groupBy("reporting_airline")
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in rules),
            count_if(greatest(*rules)).alias("any_issue"),
        )
    )


def route_distance_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Count reported distances per route that are null or outside the relative ``tolerance`` of the great-circle distance."""
    flights = read_table(spark, data_dir, "flights").filter("origin != dest")
    distance_counts = flights.groupBy("origin", "dest", "distance").agg(
        count("*").alias("rows")
    )
    with_geography = add_geography(
        distance_counts, read_table(spark, data_dir, "airports")
    )
    great_circle_km = col("great_circle_km")
    row_count = col("rows")
    is_suspect = (
        F.abs(col("distance") * KM_PER_MILE - great_circle_km)
        > tolerance * great_circle_km
    )
    return (
        filter_not_null(
            with_geography, "origin_lat", "origin_lon", "dest_lat", "dest_lon"
        )
        .withColumnRenamed("haversine_distance_km", "great_circle_km")
        .groupBy("origin", "dest", great_circle_km)
        .agg(
            F.sum(row_count).alias("flights"),
            sum_or_zero(when(isnull("distance"), row_count)).alias("missing_distance"),
            sum_or_zero(when(is_suspect, row_count)).alias("suspect_distance"),
        )
    )
