"""Airport reference data: deduplication, lookup joins for flights, and upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnull, struct, when

from skyledger.functions.geo import great_circle_km
from skyledger.operators.execution import broadcast_if_small
from skyledger.operators.features import filter_not_null
from skyledger.operators.keys import first_per_key
from skyledger.schemas import AIRPORTS

DOMESTIC_COUNTRY = "US"

# Columns that airport lookups add to Silver and to the Gold airport table, respectively.
COORDINATE_COLUMNS = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
LOCATION_COLUMNS = ("name", "city", "state", "lon", "lat")


def filter_country(airports: DataFrame, country: str = DOMESTIC_COUNTRY) -> DataFrame:
    """Filter airports by an exact match on the country code."""
    return airports.filter(col("country") == country)


def _deduplicate_by_key(airports: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null key, ordered by all columns ascending with nulls last."""
    return first_per_key(
        filter_not_null(airports, key),
        [key],
        [asc_nulls_last(name) for name in AIRPORTS.names],
    )


def get_domestic_airports(
    airports: DataFrame, country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Return one domestic airport per non-empty IATA code, so joins cannot duplicate flights."""
    return _deduplicate_by_key(
        filter_country(airports, country).filter("iata != ''"), "iata"
    )


def build_airport_lookup(airports: DataFrame, *columns: str) -> DataFrame:
    """Build a domestic airport lookup with ``iata`` and the given columns, broadcast if small enough."""
    return broadcast_if_small(get_domestic_airports(airports).select("iata", *columns))


def _add_coords(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    coords = lookup.selectExpr(
        "iata AS _iata", f"lat AS {join_key}_lat", f"lon AS {join_key}_lon"
    )
    return df.join(coords, col(join_key) == col("_iata"), "left").drop("_iata")


def add_origin_coords(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``origin_lat`` and ``origin_lon`` from a ``build_airport_lookup`` result, matching the code exactly."""
    return _add_coords(df, lookup, "origin")


def add_dest_coords(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``dest_lat`` and ``dest_lon`` from a ``build_airport_lookup`` result, matching the code exactly."""
    return _add_coords(df, lookup, "dest")


def add_geography(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add both airports' coordinates and ``haversine_distance_km``; null where an airport is not found."""
    lookup = build_airport_lookup(airports, "lat", "lon")
    return add_dest_coords(add_origin_coords(df, lookup), lookup).withColumn(
        "haversine_distance_km",
        great_circle_km("origin_lat", "origin_lon", "dest_lat", "dest_lon"),
    )


def join_origin_airport(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join a lookup with unique ``iata`` codes on ``origin_code``, dropping unmatched rows."""
    return df.join(lookup.withColumnRenamed("iata", "origin_code"), "origin_code")


def upsert_airports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert airports by ``code``, returning one row per airport with its merge ``action``.

    Incoming rows replace existing rows entirely, even with nulls. Airports missing from ``incoming`` are kept.
    """
    old, new = (
        _deduplicate_by_key(df, "code").select(
            "code", struct(*AIRPORTS.names).alias(name)
        )
        for name, df in (("old", existing), ("new", incoming))
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, "code", "full")
        .select(coalesce("new", "old").alias("airport"), action.alias("action"))
        .select("airport.*", "action")
    )
