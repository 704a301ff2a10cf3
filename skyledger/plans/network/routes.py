"""Centrality, structure and reachability of the route network.

Flights are read once and reduced to distinct edges; all iterative algorithms run on those edges.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, struct

from skyledger.functions.clock import valid_minutes
from skyledger.functions.measures import is_finite
from skyledger.operators.execution import materialize, materialize_as_parquet
from skyledger.operators.features import exclude_cancelled, filter_not_null
from skyledger.operators.graph.communities import detect_communities
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.pagerank import pagerank
from skyledger.operators.graph.paths import (
    earliest_arrivals,
    count_reachable_by_hops,
    shortest_paths,
)
from skyledger.sources.tables import read_flights

# Cap on route miles: above the 64-bit integer range, but small enough to sum as decimals without overflow.
_INTEGER_UPPER_BOUND = 1e19


def _read_flight_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-cancelled flights between distinct airports as edges from ``src`` to ``dst``."""
    flights = exclude_cancelled(read_flights(spark, data_dir)).filter(
        "origin_code != destination_code"
    )
    return flights.withColumnsRenamed({"origin_code": "src", "destination_code": "dst"})


def _read_weighted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_flight_edges(spark, data_dir)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def airport_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's PageRank centrality, with routes weighted by flight count."""
    routes = materialize(_read_weighted_routes(spark, data_dir))
    departures = routes.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        pagerank(routes, damping)
        .join(departures, "node", "left")
        .selectExpr(
            "node AS airport_code", "coalesce(departures, 0) AS departures", "score"
        )
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports whose traffic is mostly internal to the community."""
    return detect_communities(_read_weighted_routes(spark, data_dir)).select(
        col("node").alias("airport_code"),
        "community",
        count("*").over(Window.partitionBy("community")).alias("community_size"),
        col("community_weight").cast("bigint").alias("community_movements"),
        "internal_share",
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network per year."""
    group_keys = ("flight_year", "airline_code")
    routes = (
        filter_not_null(_read_flight_edges(spark, data_dir), *group_keys)
        .select(*group_keys, "src", "dst")
        .distinct()
    )
    component_size = count("*").over(Window.partitionBy(*group_keys, "component"))
    return connected_components(routes, group_keys).select(
        *group_keys,
        col("node").alias("airport_code"),
        "component",
        component_size.alias("component_size")
    )


def fewest_legs_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reachable airports per airline and origin, by the minimum number of legs required."""
    routes = (
        filter_not_null(_read_flight_edges(spark, data_dir), "airline_code")
        .select("airline_code", "src", "dst")
        .distinct()
    )
    cumulative_airports = F.sum("airports").over(
        Window.partitionBy("airline_code", "origin_code").orderBy("legs")
    )
    reachable_counts = count_reachable_by_hops(routes, ["airline_code"]).toDF(
        "airline_code", "origin_code", "legs", "airports"
    )
    return reachable_counts.withColumn("airports_within", cumulative_airports)


def shortest_route_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance for each pair of connected airports, alongside the nonstop distance.

    Each route uses its most frequently reported distance, which guards against mistyped values. Distances that
    overflow a 64-bit integer are null.
    """
    modal_distance = min_by("distance", struct(-col("count"), "distance"))
    routes = materialize(
        _read_flight_edges(spark, data_dir)
        .filter((col("distance") >= 1) & is_finite("distance"))
        .groupBy("src", "dst", "distance")
        .count()
        .groupBy("src", "dst")
        .agg(
            least(modal_distance, lit(_INTEGER_UPPER_BOUND))
            .cast("decimal(38, 0)")
            .alias("length")
        )
    )
    join_keys = ["origin_code", "destination_code"]
    paths = (
        shortest_paths(routes)
        .toDF(*join_keys, "miles", "legs")
        .join(routes.toDF(*join_keys, "nonstop_miles"), join_keys, "left")
    )
    return paths.withColumns(
        {name: col(name).try_cast("bigint") for name in ("miles", "nonstop_miles")}
    )


def earliest_same_day_arrival(
    spark: SparkSession, data_dir: str, start: str | None = None, min_transfer: int = 45
) -> DataFrame:
    """Find each day's earliest scheduled arrival at every airport reachable from ``start`` (default: the busiest origin)."""
    timetable = materialize_as_parquet(
        filter_not_null(_read_flight_edges(spark, data_dir), "flightdate")
        .withColumns(
            {
                "departs": valid_minutes("crsdeptime"),
                "arrives": valid_minutes("crsarrtime"),
            }
        )
        .filter("arrives > departs")
        .groupBy("flightdate", "src", "dst", "departs")
        .agg(F.min("arrives").alias("arrives"), count("*").alias("flights"))
    )
    if start is None:
        origin_counts = timetable.groupBy("src").agg(F.sum("flights").alias("flights"))
        start = origin_counts.agg(
            min_by("src", struct(-col("flights"), "src"))
        ).first()[0]
    return earliest_arrivals(timetable, start, min_transfer, ["flightdate"]).select(
        "flightdate",
        lit(start).cast("string").alias("start_code"),
        col("node").alias("airport_code"),
        col("arrival").cast("int").alias("arrival_minute"),
        "legs",
    )
