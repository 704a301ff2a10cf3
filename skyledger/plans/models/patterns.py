"""Descriptive models: delay recovery regression, airport clustering and outlier detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asinh, avg, col, count, ln

from skyledger.functions.measures import finite_or_null, is_finite
from skyledger.operators.features import filter_not_null
from skyledger.operators.learning import add_cluster
from skyledger.operators.moments import add_outlier_score, least_squares
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights

# Prior sample size, in flights, for shrinking each route's covariance toward the network-wide covariance.
PRIOR_FLIGHTS = 20


def delay_recovery_fit(
    spark: SparkSession, data_dir: str, min_flights: int = 30
) -> DataFrame:
    """Fit a per-airline linear regression of arrival delay on departure delay, taxi-out time and distance."""
    predictors = {
        "per_departure_minute": "depdelay",
        "per_taxi_minute": "taxiout",
        "per_mile": "distance",
    }
    flights = filter_not_null(
        read_flights(spark, data_dir), "airline_code", "arrdelay", *predictors.values()
    )
    fits = least_squares(
        flights, ["airline_code"], predictors, "arrdelay"
    ).withColumnRenamed("rows", "flights")
    return fits.filter(col("flights") >= min_flights)


def airport_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5, min_departures: int = 10
) -> DataFrame:
    """Cluster airports by departure volume, cancellation and delay rates, flight distance and taxi-out time."""
    features = {
        "cancelled_share": col("is_cancelled").cast("int"),
        "delayed_share": col("is_departure_delayed").cast("int"),
        "avg_distance": finite_or_null("distance"),
        "avg_taxi_minutes": finite_or_null("taxiout"),
    }
    profiles = (
        filter_not_null(read_flights(spark, data_dir), "origin")
        .groupBy("origin_code")
        .agg(
            count("*").alias("departures"),
            *(avg(column).alias(name) for name, column in features.items())
        )
        .filter(col("departures") >= min_departures)
    )
    return add_cluster(
        filter_not_null(profiles, *features),
        [ln("departures"), *map(col, features)],
        num_clusters,
    )


def unusual_flight_detection(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score each completed flight's taxi, air and delay times against its route's distribution and flag outliers.

    The score is in standard deviations and accounts for covariance between the features. Times are transformed
    with asinh, since their heavy tails would otherwise cause routine delays to be flagged as outliers.
    """
    time_columns = ("taxiout", "airtime", "taxiin", "depdelay", "arrdelay")
    flights = (
        filter_not_null(read_flights(spark, data_dir), *ROUTE_KEY)
        .filter(is_finite(*time_columns))
        .select(*FLIGHT_KEY, *ROUTE_KEY, *time_columns)
    )
    features = {name: asinh(col(name) / 15) for name in time_columns}
    scored = add_outlier_score(flights, ROUTE_KEY, features, PRIOR_FLIGHTS)
    return scored.drop(*ROUTE_KEY).withColumn("is_unusual", col("score") > threshold)
