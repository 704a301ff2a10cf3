"""Models that train on flights before a split date and score flights on or after it."""

import datetime as dt
import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    month,
    nullifzero,
    pmod,
    radians,
    struct,
    trim,
    try_divide,
    unix_date,
    upper,
    weekday,
    when,
    zeroifnull,
)

from skyledger.functions.clock import valid_minutes
from skyledger.functions.geo import KM_PER_MILE
from skyledger.functions.measures import finite_or_null, is_finite
from skyledger.operators.airports import add_geography
from skyledger.operators.execution import broadcast_if_small, materialize_with_metrics
from skyledger.operators.features import exclude_cancelled, filter_not_null
from skyledger.operators.learning import MAX_ROWS_PER_CLASS, add_probability, fit_linear
from skyledger.schemas import FLIGHT_KEY, ROUTE_KEY
from skyledger.sources.tables import read_flights, read_table

DEFAULT_SPLIT_DATE = dt.date(2022, 7, 1)

# L2 regularization strength, equivalent to a prior standard deviation of about 0.1 log-odds per coefficient.
RIDGE_PENALTY = 80.0

# Lookback windows for the cancellation model, and the pseudo-count of undisrupted flights used to smooth each rate.
LOOKBACK_DAYS = (1, 7)
SMOOTHING_FLIGHTS = 5

# SQL predicates for the disruption types whose trailing rates are features of the cancellation model.
DISRUPTION_CONDITIONS = {
    "cancelled": "is_cancelled",
    "weather": "weatherdelay > 0 OR cancellationcode = 'B'",
}

# Fallback speed for predicting air time when there is no training data.
CRUISE_MILES_PER_MINUTE = 7.5


def _schedule_features() -> dict[str, Column]:
    """Return schedule-based features. Numeric features are scaled so that one unit has a modest effect."""
    departure_minute = valid_minutes("crsdeptime")
    categorical_features = {
        "carrier": upper(trim("reporting_airline")),
        "from_airport": upper(trim("origin")),
        "to_airport": upper(trim("dest")),
        "month_of_year": month("flightdate"),
        "weekday": weekday("flightdate"),
        "hour": floor(departure_minute / 60),
    }
    capped_miles = when(col("distance") > 0, least("distance", lit(3000)))
    return {
        **{name: value.cast("string") for name, value in categorical_features.items()},
        "time_of_day": (floor(departure_minute / 60) - 13) / 3,
        "stage_length": (floor(capped_miles / 50) - 14) / 6,
    }


def _train_test_split(
    flights: DataFrame, split: dt.date
) -> tuple[DataFrame, DataFrame]:
    return flights.filter(col("flightdate") < split), flights.filter(
        col("flightdate") >= split
    )


def arrival_delay_classifier(
    spark: SparkSession, data_dir: str, split: dt.date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Predict arrival delay probability for non-cancelled flights on or after ``split``, using only schedule features."""
    features = _schedule_features()
    flights = (
        filter_not_null(
            exclude_cancelled(read_flights(spark, data_dir)), "arrivaldelaygroups"
        )
        .withColumns(features)
        .select(*FLIGHT_KEY, "is_arrival_delayed", *features)
    )
    scored = add_probability(
        *_train_test_split(flights, split),
        list(features),
        "is_arrival_delayed",
        "delay_probability",
        RIDGE_PENALTY,
    )
    return scored.drop(*features)


def _disruption_entities() -> dict[str, Column]:
    """Return a join key for each entity a flight depends on. An airport has the same key as origin or destination."""
    return {
        "network": lit("network"),
        "airline": concat(lit("airline "), "carrier"),
        "origin": concat(lit("airport "), "from_airport"),
        "destination": concat(lit("airport "), "to_airport"),
    }


def _compute_recent_disruption(flights: DataFrame) -> DataFrame:
    """Compute cancellation and weather rates per 20 flights over the preceding days, by entity (``part``) and date."""
    daily_counts = (
        flights.withColumn("part", explode(array(*_disruption_entities().values())))
        .groupBy("part", "flightdate")
        .agg(
            count("*").alias("flights"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in DISRUPTION_CONDITIONS.items()
            ),
        )
    )
    entity_window = Window.partitionBy("part").orderBy(unix_date("flightdate"))
    rates = []
    for days, disruption_type in itertools.product(
        LOOKBACK_DAYS, DISRUPTION_CONDITIONS
    ):
        lookback_window = entity_window.rangeBetween(-days, -1)
        smoothed_rate = F.sum(disruption_type).over(lookback_window) / (
            F.sum("flights").over(lookback_window) + SMOOTHING_FLIGHTS
        )
        rates.append((20 * smoothed_rate).alias(f"{disruption_type}_{days}d"))
    return daily_counts.select("part", "flightdate", *rates)


def _with_recent_disruption(
    flights: DataFrame, disruption_rates: DataFrame
) -> DataFrame:
    """Join each entity's disruption rates to the flights as prefixed columns, e.g. ``origin_cancelled_7d``."""
    join_keys = ["part", "flightdate"]
    for name, entity_key in _disruption_entities().items():
        entity_rates = disruption_rates.toDF(
            *(
                column if column in join_keys else f"{name}_{column}"
                for column in disruption_rates.columns
            )
        )
        flights = (
            flights.withColumn("part", entity_key)
            .join(entity_rates, join_keys, "left")
            .drop("part")
        )
    return flights


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    split: dt.date = DEFAULT_SPLIT_DATE,
    max_per_outcome: int = MAX_ROWS_PER_CLASS,
) -> DataFrame:
    """Predict cancellation probability for flights on or after ``split``, using data available the night before.

    Features are the schedule plus cancellation and weather disruption rates over the previous day and week for
    both airports, the airline and the whole network. Same-day outcomes are excluded to avoid leakage.
    Rates are computed over all flights; training uses at most ``max_per_outcome`` rows per class.
    """
    features = _schedule_features()
    output_columns = (*FLIGHT_KEY, "is_cancelled")
    flights = filter_not_null(read_flights(spark, data_dir), "flightdate").withColumns(
        features
    )
    dataset = _with_recent_disruption(
        flights.select(*output_columns, *features),
        broadcast_if_small(_compute_recent_disruption(flights)),
    )
    feature_columns = [
        column for column in dataset.columns if column not in output_columns
    ]
    probability_column = "cancellation_probability"
    scored = add_probability(
        *_train_test_split(dataset, split),
        feature_columns,
        "is_cancelled",
        probability_column,
        RIDGE_PENALTY,
        max_per_outcome,
    )
    return scored.select(*output_columns, probability_column)


def _with_course(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``miles`` (from coordinates if available), the ``east`` and ``north`` course components and a ``route`` key."""
    east = (pmod(col("dest_lon") - col("origin_lon") + 180, 360) - 180) * cos(
        radians("origin_lat")
    )
    north = col("dest_lat") - col("origin_lat")
    course_columns = {
        "miles": coalesce(
            nullifzero("haversine_distance_km") / KM_PER_MILE, "distance"
        ),
        "east": zeroifnull(try_divide(east, hypot(east, north))),
        "north": zeroifnull(try_divide(north, hypot(east, north))),
        # Without two distinct airport codes, distance is the only available route key.
        "route": when(
            expr("origin_code != destination_code"), concat_ws("-", *ROUTE_KEY)
        ).otherwise(col("distance").cast("string")),
    }
    airports = airports.withColumns(
        {name: finite_or_null(name) for name in ("lat", "lon")}
    )
    return add_geography(flights, airports).withColumns(course_columns)


def air_time_model(
    spark: SparkSession, data_dir: str, split: dt.date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Predict air time in minutes for flights on or after ``split``.

    A linear regression on distance, direction and season (the last two as proxies for wind) generalizes to any
    route. Routes seen in training use their most frequent distance and course, which overrides mistyped
    distances, plus an offset based on their mean residual.
    """
    is_valid = expr("airtime > 0 AND distance > 0") & is_finite("airtime", "distance")
    flights = read_flights(spark, data_dir).filter(is_valid)
    train_flights, test_flights = _train_test_split(
        _with_course(flights, read_table(spark, data_dir, "airports")), split
    )
    course_columns = ("miles", "east", "north")
    modal_course = F.max(
        struct(
            F.sum("rows").over(Window.partitionBy("route", *course_columns)),
            *course_columns,
        )
    )
    training_data, metrics = materialize_with_metrics(
        train_flights.groupBy("route", "flight_month", *course_columns)
        .agg(count("*").alias("rows"), avg("airtime").alias("airtime"))
        .repartition("route")
        .withColumn("usual", modal_course.over(Window.partitionBy("route")))
        .select(
            "route",
            "flight_month",
            "rows",
            "airtime",
            *(f"usual.{name}" for name in course_columns),
        ),
        cases=count("*"),
    )

    miles = col("miles")
    seasonality = cos((col("flight_month") - 1) * math.pi / 6)
    features = [
        miles,
        miles * col("east"),
        miles * col("north"),
        miles * col("east") * seasonality,
    ]
    base_prediction = (
        fit_linear(training_data, features, "airtime", "rows")
        if metrics["cases"]
        else miles / CRUISE_MILES_PER_MINUTE
    )
    known_routes = training_data.groupBy(
        "route", *(col(name).alias(f"usual_{name}") for name in course_columns)
    ).agg(
        (
            F.sum(col("rows") * (col("airtime") - base_prediction))
            / (F.sum("rows") + 1)
        ).alias("offset")
    )
    return (
        test_flights.join(broadcast_if_small(known_routes), "route", "left")
        .withColumns({name: coalesce(f"usual_{name}", name) for name in course_columns})
        .withColumn(
            "predicted_airtime",
            greatest(base_prediction + zeroifnull("offset"), lit(1.0)),
        )
        .select(*FLIGHT_KEY, "airtime", "predicted_airtime")
    )
