"""Gold: aggregates of Silver by airline, route, airport and delay cause.

Every table uses map-side partial aggregation before its shuffle, so a dominant airline or airport causes no skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    percentile_approx,
    rank,
    try_divide,
    when,
)

from skyledger.functions.dates import year_month_label
from skyledger.functions.labels import route_key
from skyledger.functions.measures import percentage, sum_or_zero, round_to_two_decimals
from skyledger.operators.airports import get_domestic_airports, join_origin_airport
from skyledger.operators.features import add_on_time_flags, filter_late_arrivals
from skyledger.schemas import (
    AIRLINE_TARGET,
    AIRPORT_TARGET,
    DELAY_CAUSE_TARGET,
    FLIGHT_MONTH_KEY,
    ROUTE_KEY,
    ROUTE_TARGET,
)

# Delay causes reported in Gold, mapped to their Silver columns. Airspace (NAS) delay is excluded.
REPORTED_CAUSES = {
    "weather": "weatherdelay",
    "carrier": "carrierdelay",
    "security": "securitydelay",
    "late_aircraft": "lateaircraftdelay",
}

# Sketch accuracy for approximate quantiles: the relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def null_if_cancelled(column: str) -> Column:
    """Return the column's value, or null for a cancelled flight."""
    return when(~col("is_cancelled"), col(column))


def distinct_airlines(df: DataFrame) -> DataFrame:
    """Return the distinct airline codes, including null."""
    return df.select("airline_code").distinct()


def clean_flight_count(silver: DataFrame) -> DataFrame:
    """Return one row with the counts of all flights and of flights neither cancelled nor delayed on arrival."""
    return add_on_time_flags(silver).agg(
        count("*").alias("total_flights"),
        sum_or_zero("on_time_flight").alias("clean_flights"),
    )


def monthly_airline_kpi(silver: DataFrame) -> DataFrame:
    """Compute mean and total scheduled distance per airline and month, including cancelled flights."""
    return silver.groupBy(*AIRLINE_TARGET.key).agg(
        round_to_two_decimals(avg("distance")).alias("avg_distance_travelled"),
        round_to_two_decimals(F.sum("distance")).alias("total_distance_travelled"),
    )


def monthly_airline_performance(silver: DataFrame) -> DataFrame:
    """Compute flight counts, disruption counts and unrounded on-time metrics per airline and month."""
    flight_count = count("*")
    cancelled_count = count_if("is_cancelled")
    return (
        add_on_time_flags(silver)
        .groupBy(*AIRLINE_TARGET.key)
        .agg(
            flight_count.alias("total_flights"),
            count_if("is_arrival_delayed").alias("delayed_flights"),
            cancelled_count.alias("total_flights_cancelled"),
            count_if("is_diverted").alias("total_diverted"),
            avg(null_if_cancelled("arrdelayminutes")).alias("avg_arr_delay_minutes"),
            (100 * F.sum("on_time_flight") / flight_count).alias(
                "on_time_flight_percentage"
            ),
            (100 * cancelled_count / flight_count).alias("cancelled_flight_percentage"),
        )
    )


def rank_airlines(monthly: DataFrame, order_by: Column | None = None) -> DataFrame:
    """Add ``monthly_rank`` to a monthly airline table, ordering by airline code descending by default."""
    order_by = desc_nulls_last("airline_code") if order_by is None else order_by
    month_window = Window.partitionBy(*FLIGHT_MONTH_KEY).orderBy(order_by)
    return monthly.withColumn("monthly_rank", rank().over(month_window))


def median_arrival_delay(
    silver: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate the median arrival delay per airline and month with a mergeable sketch, without interpolation."""
    return silver.groupBy(*AIRLINE_TARGET.key).agg(
        count("arrdelayminutes").alias("measured_flights"),
        percentile_approx("arrdelayminutes", 0.5, accuracy).alias(
            "is_medium_arrival_delay"
        ),
    )


def _route_aggregates() -> dict[str, Column]:
    return {
        "flights": count("*"),
        "delayed": count_if("is_arrival_delayed"),
        "on_time": F.sum("on_time_flight"),
        "delay_sum": F.sum(null_if_cancelled("arrdelayminutes")),
        "delay_count": count(null_if_cancelled("arrdelayminutes")),
        "distance_sum": F.sum("distance"),
        "distance_count": count("distance"),
    }


def route_partials(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial sums and counts grouped by year, route, airline and any ``extra_keys``.

    Unlike means and distinct counts, these aggregates are additive across loads.
    """
    return (
        add_on_time_flags(silver)
        .groupBy(*ROUTE_TARGET.key, "airline_code", *extra_keys)
        .agg(*(expr.alias(name) for name, expr in _route_aggregates().items()))
    )


def routes_from_partials(partials: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Roll up ``route_partials`` into the Gold route table, appending any ``extra_aggregates``."""
    totals = {name: F.sum(name) for name in _route_aggregates()}
    metrics = {
        "route": route_key(*ROUTE_KEY),
        "number_of_flights": totals["flights"],
        "avg_arrival_delay": round_to_two_decimals(
            try_divide(totals["delay_sum"], totals["delay_count"])
        ),
        "avg_distance_travelled": round_to_two_decimals(
            try_divide(totals["distance_sum"], totals["distance_count"])
        ),
        "total_delayed_flights": totals["delayed"],
        "total_on_time_flights": totals["on_time"],
        "number_of_airlines_on_route": count_distinct("airline_code"),
        "on_time_percentage_airline_percentage": percentage(
            totals["on_time"], totals["flights"]
        ),
        **extra_aggregates,
    }
    return (
        partials.groupBy(*ROUTE_TARGET.key)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .select(*ROUTE_TARGET.schema.names, *extra_aggregates)
    )


def annual_route_performance(silver: DataFrame) -> DataFrame:
    """Compute traffic, delay, on-time performance and airline count per directed route and year."""
    return routes_from_partials(route_partials(silver))


def airport_departure_kpi(silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute monthly departure, cancellation and on-time metrics per domestic airport, with its name and location.

    Airport attributes are joined after aggregation rather than to individual flights.
    """
    monthly = (
        add_on_time_flags(silver)
        .groupBy(*AIRPORT_TARGET.key)
        .agg(
            count("*").alias("total_departure"),
            count_if("is_cancelled").alias("total_cancelled_departure"),
            F.sum("departure_on_time_flight").alias("total_on_time_departure"),
            round_to_two_decimals(avg(null_if_cancelled("depdelayminutes"))).alias(
                "avg_delayed_departure"
            ),
            round_to_two_decimals(avg(null_if_cancelled("airtime"))).alias(
                "avg_airtime"
            ),
            round_to_two_decimals(avg("distance")).alias("avg_route_distance"),
        )
    )
    derived_cols = {
        "number_of_flights_operating": col("total_departure"),
        "departure_on_time_percentage": percentage(
            "total_on_time_departure", "total_departure"
        ),
        "year_month": year_month_label(*FLIGHT_MONTH_KEY),
    }
    lookup = get_domestic_airports(airports)
    return (
        join_origin_airport(monthly, lookup)
        .withColumns(derived_cols)
        .select(*AIRPORT_TARGET.schema.names)
    )


def delay_cause_breakdown(silver: DataFrame) -> DataFrame:
    """Compute total arrival delay per airline and month, with the minutes and percentage for each reported cause."""
    total_delay = round_to_two_decimals(F.sum("arrdelayminutes"))
    causes = {
        cause: round_to_two_decimals(F.sum(column))
        for cause, column in REPORTED_CAUSES.items()
    }
    return (
        filter_late_arrivals(silver)
        .groupBy(*DELAY_CAUSE_TARGET.key)
        .agg(
            total_delay.alias("total_minutes_delayed"),
            *(
                minutes.alias(f"total_{cause}_delayed_minutes")
                for cause, minutes in causes.items()
            ),
            *(
                percentage(minutes, total_delay).alias(f"{cause}_delay_percentage")
                for cause, minutes in causes.items()
            ),
        )
    )
