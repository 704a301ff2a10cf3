"""Reports on late-arriving data, corrections and completeness drift across monthly deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    map_from_arrays,
    month,
    sqrt,
    try_divide,
    year,
)

from skyledger.functions import string_array_literal
from skyledger.functions.measures import holds
from skyledger.operators.execution import broadcast_if_small
from skyledger.operators.features import filter_not_null
from skyledger.operators.keys import find_duplicate_keys
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY, FLIGHT_MONTH_KEY, FLIGHTS
from skyledger.sources.tables import read_flights, read_table

# Z-score threshold, set high to allow for multiple comparisons: each delivery is tested on over a hundred columns.
SIGNIFICANCE_THRESHOLD = 5


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flight month's cumulative completeness by delivery lag, showing when its metrics become reliable."""
    lag_months = expr("(year - flight_year) * 12 + month - flight_month")
    month_window = Window.partitionBy(*FLIGHT_MONTH_KEY)
    cumulative_flights = F.sum("new_flights").over(month_window.orderBy("lag_months"))
    return (
        filter_not_null(read_flights(spark, data_dir), "flightdate")
        .groupBy(*FLIGHT_KEY, lag_months.alias("lag_months"))
        .count()
        .withColumn(
            "first_lag", F.min("lag_months").over(Window.partitionBy(*FLIGHT_KEY))
        )
        .withColumns(
            {"flight_year": year("flightdate"), "flight_month": month("flightdate")}
        )
        .groupBy(*FLIGHT_MONTH_KEY, "lag_months")
        .agg(
            F.sum("count").alias("row_count"),
            count_if(col("lag_months") == col("first_lag")).alias("new_flights"),
        )
        .withColumn(
            "known_share", cumulative_flights / F.sum("new_flights").over(month_window)
        )
    )


def _aggregate_per_column(
    flights: DataFrame, group_keys: tuple[str, ...], agg_template: str
) -> DataFrame:
    """Return the group's ``row_count`` and the ``value`` of a SQL aggregate of ``{column}``, per group and non-key column."""
    columns = [
        name for name in FLIGHTS.names if name not in (*group_keys, *DELIVERY_KEY)
    ]
    agg_values = expr(
        f"array({', '.join(agg_template.format(column=name) for name in columns)})"
    )
    unpivoted_values = explode(
        map_from_arrays(string_array_literal(columns), "values")
    ).alias("column_name", "value")
    aggregated = flights.groupBy(*group_keys).agg(
        count("*").alias("row_count"), agg_values.alias("values")
    )
    return aggregated.select(*group_keys, "row_count", unpivoted_values)


def corrected_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns differ between duplicate records of a flight, and so may change in a later delivery.

    Flights with a null key column are excluded. Values are compared by their 64-bit hashes.
    """
    flights = filter_not_null(read_table(spark, data_dir, "flights"), *FLIGHT_KEY)
    duplicates = flights.join(
        broadcast_if_small(find_duplicate_keys(flights), materialized=True),
        list(FLIGHT_KEY),
        "left_semi",
    )
    return (
        _aggregate_per_column(
            duplicates, FLIGHT_KEY, "min(xxhash64({column})) != max(xxhash64({column}))"
        )
        .groupBy("column_name")
        .agg(
            count("*").alias("repeated_flights"),
            count_if("value").alias("corrected_flights"),
        )
        .withColumn(
            "corrected_share", col("corrected_flights") / col("repeated_flights")
        )
    )


def delivery_completeness_drift(
    spark: SparkSession, data_dir: str, min_change: float = 0.05
) -> DataFrame:
    """Flag columns whose non-null rate in a delivery drifts from all prior deliveries combined, e.g. after a format change.

    Drift is a statistically significant change of at least ``min_change``. ``z_score`` is the two-proportion
    z-test statistic; it is null for the first delivery and for columns that have always or never been null.
    """
    prior_window = (
        Window.partitionBy("column_name")
        .orderBy(*DELIVERY_KEY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("row_count")
    non_null_count = col("value")
    prior_row_count = F.sum(row_count).over(prior_window)
    prior_non_null_count = F.sum(non_null_count).over(prior_window)
    pooled_rate = (non_null_count + prior_non_null_count) / (
        row_count + prior_row_count
    )
    rate_change = col("filled_share") - col("earlier_share")
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prior_row_count)
    )
    return (
        _aggregate_per_column(
            read_table(spark, data_dir, "flights"), DELIVERY_KEY, "count({column})"
        )
        .withColumns(
            {
                "filled_share": non_null_count / row_count,
                "earlier_share": prior_non_null_count / prior_row_count,
            }
        )
        .withColumn("z_score", try_divide(rate_change, standard_error))
        .select(
            *DELIVERY_KEY,
            "column_name",
            "row_count",
            "filled_share",
            "earlier_share",
            "z_score",
        )
        .withColumn(
            "has_drifted",
            holds(
                (F.abs("z_score") > SIGNIFICANCE_THRESHOLD)
                & (F.abs(rate_change) >= min_change)
            ),
        )
    )
