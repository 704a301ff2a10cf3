"""Propagation of airport reference updates to the Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when

from skyledger.functions.measures import sum_columns, sum_or_zero
from skyledger.operators.airports import (
    COORDINATE_COLUMNS,
    LOCATION_COLUMNS,
    add_geography,
    get_domestic_airports,
    upsert_airports,
)
from skyledger.operators.execution import materialize
from skyledger.operators.keys import join_null_safe
from skyledger.operators.silver import build_silver
from skyledger.plans.ingest.airports import report_unreadable
from skyledger.schemas import AIRPORT_TARGET, AIRPORTS, DELIVERY_KEY, FLIGHT_MONTH_KEY
from skyledger.session import output_folder, run_concurrently
from skyledger.sources.airport_json import parse_airport_files
from skyledger.sources.lake import Lake, symmetric_difference
from skyledger.sources.layers import write_layer
from skyledger.sources.ledger import CommitLog
from skyledger.sources.tables import read_flights_by_delivery, read_table


def _summarize_geography_changes(
    lake: Lake, old_airports: DataFrame, new_airports: DataFrame
) -> DataFrame:
    """Summarize monthly Silver and Gold changes relative to ``old_airports``, pre-aggregating flights by route."""
    route_totals = (
        lake.silver.read()
        .groupBy(
            *AIRPORT_TARGET.key,
            "origin",
            "dest",
            struct(*COORDINATE_COLUMNS).alias("now"),
        )
        .agg(count("*").alias("rows"), F.sum("haversine_distance_km").alias("km"))
    )
    locations = (
        get_domestic_airports(airports).select("iata", *LOCATION_COLUMNS)
        for airports in (old_airports, new_airports)
    )
    changed_airports = symmetric_difference(*locations).select("iata").distinct()
    count_conditions = {
        "relocated_flights": col("now") != struct(*COORDINATE_COLUMNS),
        "located_before": sum_columns(COORDINATE_COLUMNS).isNotNull(),
        "located_after": sum_columns(
            f"now.{name}" for name in COORDINATE_COLUMNS
        ).isNotNull(),
    }
    monthly_changes = (
        add_geography(route_totals, old_airports)
        .join(changed_airports, col("origin_code") == col("iata"), "left")
        .groupBy(*FLIGHT_MONTH_KEY)
        .agg(
            F.sum("rows").alias("flights"),
            *(
                sum_or_zero(when(condition, col("rows"))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.sum("km").alias("total_km"),
            count_distinct("iata").alias("changed_gold_rows"),
        )
    )
    gold_counts = lake.gold(AIRPORT_TARGET).read().groupBy(*FLIGHT_MONTH_KEY).count()
    return join_null_safe(
        monthly_changes, gold_counts, FLIGHT_MONTH_KEY, "left"
    ).selectExpr(
        *FLIGHT_MONTH_KEY,
        "flights",
        *count_conditions,
        "total_km",
        "coalesce(count, 0) AS gold_rows",
        "changed_gold_rows",
    )


def airport_edition_restatement(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert new airport reference data, restate Silver and the Gold airport table, and report the changes.

    Missing tables are first built in ``out`` from the previous reference data. Only partitions with a new, relocated
    or updated airport are rewritten. The new version is committed to ``out/airport_versions`` last, so restarting
    an interrupted run still reports all changes.
    """
    lake = Lake(spark, output_folder(spark, out))
    version_log = CommitLog(spark, f"{lake.folder}/airport_versions", AIRPORTS)
    old_airports = (
        version_log.latest()
        if version_log.steps()
        else read_table(spark, data_dir, "airports")
    )
    if not lake.silver.exists():
        bronze = read_flights_by_delivery(spark, data_dir)
        write_layer(build_silver(bronze, old_airports), lake.silver.path, DELIVERY_KEY)
    lake.restate_gold(AIRPORT_TARGET, old_airports, months=())

    files = read_table(spark, data_dir, "airport_files")
    new_airports = materialize(
        upsert_airports(old_airports, parse_airport_files(files)).drop("action")
    )
    lake.restate_geography(new_airports)
    report = materialize(_summarize_geography_changes(lake, old_airports, new_airports))
    run_concurrently(
        spark,
        lambda: version_log.append(new_airports),
        lambda: report_unreadable(files, lake.folder),
    )
    return report
