"""Jobs that write or repair a whole flight table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from skyledger.operators.execution import materialize_with_metrics
from skyledger.operators.features import filter_year
from skyledger.operators.keys import (
    add_duplicate_counts,
    drop_known_duplicates,
    find_duplicate_keys,
)
from skyledger.operators.silver import build_silver
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY, FLIGHTS
from skyledger.session import output_folder
from skyledger.sources.layers import write_layer
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_flights_by_delivery, read_table


def silver_flights_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite ``out/silver`` with the 72 Silver columns of every flight, and return the stored table."""
    bronze = read_flights_by_delivery(spark, data_dir)
    silver = build_silver(bronze, read_table(spark, data_dir, "airports"))
    return write_layer(silver, f"{output_folder(spark, out)}/silver", DELIVERY_KEY)


def flights_year_extract(
    spark: SparkSession, data_dir: str, out: str | None = None, year: int = 2021
) -> DataFrame:
    """Copy one year's deliveries to ``out/flights_<year>`` and return each month's row counts and flight date range."""
    flights = filter_year(read_table(spark, data_dir, "flights"), year)
    extract = write_layer(flights, f"{output_folder(spark, out)}/flights_{year}")
    return extract.groupBy("month").agg(
        count("*").alias("row_count"),
        F.min("flightdate").alias("first_flightdate"),
        F.max("flightdate").alias("last_flightdate"),
        count_if(F.year("flightdate") != year).alias("other_year_rows"),
    )


def deduplicate_flights(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each flight's most recently delivered row to ``out/unique_flights`` and report its occurrence count."""
    flights = read_table(spark, data_dir, "flights")
    duplicate_keys = find_duplicate_keys(flights)
    deduplicated = write_layer(
        drop_known_duplicates(flights, duplicate_keys),
        f"{output_folder(spark, out)}/unique_flights",
    )
    return add_duplicate_counts(deduplicated, duplicate_keys).select(
        *FLIGHT_KEY,
        *DELIVERY_KEY,
        "copies",
        "tail_number",
        "depdelay",
        "arrdelay",
        "cancelled",
    )


def month_partition_reload(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate the latest monthly partition of ``out/flights`` without rewriting other partitions.

    The table is created first if it does not exist. Returns each partition's row count before and after.
    """
    table = PartitionedTable(
        spark, f"{output_folder(spark, out)}/flights", FLIGHTS, DELIVERY_KEY
    )
    if not table.exists():
        write_layer(read_flights_by_delivery(spark, data_dir), table.path, DELIVERY_KEY)

    row_counts = (
        table.read().groupBy(*DELIVERY_KEY).agg(count("*").alias("rows_before"))
    )
    stats_before, latest_partition = materialize_with_metrics(
        row_counts,
        **{name: max_by(name, struct(*DELIVERY_KEY)) for name in DELIVERY_KEY},
    )
    is_latest = (col("year") == latest_partition["year"]) & (
        col("month") == latest_partition["month"]
    )
    table.replace_partitions(table.read().filter(is_latest).distinct())

    stats_after = (
        table.read()
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("rows_after"), F.sum("distance").alias("total_distance"))
    )
    return stats_before.join(stats_after, list(DELIVERY_KEY)).select(
        *DELIVERY_KEY,
        is_latest.alias("reloaded"),
        "rows_before",
        "rows_after",
        "total_distance",
    )
