"""Streaming jobs that append incoming flights to a data lake layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from skyledger.functions.dates import year_month_number
from skyledger.operators.keys import get_new_records
from skyledger.operators.silver import build_silver
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY
from skyledger.session import output_folder
from skyledger.sources.filesystem import exists
from skyledger.sources.flight_csv import parse_bronze_rows
from skyledger.sources.layers import needs_write_sort
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_table, stream_flight_lines, stream_table
from skyledger.streaming.sinks import append_stream, run_micro_batches


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Append each parsed CSV line and its file name to ``out/bronze`` exactly once, and return monthly totals.

    When the source is a plain folder, files that Spark treats as hidden are picked up each time the stream starts.
    """
    path = f"{output_folder(spark, out)}/bronze"
    rows = parse_bronze_rows(
        stream_flight_lines(spark, data_dir, f"{path}_relay"), "file_name"
    )
    bronze = append_stream(rows, path, DELIVERY_KEY, every)
    return bronze.groupBy(*DELIVERY_KEY).agg(
        count_distinct("file_name").alias("files"),
        count("*").alias("row_count"),
        count_if(isnull("flightdate")).alias("undated_rows"),
        F.sum("distance").alias("total_distance"),
    )


def stream_silver_enrichment(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Enrich incoming Bronze rows, append them to ``out/silver``, and return totals by delivery and delay bucket.

    The airports table is read when the stream starts. Rows arrive grouped by delivery and are not shuffled.
    """
    enriched = build_silver(
        stream_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
    )
    # Each Bronze file holds a single delivery, whereas files in a Parquet input table may mix several.
    needs_sort = exists(spark, f"{data_dir}/flights.parquet") and needs_write_sort(
        read_table(spark, data_dir, "flights")
    )
    silver = append_stream(
        enriched, f"{output_folder(spark, out)}/silver", DELIVERY_KEY, every, needs_sort
    )
    return silver.groupBy(
        *DELIVERY_KEY, col("arrival_delay_category_bucket").alias("bucket")
    ).agg(
        count("*").alias("flights"),
        count("haversine_distance_km").alias("located_flights"),
        F.sum("haversine_distance_km").alias("total_km"),
    )


def stream_flight_deduplication(
    spark: SparkSession, data_dir: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Append the first occurrence of each flight to ``out/passed_flights`` and return counts by day and airline.

    The output table, partitioned by flight month, serves as the deduplication state. Each batch is checked against
    the existing keys for the months it contains, so replays are idempotent. A state store would need an entry
    for every flight ever seen, and would shuffle all duplicates of a key to one task.
    """
    path = f"{output_folder(spark, out)}/passed_flights"
    flights = stream_table(spark, data_dir, "flights").withColumn(
        "flight_period", year_month_number("flightdate")
    )
    table = PartitionedTable(spark, path, flights.schema, ["flight_period"])

    def append_new_flights(batch: DataFrame, _batch_id: int) -> None:
        existing = table.read_partitions_of(batch)
        # Sorting new rows together with a larger set of existing keys would spread them across many small files.
        is_sparse = not existing.isEmpty() and existing.count() > batch.count()
        table.append(
            get_new_records(batch, existing, (*table.by, *FLIGHT_KEY)),
            shuffle=is_sparse,
        )

    run_micro_batches(flights, append_new_flights, f"{path}_progress", every)
    return (
        table.read()
        .groupBy("flightdate", "reporting_airline")
        .agg(count("*").alias("flights"))
    )
