"""Upsert of late-arriving records and corrections, keeping one row per flight."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from skyledger.functions.dates import year_month_number
from skyledger.operators.corrections import (
    HAS_FULL_KEY,
    apply_corrections,
    count_corrections,
)
from skyledger.operators.deliveries import (
    find_changed_deliveries,
    lookup_fingerprint,
    is_in_deliveries,
)
from skyledger.operators.keys import first_per_key
from skyledger.schemas import DELIVERY_KEY, flat_schema
from skyledger.session import output_folder, run_concurrently
from skyledger.sources.ledger import CommitLog
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_table

# Within a step, the fingerprint is set for changed deliveries and null for those that were only recounted.
_DELIVERY_LOG_SCHEMA = flat_schema("""
    step int, year int, month int, fingerprint string,
    received bigint, rejected bigint, inserted bigint, updated bigint, unchanged bigint
""")


def flight_corrections_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert new and changed deliveries into ``out/merged_flights`` and return change counts per delivery.

    The table is partitioned by flight month, so a run rewrites only the affected partitions. Rows with an
    incomplete key are quarantined in ``out/rejected_flights``. Deliveries are recorded in a write-ahead log,
    so an interrupted run is completed by the next one and no delivery is double-counted.

    An additional file for an existing month, or an out-of-order month, also affects the counts of later deliveries.
    All available deliveries are then recounted from their key columns, so the result always matches a full rebuild.
    """
    output_dir = output_folder(spark, out)
    source = read_table(spark, data_dir, "flights")
    flights = source.withColumn("flight_period", year_month_number("flightdate"))
    table = PartitionedTable(
        spark, f"{output_dir}/merged_flights", flights.schema, ["flight_period"]
    )
    quarantine = PartitionedTable(
        spark, f"{output_dir}/rejected_flights", flights.schema, DELIVERY_KEY
    )
    delivery_log = CommitLog(spark, f"{output_dir}/delivery_log", _DELIVERY_LOG_SCHEMA)

    def count_changes() -> DataFrame:
        logged_deliveries = delivery_log.read().filter("fingerprint IS NOT NULL")
        changed_deliveries = find_changed_deliveries(source, logged_deliveries)
        high_watermark = (
            max(
                logged_deliveries.select(*DELIVERY_KEY).distinct().collect(), default=()
            )
            if delivery_log.steps()
            else ()
        )
        if all(delivery > high_watermark for delivery in changed_deliveries):
            incoming = flights.filter(is_in_deliveries(changed_deliveries))
            existing = table.read_partitions_of(incoming)
        else:
            incoming = flights
            existing = table.read().filter(
                ~is_in_deliveries(flights.select(*DELIVERY_KEY).distinct().collect())
            )
        counts = count_corrections(existing, incoming)
        return counts.withColumns(
            {
                "step": lit(delivery_log.next_step()),
                "fingerprint": lookup_fingerprint(changed_deliveries),
            }
        )

    def merge_deliveries(log_batch: DataFrame) -> None:
        entries = log_batch.select(*DELIVERY_KEY, "fingerprint").collect()
        changed_deliveries = [entry for entry in entries if entry.fingerprint]
        valid = flights.filter(HAS_FULL_KEY)
        existing = table.read()
        partitions = table.partitions_of(
            valid.unionByName(existing).filter(is_in_deliveries(changed_deliveries))
        )
        in_partitions = table.is_in(partitions)
        in_batch = is_in_deliveries(entries)
        merged = apply_corrections(
            existing.filter(in_partitions & ~in_batch),
            valid.filter(in_partitions & in_batch),
            table.by,
        )
        rejected = flights.filter(
            is_in_deliveries(changed_deliveries) & ~expr(HAS_FULL_KEY)
        )
        run_concurrently(
            spark,
            lambda: table.replace_partitions(merged, partitions, shuffle=False),
            lambda: quarantine.replace_partitions(
                rejected, list(map(quarantine.partition_name, changed_deliveries))
            ),
        )

    delivery_log.write_ahead(count_changes, merge_deliveries)
    # An unpartitioned window is safe here because the deduplicated log has only one row per month.
    cumulative_rows = F.sum("inserted").over(Window.orderBy(*DELIVERY_KEY))
    latest_entries = first_per_key(delivery_log.read(), DELIVERY_KEY, [desc("step")])
    return latest_entries.withColumn("table_rows", cumulative_rows).drop(
        "step", "fingerprint"
    )
