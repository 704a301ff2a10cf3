"""Merge deliveries containing duplicate or corrected flights, and count the changes per delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    first,
    last,
    lit,
    struct,
    when,
)

from skyledger.functions.measures import sum_or_zero
from skyledger.operators.keys import deduplicate_sorted
from skyledger.schemas import DELIVERY_KEY, FLIGHT_KEY

# Columns that a later delivery may correct, in tie-breaking order for deduplication.
CORRECTABLE_COLUMNS = ("cancelled", "depdelay", "arrdelay")

HAS_FULL_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)


def apply_corrections(
    existing: DataFrame, incoming: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep each flight's row from its latest delivery, breaking ties by the highest correctable values.

    The output is sorted for a write partitioned by ``partition_cols``, which must be determined by the flight key.
    """
    order = [desc_nulls_last(name) for name in (*DELIVERY_KEY, *CORRECTABLE_COLUMNS)]
    return deduplicate_sorted(
        existing.unionByName(incoming), (*partition_cols, *FLIGHT_KEY), order
    )


def _classify_changes(df: DataFrame) -> DataFrame:
    """Aggregate to one version per flight and delivery, and classify each against the previous effective version."""
    versions = df.groupBy(*FLIGHT_KEY, *DELIVERY_KEY, "is_arriving").agg(
        F.max(struct(*CORRECTABLE_COLUMNS)).alias("values"), count("*").alias("rows")
    )
    window = Window.partitionBy(*FLIGHT_KEY).orderBy("is_arriving", *DELIVERY_KEY)
    delivery = struct(*DELIVERY_KEY)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous = last(when(~col("is_stale"), col("values")), ignorenulls=True).over(
        preceding_window
    )
    action = (
        when(~expr(HAS_FULL_KEY), "rejected")
        .when(previous.isNull(), "inserted")
        .when(col("is_stale") | (previous == col("values")), "unchanged")
        .otherwise("updated")
    )
    return versions.withColumn(
        "is_stale", delivery < first(delivery).over(window)
    ).withColumn("action", action)


def count_corrections(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the merge actions per incoming delivery, as if each were applied to ``existing`` in order.

    All deliveries are counted in one pass. A row older than the existing version counts as unchanged.
    """
    df = existing.withColumn("is_arriving", lit(False)).unionByName(
        incoming.withColumn("is_arriving", lit(True))
    )
    action = col("action")
    return (
        _classify_changes(df)
        .filter("is_arriving")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("rows").alias("received"),
            sum_or_zero(when(action == "rejected", col("rows"))).alias("rejected"),
            *(
                count_if(action == name).alias(name)
                for name in ("inserted", "updated", "unchanged")
            ),
        )
    )
