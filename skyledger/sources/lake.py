"""Bronze, Silver and Gold tables of an output folder, in the layout shared by full and incremental runs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from skyledger.functions.measures import any_of
from skyledger.operators import gold
from skyledger.operators.airports import (
    COORDINATE_COLUMNS,
    LOCATION_COLUMNS,
    add_geography,
    get_domestic_airports,
    join_origin_airport,
)
from skyledger.operators.execution import materialize
from skyledger.operators.silver import silver_features
from skyledger.schemas import (
    AIRLINE_TARGET,
    AIRPORT_TARGET,
    DELAY_CAUSE_TARGET,
    DELIVERY_KEY,
    FLIGHT_MONTH_KEY,
    FLIGHTS,
    ROUTE_TARGET,
    SILVER_COLUMNS,
    GoldTarget,
    flat_schema,
)
from skyledger.sources.filesystem import exists, touch
from skyledger.sources.layers import empty_table, without_write_sort
from skyledger.sources.ledger import CommitLog
from skyledger.sources.partitioned import PartitionedTable

_GEOGRAPHY = (*COORDINATE_COLUMNS, "haversine_distance_km")

# One row per loaded file. A full refresh adds a row with a null file name, which invalidates all earlier commits.
_FILE_LOG_SCHEMA = flat_schema("step int, file_name string")


def gold_rows(target: GoldTarget, silver: DataFrame, airports: DataFrame) -> DataFrame:
    """Build one of the four Gold tables and cast it to the schema of its warehouse table."""
    builders = {
        AIRLINE_TARGET.table: gold.monthly_airline_kpi,
        ROUTE_TARGET.table: gold.annual_route_performance,
        AIRPORT_TARGET.table: lambda flights: gold.airport_departure_kpi(
            flights, airports
        ),
        DELAY_CAUSE_TARGET.table: gold.delay_cause_breakdown,
    }
    return builders[target.table](silver).to(target.schema)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one of the inputs, using null-safe equality."""
    combined = left.withColumn("_side", lit(0)).unionByName(
        right.withColumn("_side", lit(1))
    )
    flagged = combined.groupBy(*left.columns).agg(
        (F.min("_side") == F.max("_side")).alias("_alone")
    )
    return flagged.filter("_alone").drop("_alone")


@dataclass(frozen=True)
class Lake:
    """Bronze and Silver partitioned by delivery, Gold partitioned by flight year, and the log of loaded files."""

    spark: SparkSession
    folder: str

    @property
    def bronze(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/bronze", FLIGHTS, DELIVERY_KEY
        )

    @cached_property
    def silver(self) -> PartitionedTable:
        null_geography = dict.fromkeys(_GEOGRAPHY, lit(None).cast("double"))
        empty_df = (
            silver_features(empty_table(self.spark, FLIGHTS))
            .withColumns(null_geography)
            .selectExpr(*SILVER_COLUMNS)
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/silver", empty_df.schema, DELIVERY_KEY
        )

    @property
    def file_log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/file_log", _FILE_LOG_SCHEMA)

    def gold(self, target: GoldTarget) -> PartitionedTable:
        """Return the stored Gold table that feeds a warehouse table."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/gold/{target.folder}",
            target.schema,
            ["flight_year"],
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of each file loaded into Bronze."""
        entries = self.file_log.read()
        last_rebuild_step = (
            entries.filter("file_name IS NULL")
            .agg(coalesce(F.max("step"), lit(0)))
            .scalar()
        )
        return entries.filter(
            isnotnull("file_name") & (col("step") >= last_rebuild_step)
        ).select("file_name")

    def begin_rebuild(self) -> None:
        """Mark the layers as out of sync with the file log until ``record_rebuild`` adds the next commit."""
        touch(self.spark, self._rebuild_marker())

    def is_being_rebuilt(self) -> bool:
        """Return whether a rebuild has started but not finished."""
        return exists(self.spark, self._rebuild_marker())

    def _rebuild_marker(self) -> str:
        return f"{self.file_log.path}/_rebuilds/{self.file_log.next_step()}"

    def record_rebuild(self, files: DataFrame) -> None:
        """Record in the file log that Bronze now contains exactly the given files."""
        entries = files.unionByName(
            self.spark.range(1).drop("id"), allowMissingColumns=True
        )
        self.file_log.append(
            entries.withColumn("step", lit(self.file_log.next_step())).hint("rebalance")
        )
        self.file_log.mark_applied()

    def restate_gold(
        self, target: GoldTarget, airports: DataFrame, months: Sequence[tuple]
    ) -> None:
        """Recompute from Silver the Gold rows that cover any of the given (year, month) pairs.

        Other rows are unchanged. If the table does not exist yet, it is built in full.
        """
        table = self.gold(target)
        if not table.exists():
            table.replace_partitions(gold_rows(target, self.silver.read(), airports))
        elif months:
            year, month = map(col, FLIGHT_MONTH_KEY)
            if "flight_month" in target.key:
                is_affected = any_of(
                    [
                        year.eqNullSafe(period[0]) & month.eqNullSafe(period[1])
                        for period in months
                    ]
                )
            else:
                is_affected = any_of(
                    [
                        year.eqNullSafe(value)
                        for value in {period[0] for period in months}
                    ]
                )
            partitions = sorted(set(map(table.partition_name, months)))
            restated = gold_rows(
                target, self.silver.read().filter(is_affected), airports
            )
            table.replace_partitions(
                table.read()
                .filter(table.is_in(partitions) & ~is_affected)
                .unionByName(restated),
                partitions,
            )

    def restate_geography(self, airports: DataFrame) -> None:
        """Sync Silver and the airport Gold table with ``airports``, rewriting only the partitions that changed."""
        silver = self.silver.read()
        legs = materialize(
            silver.select(
                *DELIVERY_KEY,
                *AIRPORT_TARGET.key,
                "origin",
                "dest",
                *COORDINATE_COLUMNS,
            ).distinct()
        )
        updated_legs = add_geography(legs.drop(*COORDINATE_COLUMNS), airports).select(
            *legs.columns
        )
        if stale_partitions := self.silver.partitions_of(
            symmetric_difference(legs, updated_legs)
        ):
            updated_df = add_geography(
                silver.filter(self.silver.is_in(stale_partitions)).drop(*_GEOGRAPHY),
                airports,
            )
            # No shuffle needed: each stored file holds one delivery, so rows are already clustered by partition.
            self.silver.replace_partitions(
                without_write_sort(updated_df.selectExpr(*SILVER_COLUMNS)),
                shuffle=False,
            )

        existing = (
            self.gold(AIRPORT_TARGET)
            .read()
            .select(*AIRPORT_TARGET.key, *LOCATION_COLUMNS)
        )
        expected = join_origin_airport(legs, get_domestic_airports(airports)).select(
            *existing.columns
        )
        months = (
            symmetric_difference(existing, expected)
            .select(*FLIGHT_MONTH_KEY)
            .distinct()
            .collect()
        )
        self.restate_gold(AIRPORT_TARGET, airports, months)
