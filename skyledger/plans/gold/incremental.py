"""Incremental refresh of the Gold route table from new and changed deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from skyledger.operators.deliveries import (
    find_changed_deliveries,
    lookup_fingerprint,
    is_in_deliveries,
)
from skyledger.operators.execution import materialize
from skyledger.operators.gold import route_partials, routes_from_partials
from skyledger.operators.keys import join_null_safe
from skyledger.schemas import DELIVERY_KEY, ROUTE_KEY, ROUTE_TARGET, flat_schema
from skyledger.session import output_folder
from skyledger.sources.ledger import CommitLog
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import read_silver

_PARTIAL_AGGREGATES_SCHEMA = flat_schema("""
    flight_year int, origin_code string, destination_code string, airline_code string, year int, month int,
    flights bigint, delayed bigint, on_time bigint,
    delay_sum double, delay_count bigint, distance_sum double, distance_count bigint, step int, fingerprint string
""")

_ROUTES_SCHEMA = StructType(
    [
        *ROUTE_TARGET.schema,
        *flat_schema("first_delivery_year int, last_delivery_year int"),
    ]
)


def refresh_routes(silver: DataFrame, output_dir: str) -> DataFrame:
    """Refresh ``output_dir/routes`` from new or changed Silver deliveries and return the table.

    Each such delivery is stored as additive partial aggregates that supersede its previous ones. Affected routes
    are then recomputed from the partial aggregates, so other flights are never re-aggregated and the refresh is
    idempotent.
    """
    partials_log = CommitLog(
        silver.sparkSession, f"{output_dir}/route_partials", _PARTIAL_AGGREGATES_SCHEMA
    )
    table = PartitionedTable(
        silver.sparkSession, f"{output_dir}/routes", _ROUTES_SCHEMA, ["flight_year"]
    )

    def aggregate_changed_deliveries() -> DataFrame:
        changed_deliveries = find_changed_deliveries(silver, partials_log.read())
        partials = route_partials(
            silver.filter(is_in_deliveries(changed_deliveries)), *DELIVERY_KEY
        )
        return partials.withColumns(
            {
                "step": lit(partials_log.next_step()),
                "fingerprint": lookup_fingerprint(changed_deliveries),
            }
        )

    def recompute_affected_routes(new_partials: DataFrame) -> None:
        if not table.exists():
            table.replace_partitions(_merge_route_partials(new_partials))
            return
        all_partials = partials_log.read()
        join_key = ROUTE_TARGET.key
        deliveries = new_partials.select(*DELIVERY_KEY).distinct().collect()
        affected_keys = materialize(
            all_partials.filter(is_in_deliveries(deliveries))
            .select(*join_key)
            .distinct()
        )
        latest_steps = all_partials.groupBy(*DELIVERY_KEY).agg(
            F.max("step").alias("step")
        )
        affected_partials = join_null_safe(
            all_partials.join(latest_steps, latest_steps.columns, "left_semi"),
            affected_keys,
            join_key,
            "left_semi",
        )
        partitions = table.partitions_of(affected_keys)
        unchanged_routes = join_null_safe(
            table.read().filter(table.is_in(partitions)),
            affected_keys,
            join_key,
            "left_anti",
        )
        table.replace_partitions(
            unchanged_routes.unionByName(_merge_route_partials(affected_partials)),
            partitions,
        )

    partials_log.write_ahead(aggregate_changed_deliveries, recompute_affected_routes)
    return table.read()


def _merge_route_partials(partials: DataFrame) -> DataFrame:
    routes = routes_from_partials(
        partials, first_delivery_year=F.min("year"), last_delivery_year=F.max("year")
    )
    return routes.to(_ROUTES_SCHEMA)


def gold_route_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    new_from_year: int = 2022,
) -> DataFrame:
    """Build the route table from older deliveries, refresh it with newer ones, and report each route's change type."""
    output_dir = output_folder(spark, out)
    silver = read_silver(spark, data_dir)
    refresh_routes(silver.filter(col("year") < new_from_year), output_dir)
    routes = refresh_routes(silver.filter(col("year") >= new_from_year), output_dir)
    change_type = (
        when(col("last_delivery_year") < new_from_year, "kept")
        .when(col("first_delivery_year") >= new_from_year, "inserted")
        .otherwise("updated")
    )
    metric_columns = (
        "number_of_flights",
        "number_of_airlines_on_route",
        "avg_arrival_delay",
    )
    return routes.select(
        col("flight_year").cast("int"),
        *ROUTE_KEY,
        change_type.alias("change"),
        *metric_columns,
    )
