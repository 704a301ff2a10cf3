"""SCD2 airport dimension derived from flight records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skyledger.operators import scd2
from skyledger.operators.features import filter_not_null
from skyledger.operators.keys import first_per_key
from skyledger.session import output_folder
from skyledger.sources.layers import write_layer
from skyledger.sources.tables import read_flights

# The feed assigns an airport a new sequence id whenever its attributes change. The market id groups a city's airports.
IDENTIFIERS = ("sequence_id", "market_id")


def airport_identifier_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD2 history of each airport code's source identifiers to ``out/airport_history``.

    Uses both departures and arrivals. If identifiers conflict within a day, the most frequent combination is kept.
    """
    unpivot_expr = (
        "stack(2, origin_code, originairportseqid, origincitymarketid, "
        "destination_code, destairportseqid, destcitymarketid) AS (airport_code, sequence_id, market_id)"
    )
    daily_key = ("airport_code", "flightdate")
    observations = filter_not_null(
        read_flights(spark, data_dir).selectExpr("flightdate", unpivot_expr),
        *daily_key,
        *IDENTIFIERS,
    )
    id_counts = observations.groupBy(*daily_key, *IDENTIFIERS).count()
    # Repartition by airport so the daily ranking and the history windows share one shuffle.
    daily_ids = first_per_key(
        id_counts.repartition("airport_code"), daily_key, [desc("count"), *IDENTIFIERS]
    )
    history = scd2.scd2_history(daily_ids, "airport_code", IDENTIFIERS, "flightdate")
    versions = history.select(
        "airport_code", *IDENTIFIERS, scd2.START, scd2.END, scd2.CURRENT
    )
    return write_layer(versions, f"{output_folder(spark, out)}/airport_history")
