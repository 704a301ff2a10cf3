"""Airline name resolution from registry snapshots, and staging for the airline dimension."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from skyledger.functions.labels import UNKNOWN_AIRLINE, airline_name
from skyledger.operators.features import filter_not_null
from skyledger.operators.gold import distinct_airlines


def get_names_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """One name per code and snapshot date: the greatest listed, or ``Unknown Airline`` if there is none."""
    return (
        filter_not_null(snapshots, "airline_code")
        .groupBy("airline_code", "snapshot_date")
        .agg(
            coalesce(F.max("airline_name"), lit(UNKNOWN_AIRLINE)).alias("airline_name")
        )
    )


def get_latest_names(snapshots: DataFrame) -> DataFrame:
    """Return one name per airline code in the latest snapshot. Codes removed from the registry are omitted."""
    latest_date = snapshots.agg(F.max("snapshot_date")).scalar()
    return get_names_per_snapshot(
        snapshots.filter(col("snapshot_date") == latest_date)
    ).drop("snapshot_date")


def build_airline_staging(
    monthly_airline: DataFrame, as_of: dt.date, names: DataFrame | None = None
) -> DataFrame:
    """Build one airline dimension staging row per airline code in the monthly Gold table or in Silver.

    ``names`` must have one ``airline_name`` per ``airline_code``; if omitted, the built-in carrier list is used.
    """
    codes = distinct_airlines(monthly_airline)
    if names is None:
        airlines = codes.withColumn("airline_name", airline_name("airline_code"))
    else:
        airlines = codes.join(names, "airline_code", "left").fillna(
            {"airline_name": UNKNOWN_AIRLINE}
        )
    null_string = lit(None).cast("string")
    return airlines.withColumns(
        {
            "airport_name": null_string,
            "carrier_plane": null_string,
            "is_carrier_flight": isnotnull("airline_code"),
            "effective_start_date": lit(as_of),
        }
    )
