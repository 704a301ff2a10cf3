"""Silver layer: all Bronze flights enriched with quality flags, features and geography."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyledger.operators import features, quality
from skyledger.operators.airports import add_geography
from skyledger.operators.keys import deduplicate
from skyledger.schemas import SILVER_COLUMNS


def silver_features(
    bronze: DataFrame, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Derive the Silver columns that need no airport lookup. ``rules`` overrides quality conditions by flag name."""
    enriched = (
        quality.add_quality_flags(bronze, {**quality.QUALITY_RULES, **(rules or {})})
        .transform(quality.add_null_flags)
        .transform(features.add_clock_columns)
        .transform(features.add_status_flags)
        .transform(features.add_delay_bucket)
        .transform(features.add_date_parts)
        .transform(features.add_standard_codes)
        .transform(features.add_cancellation_reason)
    )
    available_columns = set(enriched.columns)
    return enriched.selectExpr(
        *(name for name in SILVER_COLUMNS if name in available_columns)
    )


def build_silver(
    bronze: DataFrame,
    airports: DataFrame,
    rules: Mapping[str, str] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Build the 72-column Silver table from a batch or streaming Bronze DataFrame.

    By default, flights are flagged rather than dropped, and are not shuffled. With ``unique`` (batch only), they
    are first deduplicated to the latest delivery of each flight.
    """
    flights = deduplicate(bronze) if unique else bronze
    return add_geography(silver_features(flights, rules), airports).selectExpr(
        *SILVER_COLUMNS
    )
