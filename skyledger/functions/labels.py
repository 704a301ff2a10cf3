"""Map codes and measures to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    try_element_at,
    when,
)

from skyledger.functions import ColumnOrName, as_column

# Cancellation codes in the on-time feed, mapped to their Silver labels.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National_Security",
    "D": "Security_Concern",
}

# Arrival delay categories between 'Early' and 'Severe Delay', as inclusive ranges in minutes.
DELAY_BANDS = {"On Time": (0, 14), "Minor Delay": (15, 44), "Major Delay": (45, 120)}

UNKNOWN_AIRLINE = "Unknown Airline"

# IATA codes and names of the US carriers that report to the feed; used when no airline lookup is provided.
AIRLINE_NAMES = {
    "9E": "Endeavor Air",
    "AA": "American Airlines",
    "AS": "Alaska Airlines",
    "B6": "JetBlue Airways",
    "DL": "Delta Air Lines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "MQ": "Envoy Air",
    "NK": "Spirit Airlines",
    "OH": "PSA Airlines",
    "OO": "SkyWest Airlines",
    "QX": "Horizon Air",
    "UA": "United Airlines",
    "WN": "Southwest Airlines",
    "YV": "Mesa Airlines",
    "YX": "Republic Airways",
}


def lookup_label(code: ColumnOrName, labels: Mapping) -> Column:
    """Look up a code's label in a small static mapping, returning null if there is no exact match."""
    return try_element_at(
        create_map(*(lit(item) for pair in labels.items() for item in pair)), code
    )


def airline_name(
    code: ColumnOrName, names: Mapping[str, str] = AIRLINE_NAMES
) -> Column:
    """The airline's name; ``Unknown Airline`` for an unlisted or null code."""
    return coalesce(lookup_label(code, names), lit(UNKNOWN_AIRLINE))


def delay_category(
    minutes: ColumnOrName, bands: Mapping[str, tuple[int, int]] = DELAY_BANDS
) -> Column:
    """Categorize a delay by band, using ``Early`` below all bands and ``Severe Delay`` above them.

    A delay that falls between two bands, such as 14.5, returns null.
    """
    minutes = as_column(minutes)
    lower_bounds, upper_bounds = zip(*bands.values(), strict=True)
    return coalesce(
        *(when(minutes.between(*bounds), label) for label, bounds in bands.items()),
        when(minutes < min(lower_bounds), "Early"),
        when(minutes > max(upper_bounds), "Severe Delay"),
    )


def route_key(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Build a directional route key such as ``ORD-DLH``. A null endpoint is omitted along with the separator."""
    return concat_ws("-", origin, destination)
