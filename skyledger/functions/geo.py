"""Distances and positions on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from skyledger.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0
KM_PER_MILE = 1.609344
DISTANCE_DECIMALS = 5


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the distance in km between two points given in degrees, or null if any coordinate is null.

    The result is rounded to five decimals. The haversine formula returns exactly 0 for identical points and is
    numerically stable for nearby ones.
    """
    phi1, phi2 = radians(lat1), radians(lat2)
    lat_term = F.pow(sin((phi2 - phi1) / 2), 2)
    lon_term = F.pow(sin((radians(lon2) - radians(lon1)) / 2), 2)
    haversine = lat_term + cos(phi1) * cos(phi2) * lon_term
    # Rounding error can push the value just outside [0, 1]; `abs` handles that and, unlike `least`, propagates nulls.
    central_angle = 2 * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    return F.round(EARTH_RADIUS_KM * central_angle, DISTANCE_DECIMALS)


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a point to ``x``, ``y``, ``z`` on the unit sphere, avoiding edge cases at the poles and date line."""
    phi, lam = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}
