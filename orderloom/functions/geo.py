"""Great-circle distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, greatest, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km between points given in degrees; null if one is null."""
    lat_term = sin((radians(lat_b) - radians(lat_a)) / 2) ** 2
    lng_term = sin((radians(lng_b) - radians(lng_a)) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Floating-point error can push the haversine of antipodal points slightly above 1.
    angle = atan2(sqrt(haversine), sqrt(greatest(1 - haversine, lit(0.0))))
    return 2 * EARTH_RADIUS_KM * angle
