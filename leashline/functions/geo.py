"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlng = sin(radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    # Floating-point error can push the haversine slightly outside [0, 1].
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )
