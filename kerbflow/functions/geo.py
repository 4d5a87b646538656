"""Positions and distances on a spherical Earth. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Return the haversine distance, which stays accurate for pings only a few metres apart."""
    # Subtract before converting to radians, so symmetric points get exactly the same distance.
    lat_term = F.pow(F.sin(F.radians(F.try_subtract(lat2, lat1)) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(F.try_subtract(lon2, lon1)) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Convert a position to Cartesian coordinates on the unit sphere.

    Euclidean distances between these points have the same ordering as great-circle distances, with
    no special case at the poles or the antimeridian.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
