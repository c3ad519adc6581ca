"""Geospatial expressions on a spherical Earth.

A point is a struct of ``lat`` and ``lon`` in degrees and Cartesian ``x``, ``y``, ``z`` in km.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Return whether the latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def place(lat: Column, lon: Column) -> Column:
    """Build a point struct. Its Cartesian coordinates are continuous across the antimeridian and the poles."""
    parallel_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (parallel_radius * cos(radians(lon))).alias("x"),
        (parallel_radius * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * sin(radians(lat))).alias("z"),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    lat_term, lon_term = (
        sin(radians(end[field] - start[field]) / 2) ** 2 for field in ("lat", "lon")
    )
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector from its components."""
    return sqrt(sum(component * component for component in components))


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
