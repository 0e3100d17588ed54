"""Coordinate parsing and distance calculations on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    nanvl,
    pi,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from eventworks.functions.columns import ColumnOrName, Number, as_column

EARTH_RADIUS_MILES = 3958.8
DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"


def point(latitude: Number, longitude: Number) -> Column:
    return struct(lit(latitude).alias("latitude"), lit(longitude).alias("longitude"))


def parse_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Parse coordinate strings into a point in degrees. Return null unless both are plain decimals within range."""
    lat, lon = (
        when(as_column(text).rlike(DECIMAL_PATTERN), as_column(text).try_cast("double"))
        for text in (latitude, longitude)
    )
    return when((F.abs(lat) <= 90) & (F.abs(lon) <= 180), point(lat, lon))


def haversine_miles(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the great-circle distance between two points using the haversine formula, or null if either is null."""
    point_a, point_b = as_column(point_a), as_column(point_b)

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(point_a[axis] - point_b[axis]) / 2), 2)

    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    half_angle = asin(
        sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    )
    # For antipodal points, rounding error can push the sine above 1, which makes asin return NaN.
    return 2 * EARTH_RADIUS_MILES * nanvl(half_angle, pi() / 2)


def to_cartesian(location: ColumnOrName) -> list[Column]:
    """Convert a point to geocentric x, y and z in miles, avoiding grid discontinuities at poles or the antimeridian."""
    lat = radians(as_column(location)["latitude"])
    lon = radians(as_column(location)["longitude"])
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [EARTH_RADIUS_MILES * component for component in unit_vector]
