"""Distance, density and range-check expressions for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column

# Density is defined with pi rounded to two decimal places. The Earth is modelled as a sphere of mean radius.
DENSITY_PI = 3.14
EARTH_RADIUS_KM = 6371.0


def planar_distance(
    lat: ColumnOrName, lon: ColumnOrName, to_lat: ColumnOrName, to_lon: ColumnOrName
) -> Column:
    """Return the Euclidean distance in degrees, without wrapping at the antimeridian."""
    lat, lon, to_lat, to_lon = map(as_column, (lat, lon, to_lat, to_lon))
    return F.sqrt((lat - to_lat) ** 2 + (lon - to_lon) ** 2)


def great_circle_km(
    lat: ColumnOrName, lon: ColumnOrName, to_lat: ColumnOrName, to_lon: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    lat, lon, to_lat, to_lon = map(as_column, (lat, lon, to_lat, to_lon))
    lat_term = F.sin(F.radians(to_lat - lat) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat))
        * F.cos(F.radians(to_lat))
        * F.sin(F.radians(to_lon - lon) / 2) ** 2
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(lat_term + F.least(lon_term, 1 - lat_term)))
    )


def on_globe(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return whether the latitude and longitude are within their valid ranges."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def circle_density(
    count: ColumnOrName, radius: ColumnOrName, pi: float = DENSITY_PI
) -> Column:
    """Return ``count`` divided by the area of the circle, or null if the area is zero."""
    return F.try_divide(count, pi * as_column(radius) ** 2)


def binary_exponent(value: ColumnOrName) -> Column:
    """Return the integer k such that ``2**k <= value < 2**(k + 1)``, exact even near a power of two."""
    value = as_column(value)
    rounded_log2 = F.rint(F.log2(value))
    return rounded_log2 - (F.pow(2.0, rounded_log2) > value).cast("int")
