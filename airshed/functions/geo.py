"""Coordinate repairs, keys and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed import config

# WGS-84 ellipsoid and the statute mile.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
METERS_PER_MILE = 1609.344


def force_hemisphere(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Repair sign errors: north latitude, west longitude."""
    return F.abs(lat), -F.abs(lon)


def coord_key(c: Column, digits: int = config.COORD_DIGITS) -> Column:
    """Round to ``digits`` decimals, exact halves to even."""
    return F.bround(c, digits)


def distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Shortest distance on the WGS-84 ellipsoid in statute miles.

    The angle between the points on the auxiliary sphere, corrected to the second
    order of the flattening (Thomas 1970), without iteration. The relative error is
    below 1e-6, whatever the distance and across the 180th meridian. Only between
    points within a degree of opposite each other it reaches half a percent.
    """
    reduced1, reduced2 = (F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(lat))) for lat in (lat1, lat2))
    mean, half = (reduced1 + reduced2) / 2, (reduced2 - reduced1) / 2
    square = lambda c: c * c
    # The squared sine of half the angle, which keeps all digits of short distances.
    apart = square(F.sin(half)) + (square(F.cos(mean)) - square(F.sin(half))) * square(F.sin(F.radians(lon2 - lon1) / 2))
    near = F.when(apart > 1 - 1e-5, 1 - 1e-5).when(apart > 0, apart)
    cosine, sine = F.lit(1.0) - near * 2, F.sqrt(near * (F.lit(1.0) - near)) * 2
    ratio = F.asin(F.sqrt(near)) * 2 / sine
    along = square(F.sin(mean) * F.cos(half)) * 2 / (F.lit(1.0) - near)
    across = square(F.sin(half) * F.cos(mean)) * 2 / near
    x, y = along + across, along - across
    d = square(ratio) * 4
    first = (ratio * x - y) * F.lit(WGS84_F / 4)
    second = x * (d * cosine * 2 + (ratio - (d - 1) * cosine) * x) - y * (d * 2 + cosine * 2 * y) + d * x * y
    miles = F.lit(WGS84_A / METERS_PER_MILE) * sine * (ratio - first + second * F.lit(WGS84_F**2 / 64))
    return F.when(apart <= 0, 0.0).otherwise(miles)


def miles_per_degree_lower_bound(lat_abs_max: float) -> float:
    """A lower bound on the miles spanned by one degree of latitude or of
    longitude anywhere with |latitude| <= lat_abs_max."""
    lat_abs_max = min(lat_abs_max, 89.999)
    m_min = WGS84_A * (1 - WGS84_E2)  # meridional radius is smallest at the equator
    per_deg_lat = m_min * math.pi / 180 / METERS_PER_MILE
    per_deg_lon = WGS84_A * math.cos(math.radians(lat_abs_max)) * math.pi / 180 / METERS_PER_MILE
    return min(per_deg_lat, per_deg_lon)
