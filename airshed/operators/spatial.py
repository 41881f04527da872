"""Matching series coordinates to weather grid points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions import distance_miles
from airshed.functions.geo import METERS_PER_MILE, WGS84_A, miles_per_degree_lower_bound
from airshed.operators.joins import materialize

# Distances closer than this relative gap count as ties.
TIE_TOLERANCE = 1e-5


def weather_points(hourly: DataFrame) -> DataFrame:
    """Distinct series coordinates that need weather, with their time range."""
    return hourly.groupBy("aq_lat", "aq_lon").agg(
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.count("*").alias("n_rows"),
    )


def _cell(lat: F.Column, lon: F.Column, around: int) -> F.Column:
    """The cell of a point, with ``around`` cells along every parallel. The cells on
    both sides of the 180th meridian are neighbours."""
    size = F.lit(360 / around)
    return F.struct(F.floor(lat / size).alias("cy"), F.pmod(F.floor(lon / size), F.lit(around)).alias("cx"))


def _neighbour_cells(lat: F.Column, lon: F.Column, around: int) -> F.Column:
    own = _cell(lat, lon, around)
    steps = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    cells = [F.struct((own.cy + dy).alias("cy"), F.pmod(own.cx + dx, F.lit(around)).alias("cx")) for dy, dx in steps]
    return F.explode(F.array_distinct(F.array(*cells)))


def nearest_grid_point(
    points: DataFrame,
    grid: DataFrame,
    levels: int = 13,
) -> DataFrame:
    """Each point's nearest grid point with no distance limit.

    Both sides are bucketed into square cells and each point is compared with
    the grid points of its 3x3 block of cells. A match is final when it is
    closer than any grid point outside the block can be; the rest retry with
    cells twice as wide. No pair outside a point's block is ever formed, and
    the last of ``levels``' blocks spans the globe, so no point is dropped while
    the grid is non-empty. Near-equal distances tie, and ties take the smallest
    ``w_lat``, then ``w_lon``.
    """
    pts = materialize(points.select("aq_lat", "aq_lon").distinct(), "points")
    grd = materialize(grid.select("w_lat", "w_lon", "w_elevation").distinct(), "grid")
    found = []
    pending = pts
    for level in range(levels):
        around = 2 ** (levels - level)
        size = 360 / around
        last = level == levels - 1
        cand = pending.select("aq_lat", "aq_lon", _neighbour_cells(F.col("aq_lat"), F.col("aq_lon"), around).alias("cell"))
        cells = grd.withColumn("cell", _cell(F.col("w_lat"), F.col("w_lon"), around))
        pairs = cand.join(cells, "cell").withColumn(
            "distance_mi", distance_miles(F.col("aq_lat"), F.col("aq_lon"), F.col("w_lat"), F.col("w_lon"))
        )
        w = Window.partitionBy("aq_lat", "aq_lon")
        pairs = pairs.withColumn("_best", F.min("distance_mi").over(w))
        # Grid points outside the block are at least one cell away in latitude or
        # longitude; 0.89 leaves room for the ellipsoid and for great circles that
        # cut short along parallels.
        reach = F.lit(0.89 * size) * _per_degree_bound(F.abs(F.col("aq_lat")) + F.lit(2 * size))
        ok = F.lit(True) if last else (F.col("_best") * F.lit(1 + TIE_TOLERANCE) <= reach)
        ties = pairs.where(ok & (F.col("distance_mi") <= F.col("_best") * F.lit(1 + TIE_TOLERANCE)))
        pick = Window.partitionBy("aq_lat", "aq_lon").orderBy("w_lat", "w_lon", "w_elevation")
        chosen = (
            ties.withColumn("_rn", F.row_number().over(pick))
            .where("_rn = 1")
            .select("aq_lat", "aq_lon", "w_lat", "w_lon", "w_elevation", "distance_mi")
        )
        chosen = materialize(chosen, f"nearest-{level}")
        found.append(chosen)
        pending = materialize(pending.join(chosen, ["aq_lat", "aq_lon"], "left_anti"), f"pending-{level}")
        if last or pending.isEmpty():
            break
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out


def _per_degree_bound(lat_abs_max: F.Column) -> F.Column:
    """Miles per degree of latitude or longitude, at least, up to ``lat_abs_max``."""
    capped = F.least(lat_abs_max, F.lit(89.999))
    lat_part = F.lit(miles_per_degree_lower_bound(0.0))
    lon_part = F.lit(WGS84_A * math.pi / 180 / METERS_PER_MILE) * F.cos(F.radians(capped))
    return F.least(lat_part, lon_part)
