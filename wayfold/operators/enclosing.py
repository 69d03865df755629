"""Minimum enclosing circle of each POI's requests, with an unconstrained centre."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.geometry import circle_density, planar_distance
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

# Number of angular sectors around the centre. Each iteration takes the farthest uncovered point per sector.
NUM_SECTORS = 16
# Tolerance for treating a point as outside a circle, relative to the radius and the centre's coordinates.
RELATIVE_TOLERANCE = 1e-15

Point = tuple[Fraction, Fraction]


def compute_enclosing_circles(labelled: DataFrame) -> DataFrame:
    """Compute each POI's minimum enclosing circle, request count and request density.

    At most three points define such a circle. Each iteration adds a few of the farthest uncovered
    points to a core set and solves exactly for that set. Once the circle covers every point it is
    minimal, so a POI's requests never have to be collected in one task.
    """
    centred = labelled.where("poi_id IS NOT NULL").selectExpr(
        "poi_id",
        "latitude",
        "longitude",
        "poi_lat AS centre_lat",
        "poi_lon AS centre_lon",
    )
    uncovered = materialize(centred)
    points = uncovered.select("poi_id", "latitude", "longitude")
    core_set = materialize(_get_farthest_per_sector(uncovered))
    distance = planar_distance("latitude", "longitude", "centre_lat", "centre_lon")
    max_distance = F.expr(
        f"circle_radius + {RELATIVE_TOLERANCE:e} * (circle_radius + abs(centre_lat) + abs(centre_lon))"
    )
    while True:
        circles = materialize(_fit_circles(core_set))
        uncovered = join_skewed(points, circles, ["poi_id"], stored=True).where(
            distance > max_distance
        )
        new_points = materialize(_get_farthest_per_sector(uncovered).subtract(core_set))
        if new_points.isEmpty():
            break
        core_set = core_set.unionByName(new_points)
    with_counts = circles.join(
        points.groupBy("poi_id").agg(F.count("*").alias("request_count")), "poi_id"
    )
    return with_counts.withColumn(
        "circle_density", circle_density("request_count", "circle_radius")
    )


def _get_farthest_per_sector(points: DataFrame) -> DataFrame:
    """Return the point farthest from the centre for each POI and sector."""
    sector = F.expr(
        f"floor(atan2(latitude - centre_lat, longitude - centre_lon) * {NUM_SECTORS / math.tau:e}) AS sector"
    )
    distance = planar_distance("latitude", "longitude", "centre_lat", "centre_lon")
    farthest = [
        F.max_by(axis, distance).alias(axis) for axis in ("latitude", "longitude")
    ]
    return points.groupBy("poi_id", sector).agg(*farthest).drop("sector")


def _fit_circles(points: DataFrame) -> DataFrame:
    @F.pandas_udf("centre_lat double, centre_lon double, circle_radius double")
    def enclosing_circle_udf(lats: pd.Series, lons: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_min_enclosing_circle, lats, lons),
            columns=["centre_lat", "centre_lon", "circle_radius"],
        )

    points_by_poi = points.groupBy("poi_id").agg(
        F.expr("collect_list(struct(latitude, longitude)) AS points")
    )
    return points_by_poi.withColumn(
        "circle", enclosing_circle_udf("points.latitude", "points.longitude")
    ).select("poi_id", "circle.*")


def _min_enclosing_circle(
    lats: Sequence[float], lons: Sequence[float]
) -> tuple[float, float, float]:
    """Run Welzl's algorithm in exact rational arithmetic, which is robust to distant and nearly collinear points."""
    points = [
        (Fraction(lat), Fraction(lon)) for lat, lon in sorted(zip(lats, lons), key=hash)
    ]
    centre, squared_radius = _welzl(points, ())
    return float(centre[0]), float(centre[1]), math.sqrt(squared_radius)


def _welzl(
    points: Sequence[Point], boundary: tuple[Point, ...]
) -> tuple[Point, Fraction]:
    centre = _circumcentre(boundary or (points[0],))
    squared_radius = (
        _squared_distance(centre, boundary[0]) if boundary else Fraction(-1)
    )
    for index, point in enumerate(points if len(boundary) < 3 else ()):
        if _squared_distance(centre, point) > squared_radius:
            centre, squared_radius = _welzl(points[:index], (*boundary, point))
    return centre, squared_radius


def _circumcentre(boundary: tuple[Point, ...]) -> Point:
    (x, y), *others = boundary
    if len(boundary) < 3:
        return (x + boundary[-1][0]) / 2, (y + boundary[-1][1]) / 2
    (ax, ay), (bx, by) = ((other_x - x, other_y - y) for other_x, other_y in others)
    a_squared = ax * ax + ay * ay
    b_squared = bx * bx + by * by
    denominator = 2 * (ax * by - ay * bx)
    return (
        x + (by * a_squared - ay * b_squared) / denominator,
        y + (ax * b_squared - bx * a_squared) / denominator,
    )


def _squared_distance(p: Point, q: Point) -> Fraction:
    return (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2
