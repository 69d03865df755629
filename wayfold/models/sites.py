"""Propose better locations for the same number of POIs, using k-means initialised at the current locations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.labelling import build_poi_index, label_points
from wayfold.operators.ranking import with_running_total
from wayfold.workspace import materialize

SITE_COLUMNS = ["poi_order", "poi_id", "poi_lat", "poi_lon"]


def propose_sites(
    labelled_df: DataFrame, max_distance: float = 5.0, tolerance: float = 0.009
) -> DataFrame:
    """Return one site per POI in use, with its number of assigned points and their sum of squared distances.

    Each iteration moves every site to its cluster's centroid and reassigns the points, which never increases
    the total cost. Iteration stops when another update would reduce the cost by at most the fraction ``tolerance``.
    Requests more than ``max_distance`` degrees from their POI are excluded as outliers.
    """
    inliers = labelled_df.filter(F.col("distance") <= max_distance)
    assignments = materialize(
        inliers.select("latitude", "longitude", *SITE_COLUMNS, "distance")
    )
    points = assignments.select("latitude", "longitude")
    target_clusters = None
    for iteration in count():
        clusters = materialize(_summarise_clusters(assignments))
        num_clusters, total_cost, gain = clusters.selectExpr(
            "count(*)", "sum(squared_distance)", "sum(gain)"
        ).first()
        target_clusters = target_clusters or num_clusters
        if num_clusters == target_clusters and (
            not total_cost or gain <= tolerance * total_cost
        ):
            break
        assignments = label_points(
            points,
            build_poi_index(
                _update_centroids(clusters, target_clusters - num_clusters, iteration)
            ),
        )
    return with_running_total(clusters, "number", ["poi_order", "poi_id"]).selectExpr(
        "number - 1 AS site_id",
        "poi_lat AS site_lat",
        "poi_lon AS site_lon",
        "request_count",
        "squared_distance",
    )


def sites_to_pois(sites: DataFrame) -> DataFrame:
    """Convert proposed sites to the schema of the ``pois`` table."""
    return sites.selectExpr(
        "concat('S', site_id) AS poi_id",
        "site_id AS poi_order",
        "CAST(site_lat AS string) AS poi_lat",
        "CAST(site_lon AS string) AS poi_lon",
    )


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy(*SITE_COLUMNS).agg(
        F.count("*").alias("request_count"),
        F.expr("sum(distance * distance) AS squared_distance"),
        F.expr(
            "least(greatest(avg(latitude), min(latitude)), max(latitude)) AS mean_lat"
        ),
        F.expr(
            "least(greatest(avg(longitude), min(longitude)), max(longitude)) AS mean_lon"
        ),
        F.expr("max_by(latitude, distance) AS far_lat"),
        F.expr("max_by(longitude, distance) AS far_lon"),
        F.expr(
            "min(latitude) < max(latitude) OR min(longitude) < max(longitude) AS divisible"
        ),
    )
    return clusters.selectExpr(
        "*",
        "request_count * (pow(mean_lat - poi_lat, 2) + pow(mean_lon - poi_lon, 2)) AS gain",
    )


def _update_centroids(clusters: DataFrame, num_empty: int, iteration: int) -> DataFrame:
    """Return the new centroids, reseeding empty clusters at the farthest points of the highest-cost clusters."""
    centroids = clusters.select("poi_order", "poi_id", "mean_lat", "mean_lon").toDF(
        *SITE_COLUMNS
    )
    if not num_empty:
        return centroids
    splittable = clusters.filter("divisible").selectExpr(
        "*", "-squared_distance AS saving"
    )
    highest_cost = with_running_total(splittable, "place", ["saving", "poi_id"]).filter(
        F.col("place") <= num_empty
    )
    return centroids.union(
        highest_cost.selectExpr(
            "poi_order", f"concat(poi_id, '+{iteration}')", "far_lat", "far_lon"
        )
    )
