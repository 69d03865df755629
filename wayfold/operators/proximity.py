"""Distance joins that use a grid index to compare only nearby candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.geometry import planar_distance
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.workspace import materialize

MIN_CELL_DEGREES = 2.0**-20
# Pad the radius slightly when indexing circles, so floating-point error cannot drop points on the boundary.
RADIUS_PADDING_FACTOR = 1 + 1e-9

POI_POSITION_COLUMNS = ["poi_lat", "poi_lon"]
CELL_KEYS = ["_side", "_row", "_col"]


def join_points_to_circles(points_df: DataFrame, circles_df: DataFrame) -> DataFrame:
    """Join materialized points to each circle ``(poi_lat, poi_lon, radius)`` containing them, adding ``distance``.

    Each circle is indexed by the few cells it overlaps, in the grid whose cell size is its radius
    rounded up to a power of two. Each point probes its own cell in every grid in use.
    """
    cell_size = F.pow(
        2.0, F.ceil(F.log2(F.greatest("radius", F.lit(MIN_CELL_DEGREES))))
    )
    index_df = materialize(circles_df.withColumn("_side", cell_size))
    # Safe to collect: the range of a double bounds the number of grids.
    cell_sizes = [row._side for row in index_df.select("_side").distinct().collect()]
    probe_df = points_df.withColumn(
        "_side", F.explode(F.lit(cell_sizes).cast("array<double>"))
    )
    padded_radius = F.col("radius") * RADIUS_PADDING_FACTOR
    for cell_col, centre_col, point_col in (
        ("_row", "poi_lat", "latitude"),
        ("_col", "poi_lon", "longitude"),
    ):
        first_cell, last_cell = (
            F.floor((F.col(centre_col) + offset) / F.col("_side"))
            for offset in (-padded_radius, padded_radius)
        )
        index_df = index_df.withColumn(
            cell_col, F.explode(F.sequence(first_cell, last_cell))
        )
        probe_df = probe_df.withColumn(cell_col, F.expr(f"floor({point_col} / _side)"))
    candidates_df = join_many_to_many(probe_df, index_df, CELL_KEYS).withColumn(
        "distance", planar_distance("latitude", "longitude", *POI_POSITION_COLUMNS)
    )
    return candidates_df.filter("distance <= radius").drop(*CELL_KEYS)


def compute_circle_overlaps(labelled_df: DataFrame) -> DataFrame:
    """Compute the count and share of each other POI's requests that lie in each POI's circle of influence."""
    labelled_df = labelled_df.filter("poi_id IS NOT NULL")
    labelled_df = materialize(
        labelled_df.select(
            "latitude", "longitude", "poi_id", *POI_POSITION_COLUMNS, "distance"
        )
    )
    circles_df = labelled_df.groupBy("poi_id", *POI_POSITION_COLUMNS).agg(
        F.max("distance").alias("radius"), F.count("*").alias("requests")
    )
    circles_df = materialize(circles_df)
    points_df = labelled_df.selectExpr(
        "latitude", "longitude", "poi_id AS other_poi_id"
    )
    covered_df = join_points_to_circles(points_df, circles_df.drop("requests")).filter(
        "poi_id != other_poi_id"
    )
    overlaps_df = materialize(
        covered_df.groupBy("poi_id", "other_poi_id").agg(
            F.count("*").alias("covered_requests")
        )
    )
    totals_df = circles_df.selectExpr("poi_id AS other_poi_id", "requests")
    return join_skewed(
        overlaps_df, totals_df, ["other_poi_id"], stored=True
    ).selectExpr(*overlaps_df.columns, "covered_requests / requests AS covered_share")
