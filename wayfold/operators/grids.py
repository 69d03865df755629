"""Spatial aggregations of labelled requests on a regular grid. Only valid coordinates are included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions.geometry import on_globe
from wayfold.operators.graph.components import connected_components
from wayfold.workspace import materialize

CELL_KEYS = ["cell_row", "cell_col"]


def build_heat_map(
    labelled_df: DataFrame, zooms: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Return the request count, mean distance and most frequent POI for each zoom level and non-empty cell.

    Zooms are in cells per degree and must divide the highest zoom, from which coarser cells are rolled up.
    """
    max_zoom = max(zooms)
    if any(max_zoom % zoom for zoom in zooms):
        raise ValueError(f"Every zoom must divide the finest one, {max_zoom}.")
    base_cells_df = _aggregate_cells(labelled_df, max_zoom, "poi_order", "poi_id")
    zoomed_df = base_cells_df.withColumn(
        "cells_per_degree", F.explode(F.lit(list(zooms)).cast("array<bigint>"))
    ).withColumns(
        {
            axis: F.expr(f"floor({axis} * cells_per_degree / {max_zoom})")
            for axis in CELL_KEYS
        }
    )
    per_poi_df = zoomed_df.groupBy(
        "cells_per_degree", *CELL_KEYS, "poi_order", "poi_id"
    ).agg(F.sum("requests").alias("requests"), F.sum("distance").alias("distance"))
    return per_poi_df.groupBy("cells_per_degree", *CELL_KEYS).agg(
        F.sum("requests").alias("request_count"),
        F.expr("sum(distance) / sum(requests) AS avg_distance"),
        F.expr("min(struct(-requests, poi_order, poi_id)).poi_id AS top_poi_id"),
    )


def find_hotspots(
    labelled_df: DataFrame, cells_per_degree: int = 64, mean_multiplier: int = 3
) -> DataFrame:
    """Cluster adjacent cells that each have at least ``mean_multiplier`` times the mean count of non-empty cells."""
    cells_df = materialize(_aggregate_cells(labelled_df, cells_per_degree))
    cell_count, total_requests = cells_df.selectExpr(
        "count(*)", "coalesce(sum(requests), 0)"
    ).first()
    min_requests = -(-mean_multiplier * total_requests // max(cell_count, 1))
    # Node IDs are row-major, with padding between rows so that cells are never adjacent across the antimeridian.
    row_width = 360 * cells_per_degree + 3
    dense_df = cells_df.filter(F.col("requests") >= min_requests).selectExpr(
        "*", f"cell_row * {row_width} + cell_col AS node"
    )
    neighbours_expr = f"array(node, node + 1, node + {row_width - 1}, node + {row_width}, node + {row_width + 1})"
    edges_df = dense_df.selectExpr(
        "node AS src", f"explode({neighbours_expr}) AS dst"
    ).join(dense_df.selectExpr("node AS dst"), "dst")
    return (
        dense_df.join(connected_components(edges_df), "node")
        .groupBy("component")
        .agg(
            *[F.min_by(axis, "node").alias(axis) for axis in CELL_KEYS],
            F.count("*").alias("cell_count"),
            F.sum("requests").alias("request_count"),
            F.expr("sum(latitude) / sum(requests) AS centre_lat"),
            F.expr("sum(longitude) / sum(requests) AS centre_lon"),
            F.expr("sum(distance) / sum(requests) AS avg_distance"),
        )
        .drop("component")
    )


def _aggregate_cells(
    labelled_df: DataFrame, cells_per_degree: int, *extra_keys: str
) -> DataFrame:
    """Count the ``requests`` in each cell and sum their coordinates and distances."""
    valid_df = labelled_df.filter(
        F.col("poi_id").isNotNull() & on_globe("latitude", "longitude")
    )
    return valid_df.groupBy(
        F.expr(f"floor(latitude * {cells_per_degree}) AS cell_row"),
        F.expr(f"floor(longitude * {cells_per_degree}) AS cell_col"),
        *extra_keys,
    ).agg(
        F.count("*").alias("requests"),
        *[F.sum(name).alias(name) for name in ("latitude", "longitude", "distance")],
    )
