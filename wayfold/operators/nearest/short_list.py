"""Nearest-POI search for catalogs small enough to inline in the query plan, with no shuffle or Python UDF."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wayfold.operators.nearest.kdtree import length
from wayfold.operators.nearest.search import POI_STRUCT, SearchSpec

GRID_CELLS = 4096
GRID_MARGIN_DEGREES = 3.0
FLOAT_TOLERANCE = 1e-9


class GridIndex:
    """A grid index that maps each cell to the few POIs that can be nearest to a point inside it.

    Each point is compared with its cell's candidates, or with all POIs if it falls outside the grid.
    """

    def __init__(self, pois: Sequence[Row], spec: SearchSpec):
        poi_array = _json_literal(
            [poi.asDict() for poi in pois], f"array<{POI_STRUCT}>"
        )
        poi_coords = np.array([(poi.poi_lat, poi.poi_lon) for poi in pois])
        candidate_idx = _json_literal(list(range(len(pois))), "array<int>")
        if len(pois) > spec.count:
            candidate_idx = F.coalesce(
                _lookup_cell_candidates(poi_coords, spec), candidate_idx
            )
        has_position = F.expr("latitude IS NOT NULL AND longitude IS NOT NULL")
        self.candidates = F.when(
            has_position,
            F.transform(candidate_idx, lambda index: spec.candidate(poi_array[index])),
        )

    def with_candidates(self, points_df: DataFrame) -> DataFrame:
        """Add ``candidates``, an array of (distance, poi) that includes every POI the search spec requires."""
        return points_df.withColumn("candidates", self.candidates)


def _lookup_cell_candidates(poi_coords: np.ndarray, spec: SearchSpec) -> Column:
    coord_limits = np.array([90.0, 180.0])
    clipped_coords = poi_coords.clip(-coord_limits, coord_limits)
    lower = clipped_coords.min(axis=0) - GRID_MARGIN_DEGREES
    upper = clipped_coords.max(axis=0) + GRID_MARGIN_DEGREES
    cell_size = math.sqrt(np.prod(upper - lower) / GRID_CELLS)
    num_rows, num_cols = np.ceil((upper - lower) / cell_size).astype(int)
    corners = np.meshgrid(
        lower[0] + cell_size * np.arange(num_rows + 1),
        lower[1] + cell_size * np.arange(num_cols + 1),
        indexing="ij",
    )
    distances = length(spec.embed(*corners)[:, :, None] - spec.embed(*poi_coords.T))
    is_candidate = _candidate_mask(
        distances, spec.count, spec.slack + 2 * spec.bulge(cell_size)
    )
    cell_candidates = [
        [cell.nonzero()[0].tolist() for cell in row] for row in is_candidate
    ]
    row = F.expr(
        f"try_cast(floor((latitude - {lower[0]:.17e}) / {cell_size:.17e}) AS int)"
    )
    col = F.expr(
        f"try_cast(floor((longitude - {lower[1]:.17e}) / {cell_size:.17e}) AS int)"
    )
    return F.get(
        F.get(_json_literal(cell_candidates, "array<array<array<int>>>"), row), col
    )


def _candidate_mask(distances: np.ndarray, k: int, margin: float) -> np.ndarray:
    """Return a mask of the candidate POIs for each cell, given the distances at all cell corners.

    The region where one POI is closer than another is convex. A POI that is farther than each of the
    cell's top ``k`` POIs at all four corners is therefore farther throughout the cell and can be pruned.
    """
    corner_distances = np.stack(
        [distances[:-1, :-1], distances[:-1, 1:], distances[1:, :-1], distances[1:, 1:]]
    )
    top_k_idx = np.argpartition(corner_distances.sum(axis=0), k - 1, axis=-1)[
        None, ..., :k
    ]
    threshold = np.take_along_axis(corner_distances, top_k_idx, axis=-1).max(
        axis=-1, keepdims=True
    )
    return (
        corner_distances <= threshold + margin + FLOAT_TOLERANCE * (1 + threshold)
    ).any(axis=0)


def _json_literal(value: list, sql_type: str) -> Column:
    # Spark constant-folds this into one literal, which is much faster than building an expression per element.
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), sql_type)
