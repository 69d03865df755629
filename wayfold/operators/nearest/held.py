"""Nearest-POI search for catalogs too large to inline in a query but small enough to broadcast."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.nearest.kdtree import KdTree
from wayfold.operators.nearest.search import POI_STRUCT, SearchSpec
from wayfold.operators.nearest.tiles import (
    POSITION_COLUMNS,
    POSITIONS_PER_BATCH,
    group_values_by_row,
)
from wayfold.session import broadcast_with_code


class BroadcastIndex:
    """Broadcasts the catalog as a single k-d tree, so query points are not shuffled.

    The caller must check that the catalog is non-empty and small enough to broadcast.
    """

    def __init__(self, catalog_df: DataFrame, spec: SearchSpec):
        pois = catalog_df.toArrow()["poi"].combine_chunks().sort()
        tree = KdTree(
            spec.embed(
                pois.field("poi_lat").to_numpy(), pois.field("poi_lon").to_numpy()
            ),
            spec,
        )
        self.search = spec
        self.shared = broadcast_with_code(catalog_df.sparkSession, (pois, tree))

    def with_candidates(self, points_df: DataFrame) -> DataFrame:
        """Add ``candidates``, an array of (distance, poi) that includes every POI the search spec requires."""
        broadcast_var = self.shared

        def search_batch(lat: pa.Array, lon: pa.Array) -> pa.Array:
            pois, tree = broadcast_var.value
            points = tree.search.embed(
                *[axis.to_numpy(zero_copy_only=False) for axis in (lat, lon)]
            )
            valid_idx = np.flatnonzero(~np.isnan(points).any(axis=1))
            point_idx, site_idx, _ = tree.nearest(points[valid_idx])
            return group_values_by_row(
                valid_idx[point_idx], pois.take(site_idx), len(points)
            )

        @F.arrow_udf(f"array<{POI_STRUCT}>")
        def find_nearest_pois(lat: pa.Array, lon: pa.Array) -> pa.Array:
            batches = (
                slice(start, start + POSITIONS_PER_BATCH)
                for start in range(0, len(lat), POSITIONS_PER_BATCH)
            )
            return pa.concat_arrays(
                [search_batch(lat[batch], lon[batch]) for batch in batches]
            )

        return points_df.withColumn(
            "candidates",
            F.transform(find_nearest_pois(*POSITION_COLUMNS), self.search.candidate),
        )
