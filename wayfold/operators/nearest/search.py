"""Parameters and distance metrics for nearest-POI search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.geometry import EARTH_RADIUS_KM, great_circle_km, planar_distance

# Structs compare field by field, so the field order defines how ties are broken: the smallest POI wins.
POI_STRUCT = (
    "struct<poi_order: bigint, poi_id: string, poi_lat: double, poi_lon: double>"
)


@dataclass(frozen=True)
class SearchSpec:
    """Specifies which candidates a search must return for each query point.

    Candidates include the ``count`` nearest POIs and any within ``slack`` of the farthest one's distance.
    A ``stretch`` above 1 allows approximate matches up to that factor farther away. Distances are in
    planar degrees, or great-circle kilometres if ``on_globe`` is set.
    """

    count: int = 1
    slack: float = 0.0
    stretch: float = 1.0
    on_globe: bool = False

    def embed(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """Convert to Cartesian coordinates, in which Euclidean distance preserves this metric's neighbour order."""
        if not self.on_globe:
            return np.stack([lat, lon], axis=-1)
        lat, lon = np.radians(lat), np.radians(lon)
        return EARTH_RADIUS_KM * np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    def bulge(self, cell_degrees: float) -> float:
        """Return how far curvature can displace a grid cell of this size from the flat surface between its corners."""
        return (
            EARTH_RADIUS_KM * np.radians(cell_degrees) ** 2 / 4
            if self.on_globe
            else 0.0
        )

    def candidate(self, poi: Column) -> Column:
        """Return a (distance, poi) struct, measuring from the row's ``latitude`` and ``longitude``."""
        distance_fn = great_circle_km if self.on_globe else planar_distance
        distance = distance_fn("latitude", "longitude", poi["poi_lat"], poi["poi_lon"])
        return F.struct(distance.alias("distance"), poi.alias("poi"))
