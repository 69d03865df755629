"""Nearest-POI search for catalogs of any size, by co-partitioning POIs and query points into tiles.

Tiles adapt to the density of the catalog, so each holds roughly the same number of POIs. A point is
first searched in its home tile. It probes another tile only if that tile's bounding box is closer than
the match found so far, which keeps the search exact even for distant points.
Each task holds one tile's POIs in memory at a time and streams the points through in batches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wayfold.operators.nearest.kdtree import (
    BoundingBoxTree,
    KdTree,
    KdPartitioner,
    make_sort_key,
)
from wayfold.operators.nearest.search import SearchSpec
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

POIS_PER_TILE = 50_000
MIN_TILES_PER_CORE = 4
# The tile directory is sent to every task and the sample is collected to the driver, so both are capped.
MAX_TILES = 1 << 17
SAMPLES_PER_TILE = 32
# Tiles with more points than this are salted across several tasks, each with a copy of the tile's POIs.
POSITIONS_PER_GROUP = 500_000
POSITIONS_PER_BATCH = 8192

POSITION_COLUMNS = ["latitude", "longitude"]


class TiledIndex:
    """A materialized catalog partitioned into tiles, with a directory of the tiles' bounding boxes."""

    def __init__(self, catalog_df: DataFrame, spec: SearchSpec):
        self.search = spec
        self.splits = _fit_tile_partitioner(catalog_df, spec)
        # Materialize, since joining on the tile would evaluate the UDF twice, with two Python workers per task.
        self.pois = materialize(
            catalog_df.withColumn("tile", self._tile_of("poi.poi_lat", "poi.poi_lon"))
        )
        self.directory = _build_tile_directory(catalog_df, self.splits, spec)

    def with_candidates(self, points_df: DataFrame) -> DataFrame:
        """Add ``candidates``, an array of (distance, poi) that includes every POI the search spec requires."""
        tiled_df = materialize(
            points_df.withColumn("tile", self._tile_of(*POSITION_COLUMNS))
        )
        home_matches_df = materialize(
            self._search_tiles(tiled_df.where("tile IS NOT NULL"), self.directory)
        )
        unresolved_df = home_matches_df.where("size(other_tiles) > 0")
        probes_df = unresolved_df.select(
            *POSITION_COLUMNS, F.explode("other_tiles").alias("tile")
        ).distinct()
        probe_matches_df = (
            self._search_tiles(probes_df)
            .groupBy(*POSITION_COLUMNS)
            .agg(F.expr("flatten(collect_list(found)) AS more"))
        )
        resolved_df = join_skewed(
            unresolved_df, probe_matches_df, POSITION_COLUMNS
        ).withColumn("found", F.concat("found", "more"))
        result_df = (
            home_matches_df.where("size(other_tiles) = 0")
            .unionByName(resolved_df.drop("more"))
            .unionByName(tiled_df.where("tile IS NULL"), allowMissingColumns=True)
        )
        return result_df.select(
            *points_df.columns,
            F.transform("found", self.search.candidate).alias("candidates"),
        )

    def _tile_of(self, lat_col: str, lon_col: str) -> Column:
        partitioner, spec = self.splits, self.search

        @F.pandas_udf("bigint")
        def assign_tile(lat: pd.Series, lon: pd.Series) -> pd.Series:
            tile_ids = partitioner.leaf_of(
                spec.embed(lat.fillna(0).to_numpy(), lon.fillna(0).to_numpy())
            )
            return pd.Series(tile_ids, dtype="Int64").mask(lat.isna() | lon.isna())

        return assign_tile(lat_col, lon_col)

    def _search_tiles(
        self, points_df: DataFrame, directory: BoundingBoxTree | None = None
    ) -> DataFrame:
        """Add the POIs ``found`` in each row's tile and, given a directory, the ``other_tiles`` to probe."""
        # Safe to broadcast: one row per tile, so at most MAX_TILES rows.
        salt_counts_df = F.broadcast(
            points_df.groupBy("tile").agg(
                F.ceil(F.count("*") / POSITIONS_PER_GROUP).alias("_shares")
            )
        )
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *POSITION_COLUMNS), "_shares")
        salted_points_df = (
            points_df.join(salt_counts_df, "tile")
            .withColumn("_share", salt)
            .drop("_shares")
        )
        replicated_pois_df = self.pois.join(salt_counts_df, "tile").selectExpr(
            "tile", "explode(sequence(0, _shares - 1)) AS _share", "poi AS _poi"
        )
        result_fields = [
            StructField("found", ArrayType(replicated_pois_df.schema["_poi"].dataType)),
            StructField("other_tiles", ArrayType(LongType())),
        ]
        # Secondary sort: within each (tile, salt) group, POIs get an even key and points get the next odd key.
        sort_key = F.expr(
            "2 * (shiftleft(tile, 32) + _share) + int(_poi IS NULL) AS _turn"
        )
        combined_df = (
            salted_points_df.unionByName(replicated_pois_df, allowMissingColumns=True)
            .select("*", sort_key)
            .drop("_share")
        )
        sorted_df = combined_df.repartition(
            F.shiftright("_turn", 1)
        ).sortWithinPartitions("_turn")
        spec = self.search
        schema = StructType(
            salted_points_df.drop("_share").schema.fields + result_fields
        )
        return sorted_df.mapInArrow(
            lambda batches: _search_tile_batches(batches, spec, directory), schema
        )


class _Tile:
    """An in-memory search index over the POIs of one tile, which may be empty."""

    def __init__(self, pois: pa.Array, spec: SearchSpec):
        self.pois, self.search = pois.sort(), spec
        sites = spec.embed(
            self.pois.field("poi_lat").to_numpy(), self.pois.field("poi_lon").to_numpy()
        )
        self.tree = KdTree(sites, spec) if len(sites) else None
        self.ranks = np.append(self.pois.field("poi_order").to_numpy(), np.inf)

    def answer(
        self, query_batch: pa.RecordBatch, directory: BoundingBoxTree | None
    ) -> pa.RecordBatch:
        points = self.search.embed(
            query_batch["latitude"].to_numpy(), query_batch["longitude"].to_numpy()
        )
        point_idx = site_idx = probe_point_idx = probe_tile_ids = np.zeros(
            0, dtype=np.int64
        )
        kth_best = make_sort_key(np.full(len(points), np.inf), len(self.pois))
        if self.tree:
            point_idx, site_idx, kth_best = self.tree.nearest(points)
        if directory:
            bound = make_sort_key(
                kth_best.real, self.ranks[kth_best.imag.astype(np.int64)]
            )
            probe_point_idx, probe_tile_ids = directory.rivals(
                points, query_batch["tile"].to_numpy(), bound, self.search
            )
        result_batch = query_batch.append_column(
            "found",
            group_values_by_row(point_idx, self.pois.take(site_idx), len(points)),
        )
        return result_batch.append_column(
            "other_tiles",
            group_values_by_row(probe_point_idx, pa.array(probe_tile_ids), len(points)),
        )


def _fit_tile_partitioner(catalog_df: DataFrame, spec: SearchSpec) -> KdPartitioner:
    poi_count = catalog_df.count()
    target_tiles = max(
        poi_count / POIS_PER_TILE,
        MIN_TILES_PER_CORE * catalog_df.sparkSession.sparkContext.defaultParallelism,
    )
    depth = math.ceil(math.log2(min(target_tiles, MAX_TILES)))
    fraction = min(1.0, (SAMPLES_PER_TILE << depth) / max(poi_count, 1))
    sample = (
        catalog_df.select("poi.poi_lat", "poi.poi_lon")
        .sample(fraction, seed=0)
        .toArrow()
    )
    points = spec.embed(sample["poi_lat"].to_numpy(), sample["poi_lon"].to_numpy())
    partitioner = KdPartitioner(
        points, min(depth, max(len(points).bit_length() - 1, 0))
    )
    del partitioner.order
    return partitioner


def _build_tile_directory(
    catalog_df: DataFrame, partitioner: KdPartitioner, spec: SearchSpec
) -> BoundingBoxTree:
    axes = [f"axis{axis}" for axis in range(3 if spec.on_globe else 2)]

    def assign_tiles(batches):
        for batch in batches:
            points = spec.embed(
                batch["poi_lat"].to_numpy(), batch["poi_lon"].to_numpy()
            )
            yield pd.DataFrame(points, columns=axes).assign(
                tile=partitioner.leaf_of(points), rank=batch["poi_order"]
            )

    tiled_df = catalog_df.select(
        "poi.poi_lat", "poi.poi_lon", "poi.poi_order"
    ).mapInPandas(
        assign_tiles,
        ", ".join([*[f"{axis} double" for axis in axes], "tile bigint", "rank bigint"]),
    )
    bounds_df = tiled_df.groupBy("tile").agg(
        F.array(*map(F.min, axes)),
        F.array(*map(F.max, axes)),
        F.count("*"),
        F.min("rank"),
    )
    num_tiles = 1 << len(partitioner.cuts)
    lower = np.full((num_tiles, len(axes)), np.inf)
    upper = np.full((num_tiles, len(axes)), -np.inf)
    size = np.zeros(num_tiles, dtype=np.int64)
    rank = np.full(num_tiles, np.inf)
    for tile_id, *tile_stats in bounds_df.collect():
        lower[tile_id], upper[tile_id], size[tile_id], rank[tile_id] = tile_stats
    return BoundingBoxTree(lower, upper, size, rank)


def _search_tile_batches(
    batches: Iterator[pa.RecordBatch],
    spec: SearchSpec,
    directory: BoundingBoxTree | None,
) -> Iterator[pa.RecordBatch]:
    for _, chunks in groupby(
        _split_batches_by_group(batches), lambda chunk: chunk["_turn"][0].as_py() // 2
    ):
        poi_chunks, tile = [], None
        for chunk in chunks:
            if not chunk["_poi"].null_count:
                poi_chunks.append(chunk["_poi"])
                continue
            tile = tile or _Tile(
                pa.concat_arrays(poi_chunks or [chunk["_poi"][:0]]), spec
            )
            yield tile.answer(chunk.drop_columns(["_poi", "_turn"]), directory)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_starts = np.flatnonzero(np.diff(batch["_turn"].to_numpy(), prepend=-1))
        for start, end in pairwise([*group_starts, len(batch)]):
            for offset in range(start, end, POSITIONS_PER_BATCH):
                yield batch.slice(offset, min(POSITIONS_PER_BATCH, end - offset))


def group_values_by_row(
    row_idx: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_idx`` gives each value's row and must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)).astype(np.int32), values
    )
