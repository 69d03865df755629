"""Traffic within a fixed radius of each POI, aggregated in blocks to avoid materializing a row per matching pair.

Space is partitioned into square tiles. A POI is assigned to its own tile, and a position is replicated to every
tile within the radius. Dense tiles are hash-bucketed, POIs by location and positions by device, and each pair of
POI bucket and position bucket forms a block of bounded size. Because a device falls in one bucket, distinct device
counts are additive across blocks. Only hot devices are salted across buckets; they are deduplicated by ID instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.labelling import filter_located_pois
from wayfold.operators.proximity import (
    RADIUS_PADDING_FACTOR,
    MIN_CELL_DEGREES,
    POI_POSITION_COLUMNS,
)
from wayfold.operators.skew import HotKeys, join_skewed
from wayfold.session import get_shuffle_partitions, run_concurrently
from wayfold.workspace import materialize

SPOTS_PER_BLOCK = 20_000
POSITIONS_PER_BLOCK = 20_000
# Limits the size of the distance matrix that a task holds in memory.
DISTANCES_AT_ONCE = 2**17
# Bounds on the tile side, in multiples of the radius. The side shrinks with the square root of the POI count.
WIDEST_TILE, NARROWEST_TILE = 2**15, 8

POSITION_COLUMNS = ["latitude", "longitude"]
TILE_KEYS = ["_row", "_col"]
BLOCK_KEYS = [*TILE_KEYS, "_spot_slice", "_position_slice"]

_PARTIAL_SUMS_SCHEMA = "poi_lat double, poi_lon double, requests bigint, total double, devices bigint, dealt_devices array<bigint>"


def count_requests_within_radius(
    points_df: DataFrame, pois: DataFrame, radius: float
) -> DataFrame:
    """Return the request count, distinct device count and mean distance within ``radius`` degrees of each POI.

    Co-located POIs are computed once, as are a device's requests from the same position. Points and POIs without
    coordinates are excluded, and null device IDs are not counted as devices. A POI without requests has a null mean.
    """
    spark = points_df.sparkSession
    located_pois_df = filter_located_pois(pois)
    positions_df, poi_locations_df = run_concurrently(
        spark,
        lambda: _aggregate_device_positions(points_df),
        lambda: materialize(located_pois_df.select(*POI_POSITION_COLUMNS).distinct()),
    )
    # Blocks are small but compute-heavy, so repartition explicitly to stop Spark from coalescing their partitions.
    poi_blocks, position_blocks = (
        df.repartition(get_shuffle_partitions(spark), *BLOCK_KEYS).groupBy(*BLOCK_KEYS)
        for df in _assign_blocks(*_assign_tiles(poi_locations_df, positions_df, radius))
    )
    partial_sums_df = poi_blocks.cogroup(position_blocks).applyInArrow(
        lambda left, right: _sum_block(left, right, radius), _PARTIAL_SUMS_SCHEMA
    )
    # Count each block's sums once, however many device IDs are exploded. Only the bounded set of hot devices is listed.
    per_location_df = (
        partial_sums_df.select(
            "*", F.posexplode_outer("dealt_devices").alias("place", "device_id")
        )
        .groupBy(*POI_POSITION_COLUMNS)
        .agg(
            *[
                F.expr(f"sum(if(place > 0, 0, {name})) AS {name}")
                for name in ("requests", "total", "devices")
            ],
            F.size(F.collect_set("device_id")).alias("dealt"),
        )
    )
    return join_skewed(
        located_pois_df, per_location_df, POI_POSITION_COLUMNS, "left"
    ).selectExpr(
        "poi_id",
        "coalesce(requests, 0) AS request_count",
        "coalesce(devices + dealt, 0) AS device_count",
        "total / requests AS avg_distance",
    )


def _aggregate_device_positions(points_df: DataFrame) -> DataFrame:
    """Count ``requests`` per device and position. ``dealt`` flags hot devices, whose many positions need salting."""
    located_df = points_df.select(
        *[F.col(axis).cast("double") for axis in POSITION_COLUMNS],
        F.col("device_id").cast("bigint"),
    )
    located_df = located_df.dropna(subset=POSITION_COLUMNS)
    positions_df = materialize(
        located_df.groupBy(*POSITION_COLUMNS, "device_id").agg(
            F.count("*").alias("requests")
        )
    )
    return HotKeys.sampled(positions_df, ["device_id"]).flag(positions_df, "dealt")


def _assign_tiles(
    spots: DataFrame, positions: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS`` to each POI location, and replicate each position to the tiles in range (at most four)."""
    padded_radius = radius * RADIUS_PADDING_FACTOR
    tile_size = max(radius, MIN_CELL_DEGREES) * max(
        WIDEST_TILE / math.sqrt(spots.count() + 1), NARROWEST_TILE
    )
    for tile_key, poi_col, position_col in zip(
        TILE_KEYS, POI_POSITION_COLUMNS, POSITION_COLUMNS
    ):
        first_tile, last_tile = (
            F.floor((F.col(position_col) + offset) / tile_size)
            for offset in (-padded_radius, padded_radius)
        )
        spots = spots.withColumn(tile_key, F.floor(F.col(poi_col) / tile_size))
        positions = positions.withColumn(
            tile_key, F.explode(F.sequence(first_tile, last_tile))
        )
    return spots, positions


def _assign_blocks(
    spots: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``BLOCK_KEYS``, replicating rows as needed. Only tiles with both POI locations and positions are kept."""

    def count_buckets(df: DataFrame, bucket_size: int, output_col: str) -> DataFrame:
        return df.groupBy(*TILE_KEYS).agg(
            F.ceil(F.count("*") / bucket_size).alias(output_col)
        )

    def explode_to_blocks(
        df: DataFrame, hash_expr: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return join_skewed(df, bucket_counts_df, TILE_KEYS, stored=True).selectExpr(
            *df.columns,
            f"pmod({hash_expr}, {bucket_col}s) AS {bucket_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )

    poi_bucket_counts_df = count_buckets(spots, SPOTS_PER_BLOCK, "_spot_slices")
    bucket_counts_df = materialize(
        poi_bucket_counts_df.join(
            count_buckets(positions, POSITIONS_PER_BLOCK, "_position_slices"), TILE_KEYS
        )
    )
    device_hash_expr = (
        "if(dealt, xxhash64(device_id, latitude, longitude), xxhash64(device_id))"
    )
    return (
        explode_to_blocks(
            spots, "xxhash64(poi_lat, poi_lon)", "_spot_slice", "_position_slice"
        ),
        explode_to_blocks(
            positions, device_hash_expr, "_position_slice", "_spot_slice"
        ),
    )


def _sum_block(spots: pa.Table, positions: pa.Table, radius: float) -> pa.Table:
    """Return a ``_PARTIAL_SUMS_SCHEMA`` row for each POI location that has a position within the radius."""
    positions = positions.sort_by("device_id")
    poi_coords, position_coords = (
        np.array([table[axis] for axis in axes])
        for table, axes in (
            (spots, POI_POSITION_COLUMNS),
            (positions, POSITION_COLUMNS),
        )
    )
    weights = positions["requests"].to_numpy().astype(np.float64)
    is_hot = positions["dealt"].to_numpy()
    has_device = positions["device_id"].is_valid().to_numpy()
    device_ids = positions["device_id"].fill_null(0).to_numpy()
    request_counts, distance_sums, device_counts = np.zeros((3, len(spots)))
    hot_pairs = [np.empty((2, 0), np.int64)]
    with np.errstate(over="ignore"):
        for poi_idx, position_idx in _split_neighbourhoods(
            poi_coords, position_coords, radius * RADIUS_PADDING_FACTOR
        ):
            dlat, dlon = (
                np.subtract.outer(poi_axis[poi_idx], position_axis[position_idx])
                for poi_axis, position_axis in zip(poi_coords, position_coords)
            )
            distances = np.sqrt(dlat * dlat + dlon * dlon)
            in_radius = distances <= radius
            request_counts[poi_idx] = np.einsum(
                "sp,p->s", in_radius, weights[position_idx]
            )
            distance_sums[poi_idx] = np.einsum(
                "sp,p->s",
                np.minimum(distances, radius) * in_radius,
                weights[position_idx],
            )
            # Null device IDs sort last, so the first null starts a new run.
            run_starts = np.flatnonzero(
                np.append(
                    True,
                    (np.diff(device_ids[position_idx]) != 0)
                    | np.diff(has_device[position_idx]),
                )
            )
            device_in_radius, first_rows = (
                np.logical_or.reduceat(in_radius, run_starts, axis=1)
                & has_device[position_idx[run_starts]],
                position_idx[run_starts],
            )
            matched_pois, matched_runs = device_in_radius[
                :, is_hot[first_rows]
            ].nonzero()
            device_counts[poi_idx] = (device_in_radius & ~is_hot[first_rows]).sum(
                axis=1
            )
            hot_pairs.append(
                np.array(
                    [
                        poi_idx[matched_pois],
                        device_ids[first_rows[is_hot[first_rows]]][matched_runs],
                    ]
                )
            )
    hot_poi_idx, hot_device_ids = np.concatenate(hot_pairs, axis=1)
    order = np.argsort(hot_poi_idx)
    offsets = np.searchsorted(hot_poi_idx[order], np.arange(len(spots) + 1)).astype(
        np.int32
    )
    partial_sums = {
        "requests": request_counts.astype(np.int64),
        "total": distance_sums,
        "devices": device_counts.astype(np.int64),
        "dealt_devices": pa.ListArray.from_arrays(offsets, hot_device_ids[order]),
    }
    return pa.table(
        {axis: spots[axis] for axis in POI_POSITION_COLUMNS} | partial_sums
    ).filter(request_counts > 0)


def _split_neighbourhoods(
    poi_coords: np.ndarray, places: np.ndarray, padded_radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect the POIs until each distance matrix is small, yielding POI indices and ascending nearby position indices."""
    stack = (
        [(np.arange(poi_coords.shape[1]), np.arange(places.shape[1]))]
        if poi_coords.size
        else []
    )
    while stack:
        poi_idx, position_idx = stack.pop()
        for poi_axis, position_axis in zip(poi_coords[:, poi_idx], places):
            coords = position_axis[position_idx]
            position_idx = position_idx[
                (coords >= poi_axis.min() - padded_radius)
                & (coords <= poi_axis.max() + padded_radius)
            ]
        if len(poi_idx) > 1 and len(poi_idx) * len(position_idx) > DISTANCES_AT_ONCE:
            split_axis = np.ptp(poi_coords[:, poi_idx], axis=1).argmax()
            stack += [
                (half, position_idx)
                for half in np.array_split(
                    poi_idx[poi_coords[split_axis, poi_idx].argsort()], 2
                )
            ]
        elif len(position_idx):
            yield poi_idx, position_idx
