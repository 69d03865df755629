"""Tests for radius queries, checked against a brute-force comparison of all POI-request pairs."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows
from wayfold.operators import nearby
from wayfold.operators.nearby import count_requests_within_radius

RADIUS = 0.25


def run_radius_query(spark, poi_coords, request_coords, device_ids):
    pois = pa.table(
        {
            "poi_id": np.arange(len(poi_coords)).astype(str),
            "poi_lat": poi_coords[:, 0],
            "poi_lon": poi_coords[:, 1],
        }
    )
    requests = {
        "latitude": request_coords[:, 0],
        "longitude": request_coords[:, 1],
        "device_id": pa.array(device_ids, pa.int64()),
    }
    return count_requests_within_radius(
        spark.createDataFrame(pa.table(requests)), spark.createDataFrame(pois), RADIUS
    )


def brute_force_radius_query(poi_coords, request_coords, device_ids):
    for poi_id, centre in enumerate(poi_coords):
        with np.errstate(over="ignore"):
            distances = np.sqrt(((request_coords - centre) ** 2).sum(axis=1))
        matches = np.flatnonzero(distances <= RADIUS)
        mean_distance = float(distances[matches].mean()) if len(matches) else None
        yield str(poi_id), len(matches), len(
            {device_ids[i] for i in matches} - {None}
        ), mean_distance


@pytest.fixture(scope="module")
def town():
    """Return a dense cluster inside a grid spaced exactly ``RADIUS`` apart. One device sends a third of the requests."""
    rng = np.random.default_rng(0)
    poi_coords, request_coords = (
        np.vstack(
            [
                rng.uniform(-0.3, 0.3, (count, 2)),
                rng.integers(-20, 20, (count, 2)) * RADIUS,
                edge_cases,
            ]
        )
        for count, edge_cases in (
            (120, [[1e300, 0], [3e38, 0], [50, 50]]),
            (900, [[3e38, 0.1], [1e30, 0], [0, 0]] * 100),
        )
    )
    random_ids = rng.integers(-90, 1, len(request_coords)).tolist()
    return (
        poi_coords,
        request_coords,
        [(7, None, random_id)[i % 3] for i, random_id in enumerate(random_ids)],
    )


def test_counts_and_means_match_brute_force(spark, town):
    assert_rows(run_radius_query(spark, *town), brute_force_radius_query(*town))


def test_dense_areas_and_hot_devices_are_split_into_small_blocks(
    spark, town, as_if_huge, monkeypatch
):
    limits = {
        "SPOTS_PER_BLOCK": 16,
        "POSITIONS_PER_BLOCK": 100,
        "DISTANCES_AT_ONCE": 200,
        "WIDEST_TILE": 1,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(nearby, name, limit)
    original_sum_block = nearby._sum_block

    def sum_block_with_size_check(poi_locations, positions, radius):
        if len(poi_locations) > 32 or len(positions) > 200:
            raise ValueError(
                f"A block has {len(poi_locations)} spots and {len(positions)} positions."
            )
        return original_sum_block(poi_locations, positions, radius)

    monkeypatch.setattr(nearby, "_sum_block", sum_block_with_size_check)
    assert_rows(run_radius_query(spark, *town), brute_force_radius_query(*town))


def test_handles_empty_requests_or_pois(spark):
    no_points = np.empty((0, 2))
    single_point = np.zeros((1, 2))
    assert_rows(
        run_radius_query(spark, single_point, no_points, []), [("0", 0, 0, None)]
    )
    assert run_radius_query(spark, no_points, single_point, [1]).isEmpty()
