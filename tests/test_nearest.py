"""Tests for nearest-POI search, checked against brute force."""

from operator import length_hint

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, fetch_sql_rows
from wayfold.operators.labelling import (
    build_poi_index,
    label_points,
    label_requests,
    label_with_runner_up,
)
from wayfold.operators.nearest.held import BroadcastIndex
from wayfold.operators.nearest.kdtree import KdTree, KdPartitioner
from wayfold.operators.nearest.search import SearchSpec
from wayfold.operators.nearest.short_list import GridIndex
from wayfold.operators.nearest.tiles import TiledIndex, _search_tile_batches
from wayfold.plans import catalog, inputs_sql
from wayfold.workspace import materialize

POI_SCHEMA = "poi_id string, poi_order bigint, poi_lat double, poi_lon double"

coordinates = st.one_of(
    st.integers(-4, 4).map(float),
    st.floats(-50, 50),
    st.sampled_from([1e17, -3e38, 1e300]),
)
positions = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=120).map(
    np.array
)


def pairwise_distances(points, sites):
    with np.errstate(over="ignore"):
        return np.sqrt(((points[:, None] - sites) ** 2).sum(axis=2))


def make_input_dfs(spark, points, sites):
    requests = pd.DataFrame(points, columns=["latitude", "longitude"]).reset_index(
        names="request_id"
    )
    pois = pd.DataFrame(sites, columns=["poi_lat", "poi_lon"]).reset_index(
        names="poi_order"
    )
    return spark.createDataFrame(requests), spark.createDataFrame(
        pois.assign(poi_id=pois.poi_order.astype(str))
    )


def generate_clustered_points(count, seed):
    rng = np.random.default_rng(seed)
    spread = rng.choice([0.001, 0.3, 30], size=(count, 1))
    return np.round(
        rng.choice([-40.0, 10.0, 11.0], size=(count, 2))
        + spread * rng.normal(size=(count, 2)),
        3,
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(positions, positions, st.sampled_from([1, 2, 3]))
def test_kdtree_finds_nearest_sites_and_breaks_ties_by_rank(points, sites, count):
    point_idx, site_idx, _ = KdTree(sites, SearchSpec(count=count)).nearest(points)
    expected = np.argsort(pairwise_distances(points, sites), axis=1, kind="stable")[
        :, :count
    ]
    assert (
        point_idx.tolist()
        == np.repeat(np.arange(len(points)), expected.shape[1]).tolist()
    )
    assert site_idx.tolist() == expected.ravel().tolist()


def test_kdtree_with_slack_finds_all_near_ties():
    points = generate_clustered_points(500, 1)
    sites = generate_clustered_points(700, 2)
    distances = pairwise_distances(points, sites)
    point_idx, site_idx, _ = KdTree(sites, SearchSpec(slack=0.0105)).nearest(points)
    assert set(zip(point_idx, site_idx)) == set(
        zip(*np.nonzero(distances - 0.0105 <= distances.min(axis=1, keepdims=True)))
    )


def test_kdtree_with_stretch_stays_within_approximation_factor():
    points = generate_clustered_points(500, 3)
    sites = generate_clustered_points(700, 4)
    distances = pairwise_distances(points, sites)
    point_idx, site_idx, _ = KdTree(sites, SearchSpec(stretch=1.1)).nearest(points)
    assert (distances[point_idx, site_idx] <= 1.1 * distances.min(axis=1)).all()


def test_partitioner_balances_collinear_points():
    points = np.array(
        [(0.0, step / 1000) for step in range(1022)] + [(-50.0, 0.0), (50.0, 0.0)]
    )
    assert set(np.bincount(KdPartitioner(points, 4).leaf_of(points))) == {64}


@pytest.mark.parametrize(
    ("poi_count", "kind"),
    [(300, GridIndex), (1000, BroadcastIndex), (3000, TiledIndex)],
)
def test_every_index_type_matches_brute_force(spark, monkeypatch, poi_count, kind):
    monkeypatch.setattr("wayfold.operators.skew.BROADCAST_ROWS", 1000)
    sites = generate_clustered_points(poi_count, 5)
    points = np.vstack(
        [
            generate_clustered_points(4000, 6),
            sites[:50],
            [(999, 999), (1e30, 0), (-3e38, 3e38)],
        ]
    )
    requests, pois = make_input_dfs(spark, points, sites)
    distances = pairwise_distances(points, sites)
    nearest, second_nearest = np.argsort(distances, axis=1, kind="stable")[:, :2].T
    index = build_poi_index(pois)
    assert isinstance(index, kind)

    labels = label_points(requests, index).orderBy("request_id").toPandas()
    assert labels.poi_order.tolist() == nearest.tolist()
    assert labels.distance.tolist() == distances.min(axis=1).tolist()
    top_two_labels = (
        label_with_runner_up(requests, pois).orderBy("request_id").toPandas()
    )
    assert top_two_labels.next_poi_id.astype(int).tolist() == second_nearest.tolist()


def test_tile_search_yields_each_batch_before_reading_the_next():
    sites = generate_clustered_points(60, 7)
    points = generate_clustered_points(340, 8)
    pois = [
        {"poi_order": i, "poi_id": str(i), "poi_lat": lat, "poi_lon": lon}
        for i, (lat, lon) in enumerate(sites)
    ]
    rows = [
        {"latitude": None, "longitude": None, "_poi": poi, "_turn": 0} for poi in pois
    ]
    rows += [{"latitude": lat, "longitude": lon, "_turn": 1} for lat, lon in points]
    rows += [{"latitude": 0.0, "longitude": 0.0, "_turn": 3}]
    input_batches = iter(pa.Table.from_pylist(rows).to_batches(50))
    output_batches = _search_tile_batches(input_batches, SearchSpec(), None)
    first_batch = next(output_batches)
    assert length_hint(input_batches) == 7

    *matches, empty_tile_matches = pa.Table.from_batches(
        [first_batch, *output_batches]
    )["found"].to_pylist()
    assert matches == [
        [pois[i]] for i in pairwise_distances(points, sites).argmin(axis=1)
    ]
    assert empty_tile_matches == []


def test_tiled_search_uses_at_most_one_python_operator_per_step(
    spark, as_if_huge, monkeypatch, capsys
):
    python_operator_counts = []

    def materialize_spy(df):
        df.explain()
        plan = capsys.readouterr().out
        python_operator_counts.append(plan.count("EvalPython") + plan.count("InArrow"))
        return materialize(df)

    monkeypatch.setattr("wayfold.operators.nearest.tiles.materialize", materialize_spy)
    requests, pois = make_input_dfs(
        spark, generate_clustered_points(50, 9), generate_clustered_points(30, 10)
    )
    assert label_points(requests, build_poi_index(pois)).count() == 50
    assert max(python_operator_counts) == 1


def test_labels_are_null_without_valid_coordinates_or_pois(spark, either_size):
    rows = [(1, "3", "4"), (2, None, "4"), (3, "3", "N/A")]
    requests = spark.createDataFrame(rows, "request_id bigint, lat string, lon string")
    pois = spark.createDataFrame(
        [("unplaced", 0, None, 4.0), ("P2", 1, 0.0, 0.0), ("P10", 2, 0.0, 0.0)],
        POI_SCHEMA,
    )
    label_columns = ["request_id", "poi_id", "distance"]
    assert_rows(
        label_requests(requests, pois).select(label_columns),
        [(1, "P2", 5.0), (2, None, None), (3, None, None)],
    )
    assert (
        label_requests(requests, pois.where("poi_order = 0"))
        .where("poi_id IS NULL")
        .count()
        == 3
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_approximate_labels_stay_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = inputs_sql.label_requests_sql(inputs_sql.CLEAN_REQUESTS, inputs_sql.CATALOG)
    exact = sorted(
        fetch_sql_rows(
            data_dir, f"SELECT request_id, latitude, longitude, distance FROM ({exact})"
        )
    )
    coords_by_poi = {
        poi_id: coords
        for poi_id, _, *coords in fetch_sql_rows(data_dir, inputs_sql.CATALOG)
    }
    approximate = sorted(catalog.approx_catalog_nearest_poi(spark, data_dir).collect())
    for label, (request_id, *position, min_distance) in zip(
        approximate, exact, strict=True
    ):
        assert label.request_id == request_id
        if min_distance is None:
            assert (label.poi_id, label.distance) == (None, None)
        else:
            assert label.distance == pytest.approx(
                np.hypot(*np.subtract(position, coords_by_poi[label.poi_id]))
            )
            assert label.distance <= 1.1 * min_distance + 0.0005
