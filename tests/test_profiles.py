"""Tests for POI profiles, scores and enclosing circles, checked against hand-computed or brute-force results."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, VectorAssembler

from tests.support import assert_rows, fetch_sql_rows
from wayfold.operators import profiles, scoring
from wayfold.operators.enclosing import compute_enclosing_circles
from wayfold.operators.labelling import label_requests
from wayfold.plans import inputs_sql
from wayfold.plans.profiles import poi_smallest_circle
from wayfold.workspace import materialize


@pytest.fixture(scope="module")
def pois(spark):
    locations = [(0.0, 0.0), (0.0, 0.0), (0.0, 20.0), (40.0, 40.0), (-40.0, -40.0)]
    rows = [
        (f"P{order}", order, *location) for order, location in enumerate(locations, 1)
    ]
    return materialize(
        spark.createDataFrame(
            rows, "poi_id string, poi_order bigint, poi_lat double, poi_lon double"
        )
    )


@pytest.fixture(scope="module")
def labelled(spark, pois):
    locations = [(3, 4), (0, 10), (0, 21), (1, 20), (40, 40), (-40, -38)]
    rows = [
        (request_id, str(lat), str(lon))
        for request_id, (lat, lon) in enumerate(locations, 1)
    ]
    return materialize(
        label_requests(
            spark.createDataFrame(rows, "request_id bigint, lat string, lon string"),
            pois,
        )
    )


@pytest.fixture(scope="module")
def profiled(labelled, pois):
    return materialize(profiles.profile_pois(labelled, pois))


def make_density_df(spark, densities):
    rows = [(str(poi_id), density) for poi_id, density in enumerate(densities)]
    return spark.createDataFrame(rows, "poi_id string, density double")


def test_profiles_handle_idle_pois_ties_and_zero_radii(profiled):
    assert_rows(
        profiled.drop("poi_lat", "poi_lon"),
        [
            ("P1", 7.5, math.sqrt(12.5), 10.0, 2, 2 / 314),
            ("P2", None, None, None, None, None),
            ("P3", 1.0, 0.0, 1.0, 2, 2 / 3.14),
            ("P4", 0.0, None, 0.0, 1, None),
            ("P5", 2.0, None, 2.0, 1, 1 / 12.56),
        ],
    )


def test_farthest_requests_include_ties(labelled):
    assert_rows(
        profiles.find_farthest_requests(labelled).select("request_id"),
        [(2,), (3,), (4,), (5,), (6,)],
    )


def test_scores_match_hand_computed_values(profiled):
    scores = scoring.round_for_display(scoring.score_profiles(profiled))
    scores = scores.select("poi_id", "density_scaled", "log_density_scaled")
    assert_rows(scores, [("P1", -10.0, -1.0), ("P3", 10.0, 1.0), ("P5", -7.677, 0.097)])
    robust_scores = scoring.round_for_display(
        scoring.score_robust_popularity(profiled)
    ).drop("log_density")
    assert_rows(robust_scores, [("P1", -7.994), ("P3", 7.178), ("P5", 0.0)])


def test_scaled_density_matches_mllib_min_max_scaler(profiled):
    stages = [
        VectorAssembler(inputCols=["density"], outputCol="x"),
        MinMaxScaler(min=-10, max=10, inputCol="x", outputCol="y"),
    ]
    scores = scoring.score_profiles(profiled)
    for row in Pipeline(stages=stages).fit(scores).transform(scores).collect():
        assert row.density_scaled == pytest.approx(row.y[0])


@pytest.mark.parametrize("values", [[0.3], [0.3, 0.3, 0.3]])
def test_equal_densities_score_zero(spark, values):
    density_df = materialize(make_density_df(spark, values))
    assert_rows(
        scoring.score_profiles(density_df)
        .select("density_scaled", "log_density_scaled")
        .distinct(),
        [(0.0, 0.0)],
    )
    assert_rows(
        scoring.score_robust_popularity(density_df).select("popularity").distinct(),
        [(0.0,)],
    )
    assert_rows(
        scoring.score_rank_popularity(density_df).select("popularity").distinct(),
        [(0.0,)],
    )


def test_robust_popularity_falls_back_to_standard_deviation(spark):
    outlier = (
        scoring.score_robust_popularity(make_density_df(spark, [1.0] * 8 + [1000.0]))
        .filter("poi_id = '8'")
        .first()
    )
    assert outlier.popularity == pytest.approx(10 * math.tanh(3))


def test_rounds_half_away_from_zero(spark):
    assert_rows(
        scoring.round_for_display(make_density_df(spark, [0.0625, -0.0625])),
        [("0", 0.063), ("1", -0.063)],
    )


def assert_minimum_enclosing_circle(circle, points):
    """Assert that the circle encloses all points and is minimal, i.e. no gap between boundary points exceeds 180 degrees."""
    offsets = np.array(points) - (circle.centre_lat, circle.centre_lon)
    distances = np.hypot(*offsets.T)
    assert circle.request_count == len(points)
    assert distances.max() == pytest.approx(circle.circle_radius, rel=1e-9, abs=1e-12)
    if circle.circle_radius:
        angles = np.sort(
            np.arctan2(*offsets[distances >= circle.circle_radius * (1 - 1e-9)].T)
        )
        assert np.diff(angles, append=angles[0] + math.tau).max() <= math.pi + 1e-7


@pytest.mark.parametrize("tables", ["awkward_dir", "larger_sample_dir"])
def test_enclosing_circles_contain_all_requests_and_are_minimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"SELECT poi_id, list([latitude, longitude]) FROM ({inputs_sql.LABELLED_REQUESTS}) GROUP BY 1"
    points_by_poi = dict(fetch_sql_rows(data_dir, query))
    circles = poi_smallest_circle(spark, data_dir).collect()
    assert sorted(circle.poi_id for circle in circles) == sorted(points_by_poi)
    for circle in circles:
        assert_minimum_enclosing_circle(circle, points_by_poi[circle.poi_id])


def test_enclosing_circles_of_degenerate_shapes(spark):
    shapes = {
        "point": [(2.0, 3.0)] * 3,
        "line": [(step / 8, step / 4) for step in range(40)],
        "square": [
            (float(lat), float(lon)) for lat, lon in combinations([0, 1, 0, 1], 2)
        ],
        "ring": [(7 + math.cos(step), math.sin(step)) for step in range(500)],
    }
    rows = [
        (name, *point, 0.0, 0.0) for name, points in shapes.items() for point in points
    ]
    labelled = spark.createDataFrame(
        rows, ["poi_id", "latitude", "longitude", "poi_lat", "poi_lon"]
    )
    circles = {
        circle.poi_id: circle
        for circle in compute_enclosing_circles(labelled).collect()
    }
    assert circles["point"].circle_density is None
    for name, points in shapes.items():
        assert_minimum_enclosing_circle(circles[name], points)
