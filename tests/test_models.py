"""Tests for fitted models, evaluated against their objective function or on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_rows, fetch_sql_rows
from wayfold.models.hypotheses import (
    HYPOTHESES,
    Hypothesis,
    compute_poi_features,
    evaluate_hypotheses,
)
from wayfold.models.outliers import PositionDensityModel
from wayfold.models.sites import propose_sites
from wayfold.operators.labelling import build_poi_index, label_points, parse_pois
from wayfold.plans import inputs_sql, models
from wayfold.plans.inputs import load_labelled_requests
from wayfold.sources.results import read_result
from wayfold.workspace import materialize


def assert_converged(sites, points, baseline_cost):
    centroids = np.array([(site.site_lat, site.site_lon) for site in sites])
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = sq_distances.argmin(axis=1)
    assert [site.site_id for site in sites] == list(range(len(sites)))
    assert [site.request_count for site in sites] == np.bincount(assignments).tolist()
    assert min(site.request_count for site in sites) >= 1
    assert [site.squared_distance for site in sites] == pytest.approx(
        np.bincount(assignments, sq_distances.min(axis=1))
    )
    cost = sq_distances.min(axis=1).sum()
    clusters = [points[assignments == site_id] for site_id in set(assignments)]
    recentred_cost = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert 0.99 * cost <= recentred_cost and cost <= baseline_cost


def test_proposed_sites_reduce_squared_distance_to_requests(
    spark, sample_dir, tmp_path
):
    nearby = f"SELECT latitude, longitude, distance, poi_order FROM ({inputs_sql.LABELLED_REQUESTS}) WHERE distance <= 5"
    nearby = np.array(fetch_sql_rows(sample_dir, nearby))
    sites = sorted(models.propose_poi_sites(spark, sample_dir, str(tmp_path)).collect())
    assert len(sites) == len(set(nearby[:, 3]))
    assert_converged(sites, nearby[:, :2], (nearby[:, 2] ** 2).sum())
    saved_pois = parse_pois(read_result(spark, str(tmp_path), "proposed_pois"))
    assert sorted(row[1:] for row in saved_pois.collect()) == [
        site[:3] for site in sites
    ]


def test_empty_cluster_is_reseeded(spark):
    points = np.array([(0, lon) for lon in (-1.2, -1.1, -0.9, 0.9, 1.1, 1.2)])
    pois = pd.DataFrame(
        {
            "poi_id": list("abc"),
            "poi_order": [0, 1, 2],
            "poi_lat": 0.0,
            "poi_lon": [-2.0, 0.0, 2.0],
        }
    )
    requests = spark.createDataFrame(
        pd.DataFrame(points, columns=["latitude", "longitude"])
    )
    sites = sorted(
        propose_sites(
            label_points(requests, build_poi_index(spark.createDataFrame(pois)))
        ).collect()
    )
    assert len(sites) == 3
    assert_converged(sites, points, 4.52)


def test_outlier_model_on_held_out_positions(spark, larger_sample_dir):
    requests = materialize(
        load_labelled_requests(spark, larger_sample_dir).select(
            "request_id", "latitude", "longitude", "distance"
        )
    )
    train_df, test_df = requests.randomSplit([0.7, 0.3], seed=0)
    model = PositionDensityModel(materialize(PositionDensityModel.fit(train_df).cells))
    inliers = test_df.where("distance < 1")
    # Synthetic corruptions: a flipped longitude sign, and swapped latitude and longitude.
    corrupted = inliers.selectExpr("latitude", "-longitude AS longitude").union(
        inliers.select("longitude", "latitude")
    )

    def outlier_rate(points):
        return model.transform(points).selectExpr("avg(int(is_outlier))").first()[0]

    assert outlier_rate(inliers) < 0.01
    assert outlier_rate(corrupted) > 0.98


def test_outlier_model_returns_one_verdict_per_request(spark, awkward_dir):
    scored = models.request_outlier_model(spark, awkward_dir).collect()
    assert_rows(
        [row[:1] for row in scored],
        fetch_sql_rows(awkward_dir, "SELECT DISTINCT request_id FROM requests"),
    )
    assert all(
        row.is_outlier == (row.verdict != "normal") == (row.outlier_score > 0)
        for row in scored
    )
    verdicts = {(row.latitude, row.longitude): row.verdict for row in scored}
    expected = {
        (1.25, 1.5): "normal",
        (-30, 60): "unusual",
        (999, 999): "impossible",
        (None, 1.5): "unreadable",
    }
    assert {position: verdicts[position] for position in expected} == expected


def test_hypothesis_verdicts_match_simulated_effects(spark):
    rng = np.random.default_rng(0)
    predictor = rng.normal(size=200)
    correlated = predictor + rng.normal(size=200)
    features = pd.DataFrame(
        {
            "cause": predictor,
            "rising": correlated,
            "noise": rng.normal(size=200),
            "flat": 0.1,
        }
    )
    cases = {"supported": ("rising", 1), "contradicted": ("rising", -1)}
    cases |= {"inconclusive": ("noise", 1), "untestable": ("flat", 1)}
    hypotheses = [
        Hypothesis(name, "", "cause", effect, sign, "")
        for name, (effect, sign) in cases.items()
    ]
    results = evaluate_hypotheses(spark.createDataFrame(features), hypotheses).collect()
    assert [row.verdict for row in results] == list(cases)


@pytest.mark.parametrize("planted", [False, True])
def test_hypotheses_are_inconclusive_unless_effect_is_simulated(spark, planted):
    rng = np.random.default_rng(0)
    pois = pd.DataFrame(
        rng.uniform(0, 50, (300, 2)), columns=["poi_lat", "poi_lon"]
    ).reset_index(names="poi_order")
    counts = (10 ** rng.uniform(0, 2.5, len(pois))).astype(int)
    radii = 10 ** rng.uniform(-3, 0, len(pois)) * counts**planted
    poi_indices = np.repeat(pois.index, counts)
    requests = {
        "poi_id": poi_indices.astype(str),
        "distance": radii[poi_indices] * rng.random(len(poi_indices)),
        "device_id": pd.Series(
            rng.integers(0, 40, len(poi_indices)), dtype="Int64"
        ).replace(0, None),
        "logged_at": pd.to_datetime(rng.integers(0, 14, len(poi_indices)), unit="D"),
    }
    tables = (pd.DataFrame(requests), pois.assign(poi_id=pois.index.astype(str)))
    results = evaluate_hypotheses(
        compute_poi_features(*[spark.createDataFrame(pa.table(pdf)) for pdf in tables])
    ).collect()
    assert [row.hypothesis for row in results if row.verdict != "inconclusive"] == [
        "reach_adds_traffic"
    ] * planted
    assert results[0].poi_count == len(pois)


def test_hypothesis_report_matches_sql_and_is_written_as_text(
    spark, sample_dir, tmp_path
):
    results = {
        row.hypothesis: row
        for row in models.poi_hypothesis_report(
            spark, sample_dir, str(tmp_path)
        ).collect()
    }
    request_sql = f"""SELECT poi_id, log10(count(*) OVER poi + 1) AS y, avg(log10(nullif(distance, 0))) OVER poi AS x
                      FROM ({inputs_sql.LABELLED_REQUESTS}) WINDOW poi AS (PARTITION BY poi_id) QUALIFY x IS NOT NULL"""
    expected = fetch_sql_rows(
        sample_dir, f"SELECT count(DISTINCT poi_id), corr(y, x) FROM ({request_sql})"
    )[0]
    reach_result = results["reach_adds_traffic"]
    assert (reach_result.poi_count, reach_result.correlation) == pytest.approx(expected)
    report = "".join(
        part.read_text() for part in tmp_path.glob("hypothesis_report/*/part-*.txt")
    )
    assert all(
        hypothesis.claim in report and results[hypothesis.name].conclusion in report
        for hypothesis in HYPOTHESES
    )
