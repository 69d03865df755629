"""Tests for incremental catalog updates and duplicate POI grouping."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows, fetch_sql_rows
from wayfold.operators.catalog import (
    VersionedCatalog,
    validate_changes,
    get_label_table,
    filter_points_near_edits,
)
from wayfold.operators.duplicates import find_duplicate_groups
from wayfold.plans import catalog, catalog_sql, inputs_sql
from wayfold.plans.inputs import load_pois
from wayfold.sources.results import read_result
from wayfold.sources.tables import read_table


def make_catalog_df(spark, coords):
    pois_pdf = pd.DataFrame(coords, columns=["poi_lat", "poi_lon"]).reset_index(
        names="poi_order"
    )
    return spark.createDataFrame(pois_pdf.assign(poi_id=pois_pdf.poi_order.astype(str)))


def test_merge_handles_late_and_duplicate_changes(spark, awkward_dir, tmp_path):
    versioned_catalog = VersionedCatalog(spark, str(tmp_path))
    versioned_catalog.initialise(load_pois(spark, awkward_dir, "poi_catalog"))
    changes_df = validate_changes(read_table(spark, awkward_dir, "poi_changes")).where(
        "fault IS NULL"
    )
    for minute in (2, 0, 1, 0):
        versioned_catalog.merge(changes_df.where(F.minute("changed_at") == minute))
    assert_matches_sql(
        versioned_catalog.read(), awkward_dir, catalog_sql.MERGED_CATALOG
    )


def test_relabelling_matches_full_recompute_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    assert (
        catalog.catalog_relabel_changes(spark, awkward_dir, str(tmp_path)).count() > 0
    )
    assert (
        catalog.catalog_relabel_changes(spark, awkward_dir, str(tmp_path)).count() == 0
    )
    recompute_sql = inputs_sql.label_requests_sql(
        inputs_sql.CLEAN_REQUESTS, catalog_sql.MERGED_CATALOG
    )
    labels_df = (
        get_label_table(spark, str(tmp_path))
        .read()
        .select("request_id", "poi_id", "distance")
    )
    assert_rows(
        labels_df,
        fetch_sql_rows(
            awkward_dir, f"SELECT request_id, poi_id, distance FROM ({recompute_sql})"
        ),
    )
    faults_df = (
        read_result(spark, str(tmp_path), "invalid_changes").select("fault").distinct()
    )
    assert_rows(faults_df, [("no_poi_id",), ("bad_position",), ("unknown_kind",)])


def test_prunes_distant_requests_for_large_edit_batch(spark):
    rng = np.random.default_rng(0)
    existing_pois = rng.uniform(0, 10, (400, 2))
    added_pois = rng.uniform(0, 1, (2000, 2))
    points = rng.uniform(0, 10, (900, 2))
    dist_to_existing, dist_to_added = (
        np.linalg.norm(points[:, None] - pois, axis=2).min(axis=1)
        for pois in (existing_pois, added_pois)
    )
    labels_pdf = pd.DataFrame(points, columns=["latitude", "longitude"]).assign(
        old_poi_id="0", old_distance=dist_to_existing
    )
    catalog_dfs = make_catalog_df(spark, existing_pois), make_catalog_df(
        spark, np.vstack([existing_pois, added_pois])
    )
    candidates_df = filter_points_near_edits(
        spark.createDataFrame(labels_pdf.reset_index(names="request_id")), *catalog_dfs
    )
    candidate_ids = [row.request_id for row in candidates_df.collect()]
    assert (
        set()
        < set(np.flatnonzero(dist_to_added <= dist_to_existing))
        <= set(candidate_ids)
        and points[candidate_ids].max() < 4
    )


def test_groups_dense_clusters_near_distance_threshold(spark):
    rng = np.random.default_rng(0)
    centres = (
        np.array([(row - col, row + col) for row in range(7) for col in range(7)])
        * 1.75e-4
    )
    angles = rng.uniform(0, 2 * np.pi, size=(len(centres), 25))
    radii = rng.uniform(2.2e-5, 2.55e-5, size=(len(centres), 1, 1))
    offsets = np.stack([np.cos(angles), np.sin(angles)], axis=-1) * radii
    coords = (centres[:, None] + offsets).reshape(-1, 2)
    adjacency = np.sqrt(((coords[:, None] - coords) ** 2).sum(axis=2)) <= 0.0002
    group_ids = np.arange(len(coords))
    for _ in range(2 * len(centres)):
        group_ids = np.where(adjacency, group_ids, len(coords)).min(axis=1)
    assert 3 < len(set(group_ids)) < len(centres) - 3
    expected = [
        (str(poi_id), str(group_id), int((group_ids == group_id).sum()))
        for poi_id, group_id in enumerate(group_ids)
    ]
    assert_rows(find_duplicate_groups(make_catalog_df(spark, coords), 0.0002), expected)


def test_groups_dense_hotspot_without_pairwise_join(spark):
    coords = np.random.default_rng(1).uniform(0, 0.0005, size=(100_000, 2))
    groups_df = find_duplicate_groups(make_catalog_df(spark, coords), 0.0002)
    assert_rows(
        groups_df.groupBy("group_poi_id", "group_size").count(),
        [("0", 100_000, 100_000)],
    )
