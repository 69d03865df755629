"""Jobs on the POI catalog, which may be as large as the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import duplicates, nearby, profiles, scoring
from wayfold.operators.catalog import (
    VersionedCatalog,
    find_changed_labels,
    validate_changes,
    get_label_table,
)
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.labelling import (
    build_poi_index,
    build_approx_poi_index,
    label_points,
    with_position,
)
from wayfold.plans.inputs import load_pois, load_requests
from wayfold.sources.results import write_result
from wayfold.sources.tables import read_table
from wayfold.workspace import materialize, resolve_output_dir

# Distances in degrees: about 200 metres and 20 metres, respectively.
NEARBY_RADIUS = 0.002
DUPLICATE_DISTANCE = 0.0002

LABEL_COLUMNS = ["request_id", "poi_id", "distance"]


def catalog_nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every cleaned request with its exact nearest catalog POI, with no distance limit."""
    return label_points(
        _load_request_points(spark, data_dir),
        build_poi_index(_load_catalog(spark, data_dir)),
    ).select(*LABEL_COLUMNS)


def approx_catalog_nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label requests using a cheaper approximate search, within 1.1 times the nearest distance plus 0.0005 degrees."""
    return label_points(
        _load_request_points(spark, data_dir),
        build_approx_poi_index(_load_catalog(spark, data_dir)),
    ).select(*LABEL_COLUMNS)


def catalog_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the catalog POIs and scale their popularity linearly from -10 to 10 by density rank."""
    labelled_df = label_points(
        _load_request_points(spark, data_dir).drop("request_id"),
        build_poi_index(_load_catalog(spark, data_dir)),
    )
    profiles_df = profiles.add_derived_measures(
        profiles.compute_distance_moments(labelled_df)
    )
    return scoring.score_rank_popularity(
        profiles_df.select("poi_id", "request_count", "radius", "density")
    )


def catalog_requests_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned requests and devices within ``NEARBY_RADIUS`` of each catalog POI, even if another is nearer."""
    points_df = with_position(
        clean_requests(load_requests(spark, data_dir, "device_id"))
    )
    return nearby.count_requests_within_radius(
        points_df, _load_catalog(spark, data_dir), NEARBY_RADIUS
    )


def shadowed_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog POIs that can never be assigned a request because an earlier POI has the same coordinates."""
    return profiles.find_shadowed_pois(_load_catalog(spark, data_dir))


def catalog_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries with identical or nearly identical coordinates, which split one place's requests."""
    return duplicates.find_duplicate_groups(
        _load_catalog(spark, data_dir), DUPLICATE_DISTANCE
    )


def catalog_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge added, moved and removed POIs into the stored catalog, and quarantine invalid changes."""
    return _build_merged_catalog(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    ).read()


def catalog_relabel_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored request labels to reflect catalog changes, and return the labels that changed.

    Each label batch uses the catalog version it was computed from as its batch ID.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    catalog = _build_merged_catalog(spark, data_dir, output_dir)
    label_table = get_label_table(spark, output_dir)
    if not label_table.versions():
        label_table.upsert(
            label_points(
                _load_request_points(spark, data_dir),
                build_poi_index(catalog.read(version=0)),
            ),
            batch=0,
        )
    old_pois_df = catalog.read(version=max(label_table.versions()))
    changed_df = find_changed_labels(
        label_table.read(), old_pois_df, materialize(catalog.read())
    )
    changed_df = write_result(changed_df, output_dir, "changed_labels")
    label_table.upsert(
        changed_df.drop("old_poi_id", "old_distance"), batch=catalog.version()
    )
    return changed_df.selectExpr(
        "request_id",
        "old_poi_id",
        "old_distance",
        "poi_id AS new_poi_id",
        "distance AS new_distance",
    )


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_pois(spark, data_dir, "poi_catalog")


def _load_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_position(clean_requests(load_requests(spark, data_dir))).select(
        "request_id", "latitude", "longitude"
    )


def _build_merged_catalog(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedCatalog:
    catalog = VersionedCatalog(spark, output_dir)
    catalog.initialise(_load_catalog(spark, data_dir))
    changes_df = validate_changes(read_table(spark, data_dir, "poi_changes"))
    write_result(changes_df.filter("fault IS NOT NULL"), output_dir, "invalid_changes")
    catalog.merge(changes_df.filter("fault IS NULL"))
    return catalog
