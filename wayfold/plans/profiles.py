"""Jobs that label cleaned requests using the ``pois`` table and profile each POI's requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import enclosing, grids, profiles, proximity
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.incremental import DailyLoader
from wayfold.operators.labelling import (
    POI_DETAIL_COLUMNS,
    build_poi_index,
    label_requests,
    with_position,
)
from wayfold.plans.inputs import (
    load_labelled_requests,
    load_pois,
    load_poi_profiles,
    load_requests,
)
from wayfold.sources.results import write_result
from wayfold.sources.tables import read_table
from wayfold.workspace import resolve_output_dir


def nearest_poi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned requests with their nearest POI and the distance to it, and return the labels."""
    labelled = label_requests(
        clean_requests(read_table(spark, data_dir, "requests")),
        load_pois(spark, data_dir),
    )
    result = write_result(labelled.drop(*POI_DETAIL_COLUMNS), output_dir, "nearest_poi")
    return result.select("request_id", "poi_id", "distance")


def poi_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each POI's distance mean and standard deviation, radius of influence, request count and density."""
    return write_result(load_poi_profiles(spark, data_dir), output_dir, "poi_profile")


def poi_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of the distances from each POI to its requests."""
    return load_poi_profiles(spark, data_dir).select(
        "poi_id", "avg_distance", "stddev_distance"
    )


def poi_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radius of the circle centred on each POI that contains all its requests."""
    return load_poi_profiles(spark, data_dir).select("poi_id", "radius")


def poi_request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each POI's requests; the count is null for a POI with no requests."""
    return load_poi_profiles(spark, data_dir).select("poi_id", "request_count")


def farthest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each POI's farthest requests, which determine its radius."""
    return profiles.find_farthest_requests(load_labelled_requests(spark, data_dir))


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests whose distance is more than three standard deviations above their POI's mean."""
    return profiles.find_distance_outliers(load_labelled_requests(spark, data_dir))


def idle_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the POIs with no assigned requests, along with the cause."""
    pois = load_pois(spark, data_dir)
    return profiles.find_idle_pois(load_labelled_requests(spark, data_dir, pois), pois)


def trimmed_poi_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each POI using its 95th-percentile radius, which is robust to distance outliers."""
    return profiles.compute_trimmed_profiles(load_labelled_requests(spark, data_dir))


def great_circle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile POIs by great-circle distance in km, and count the requests that planar distance assigns to another POI."""
    pois = load_pois(spark, data_dir)
    return profiles.profile_by_great_circle(
        load_labelled_requests(spark, data_dir, pois), pois
    )


def profile_by_cleaning_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every POI under each cleaning policy to show how sensitive the results are to the policy."""
    return profiles.profile_by_policy(
        load_requests(spark, data_dir), load_pois(spark, data_dir)
    )


def suspicious_share_by_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each POI's raw requests that are suspicious, and count the devices that send them."""
    return profiles.compute_suspicious_share(
        load_requests(spark, data_dir, "device_id"), load_pois(spark, data_dir)
    )


def poi_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute where each POI's requests would be reassigned if it closed, and the average extra distance."""
    points = with_position(clean_requests(load_requests(spark, data_dir)))
    return profiles.compute_closure_impact(points, load_pois(spark, data_dir))


def poi_circle_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests assigned to other POIs that fall within each POI's circle of influence."""
    return proximity.compute_circle_overlaps(load_labelled_requests(spark, data_dir))


def poi_smallest_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum enclosing circle of each POI's requests, for comparison with the POI-centred circle."""
    return enclosing.compute_enclosing_circles(load_labelled_requests(spark, data_dir))


def request_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map at 1, 8 and 64 cells per degree, with the most frequent POI in each cell."""
    return grids.build_heat_map(load_labelled_requests(spark, data_dir))


def request_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions of high request density and their requests' mean distance to the nearest POI."""
    return grids.find_hotspots(load_labelled_requests(spark, data_dir))


def incremental_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Incrementally load the unprocessed days of the request log, and return the POI profiles as of each day.

    Set ``last_day`` to the last complete day to avoid loading a day that is still receiving data. Requests
    that arrive after their day was loaded are written to ``late_requests``.
    """
    loader = DailyLoader(
        spark,
        resolve_output_dir(spark, output_dir),
        build_poi_index(load_pois(spark, data_dir)),
    )
    loader.catch_up(read_table(spark, data_dir, "requests"), last_day)
    return loader.history()
