"""Approximate jobs that accept a documented error in exchange for lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import estimates
from wayfold.operators.labelling import label_requests
from wayfold.plans.inputs import load_labelled_requests, load_pois
from wayfold.sources.results import write_result
from wayfold.sources.tables import read_table


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of request distance for each POI."""
    return estimates.estimate_distance_quantiles(
        load_labelled_requests(spark, data_dir)
    )


def approx_poi_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of each POI's devices and locations, and estimate distinct counts per day and overall."""
    requests_df = read_table(
        spark, data_dir, "requests", "lat", "lon", "device_id", "logged_at"
    )
    sketches_df = estimates.build_reach_sketches(
        label_requests(requests_df, load_pois(spark, data_dir))
    )
    return estimates.estimate_reach(
        write_result(sketches_df, output_dir, "reach_summaries")
    )


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter locations in the request log, such as gateways and fallback positions."""
    return estimates.find_hot_locations(
        read_table(spark, data_dir, "requests", "lat", "lon")
    )


def sample_requests_per_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform, reproducible sample of up to 100 requests per POI, for plotting."""
    return estimates.sample_per_poi(load_labelled_requests(spark, data_dir))
