"""Jobs that fit models to the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.models import decay, hypotheses, sites
from wayfold.models.outliers import PositionDensityModel
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.labelling import label_requests, with_position
from wayfold.plans.inputs import load_labelled_requests, load_pois, load_requests
from wayfold.sources.results import SnapshotTable, write_result
from wayfold.sources.tables import read_table
from wayfold.workspace import materialize, resolve_output_dir


def poi_hypothesis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test hypotheses on why POIs differ in popularity, and write a report of assumptions, steps and conclusions."""
    output_dir = resolve_output_dir(spark, output_dir)
    pois = load_pois(spark, data_dir)
    labelled = label_requests(
        clean_requests(load_requests(spark, data_dir, "device_id", "logged_at")), pois
    )
    findings = hypotheses.evaluate_hypotheses(
        hypotheses.compute_poi_features(labelled, pois)
    )
    findings = write_result(findings, output_dir, "hypothesis_findings")
    SnapshotTable(spark, output_dir, "hypothesis_report").replace(
        hypotheses.format_report(findings), "text"
    )
    return findings


def distance_decay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the decay of each POI's request density with distance."""
    return decay.fit_distance_decay(load_labelled_requests(spark, data_dir))


def propose_poi_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose the same number of POI sites at locations closer to demand, and write them as a POI list."""
    proposed_sites = sites.propose_sites(load_labelled_requests(spark, data_dir))
    write_result(sites.sites_to_pois(proposed_sites), output_dir, "proposed_pois")
    return proposed_sites


def request_outlier_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a density model of request positions, then score every request for outlier detection."""
    output_dir = resolve_output_dir(spark, output_dir)
    points = with_position(
        read_table(spark, data_dir, "requests", "request_id", "lat", "lon")
    )
    points = materialize(
        points.select("request_id", "latitude", "longitude").distinct()
    )
    PositionDensityModel.fit(points).save(output_dir)
    return PositionDensityModel.load(spark, output_dir).transform(points)
