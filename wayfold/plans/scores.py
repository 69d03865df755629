"""Jobs that compute popularity scores and density diagnostics from POI profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators import scoring
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.labelling import label_requests
from wayfold.operators.profiles import compute_distance_moments, add_derived_measures
from wayfold.operators.scoring import DensityScale
from wayfold.plans.inputs import load_pois, load_poi_profiles, load_requests
from wayfold.sources.results import PartitionedTable, write_result, write_text_report
from wayfold.workspace import materialize, resolve_output_dir

TRAINING_DAYS = 7


def active_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of scorable POIs, i.e. those with a non-null density."""
    return scoring.filter_scorable_profiles(load_poi_profiles(spark, data_dir))


def poi_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the popularity report: each scorable POI's profile, with min-max scaled density and log density."""
    return write_result(_build_score_report(spark, data_dir), output_dir, "poi_scores")


def density_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each scorable POI's density to [-10, 10]."""
    return _build_score_report(spark, data_dir).select(
        "poi_id", "density", "density_scaled"
    )


def density_log_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each scorable POI's log density to [-1, 1]."""
    return _build_score_report(spark, data_dir).select(
        "poi_id", "log_density", "log_density_scaled"
    )


def popularity_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score popularity in [-10, 10] with robust scaling, so that outliers don't compress the other scores."""
    return scoring.score_robust_popularity(load_poi_profiles(spark, data_dir))


def density_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a text report of which POIs are scorable and how many orders of magnitude separate their densities."""
    return write_text_report(
        scoring.diagnose_densities(load_poi_profiles(spark, data_dir)),
        output_dir,
        "density_report",
    )


def daily_poi_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Score each day independently into a date-partitioned table. If ``days`` is given, recompute only those."""
    requests = load_requests(spark, data_dir, "logged_at").withColumn(
        "log_date", F.col("logged_at").cast("date")
    )
    if days:
        requests = requests.filter(F.col("log_date").isin(*days))
    scores = scoring.score_profiles_by_group(
        _profile_by_period("log_date", requests, load_pois(spark, data_dir)),
        ["log_date"],
    ).select(
        "log_date",
        "poi_id",
        "request_count",
        "radius",
        "density",
        "density_scaled",
        "log_density_scaled",
    )
    table = PartitionedTable(spark, output_dir, "daily_poi_scores", scores.schema)
    table.replace(scores, "log_date", days)
    return table.read()


def density_scaler_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the density scaler on the log's first week, save it, and use it to score the later traffic."""
    output_dir = resolve_output_dir(spark, output_dir)
    requests = load_requests(spark, data_dir, "logged_at")
    log_date = F.col("logged_at").cast("date")
    first_date = F.lit(requests.agg(F.min(log_date)).first()[0]).cast("date")
    split_requests = requests.withColumn(
        "training", F.datediff(log_date, first_date) < TRAINING_DAYS
    )
    profiles = materialize(
        scoring.filter_scorable_profiles(
            _profile_by_period("training", split_requests, load_pois(spark, data_dir))
        )
    )
    DensityScale.fit(profiles.filter("training")).save(spark, output_dir)
    scored = DensityScale.load(spark, output_dir).transform(
        profiles.filter("NOT training")
    )
    return scored.select("poi_id", "density", "density_scaled", "log_density_scaled")


def _build_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.round_for_display(
        scoring.score_profiles(load_poi_profiles(spark, data_dir))
    )


def _profile_by_period(
    period_column: str, requests: DataFrame, pois: DataFrame
) -> DataFrame:
    """Clean, label and profile the requests of each period independently, in a single pass."""
    return add_derived_measures(
        compute_distance_moments(
            label_requests(clean_requests(requests, [period_column]), pois),
            [period_column],
        )
    )
