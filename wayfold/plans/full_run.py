"""The end-to-end analysis pipeline as a single job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators import scoring
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.graph.routes import all_paths
from wayfold.operators.labelling import POI_DETAIL_COLUMNS, label_requests
from wayfold.operators.profiles import profile_pois
from wayfold.plans.inputs import load_pois, load_task_graph, task_jobs
from wayfold.session import run_concurrently
from wayfold.sources.results import write_result, write_text_report
from wayfold.sources.tables import read_table
from wayfold.workspace import resolve_output_dir


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, label, profile, score, report and enumerate paths; write all six results and return their row counts.

    All inputs are validated before anything is written, and each step reads its upstream step's stored output.
    """
    requests = read_table(spark, data_dir, "requests")
    pois = load_pois(spark, data_dir)
    graph = load_task_graph(spark, data_dir)
    jobs = task_jobs(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    results, paths = run_concurrently(
        spark,
        lambda: _analyse_log(requests, pois, output_dir),
        lambda: write_result(all_paths(graph, jobs), output_dir, "graph_all_paths"),
    )
    row_counts = [
        df.select(F.lit(name).alias("result_name"), F.count("*").alias("row_count"))
        for name, df in {**results, "graph_all_paths": paths}.items()
    ]
    return reduce(DataFrame.union, row_counts)


def _analyse_log(
    requests: DataFrame, pois: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    results = {}

    def write_step(name: str, df: DataFrame, writer=write_result) -> DataFrame:
        results[name] = writer(df, output_dir, name)
        return results[name]

    cleaned = write_step("clean_chained", clean_requests(requests))
    labelled = write_step(
        "nearest_poi", label_requests(cleaned, pois).drop(*POI_DETAIL_COLUMNS)
    )
    profiles = write_step("poi_profile", profile_pois(labelled, pois))
    write_step(
        "poi_scores", scoring.round_for_display(scoring.score_profiles(profiles))
    )
    write_step(
        "density_report", scoring.diagnose_densities(profiles), write_text_report
    )
    return results
