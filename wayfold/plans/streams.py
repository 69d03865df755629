"""Jobs that read an input table as a stream and stop once all available data is processed.

When rerun with the same ``output_dir``, each job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.cleaning import TIME_LOCATION_KEYS
from wayfold.operators.labelling import build_poi_index
from wayfold.plans.inputs import load_pois, load_task_graph
from wayfold.sources.tables import TABLE_COLUMN_TYPES, read_table
from wayfold.streaming import requests, tasks
from wayfold.streaming.runner import read_table_stream
from wayfold.workspace import resolve_output_dir


def stream_label_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label requests with their nearest POI as they arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    poi_index = build_poi_index(load_pois(spark, data_dir))
    return requests.build_label_stream(
        _read_request_stream(spark, data_dir, output_dir), poi_index, output_dir
    ).catch_up()


def stream_clean_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the request stream by time and location."""
    output_dir = resolve_output_dir(spark, output_dir)
    return requests.build_deduplication_stream(
        _read_request_stream(spark, data_dir, output_dir), output_dir
    ).catch_up()


def stream_suspicious_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the time and location keys that occur more than once."""
    output_dir = resolve_output_dir(spark, output_dir)
    return requests.build_suspicious_group_stream(
        _read_request_stream(spark, data_dir, output_dir), output_dir
    ).catch_up()


def stream_poi_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each POI's profile and popularity score from the request stream."""
    output_dir = resolve_output_dir(spark, output_dir)
    poi_index = build_poi_index(load_pois(spark, data_dir))
    return requests.build_profile_stream(
        _read_request_stream(spark, data_dir, output_dir), poi_index, output_dir
    ).catch_up()


def stream_hourly_poi_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each POI's traffic per hour of device time, quarantining late and misdated requests."""
    output_dir = resolve_output_dir(spark, output_dir)
    poi_index = build_poi_index(load_pois(spark, data_dir))
    return requests.build_hourly_traffic_stream(
        _read_request_stream(spark, data_dir, output_dir), poi_index, output_dir
    ).catch_up()


def stream_job_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Plan jobs as they arrive, and revise a plan when more of its starting tasks become known."""
    output_dir = resolve_output_dir(spark, output_dir)
    jobs = read_table_stream(
        spark, data_dir, "task_jobs", ["job_id", "start_id", "goal_id"], output_dir
    )
    return tasks.build_plan_stream(
        jobs, load_task_graph(spark, data_dir), output_dir
    ).catch_up()


def stream_ready_tasks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each task's status (done, running, ready or waiting) from the run log."""
    output_dir = resolve_output_dir(spark, output_dir)
    runs = read_table_stream(
        spark, data_dir, "task_runs", list(TABLE_COLUMN_TYPES["task_runs"]), output_dir
    )
    task_list = read_table(spark, data_dir, "task_list")
    return tasks.build_status_stream(
        runs, load_task_graph(spark, data_dir), task_list, output_dir
    ).catch_up()


def _read_request_stream(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    return read_table_stream(
        spark,
        data_dir,
        "requests",
        ["request_id", *TIME_LOCATION_KEYS, "logged_at"],
        output_dir,
    )
