"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.cleaning import TIME_LOCATION_KEYS, clean_requests
from wayfold.operators.graph.traversal import TaskGraph
from wayfold.operators.labelling import label_requests, parse_pois
from wayfold.operators.profiles import profile_pois
from wayfold.sources.tables import read_table


def load_requests(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the ID, time and location columns of the raw requests, plus any ``extra_columns``."""
    return read_table(
        spark, data_dir, "requests", "request_id", *TIME_LOCATION_KEYS, *extra_columns
    )


def load_pois(spark: SparkSession, data_dir: str, table: str = "pois") -> DataFrame:
    """Load a POI table and parse its coordinates as numbers."""
    return parse_pois(read_table(spark, data_dir, table))


def load_labelled_requests(
    spark: SparkSession, data_dir: str, pois: DataFrame | None = None
) -> DataFrame:
    """Load and clean the requests, then label them using the given parsed POIs (default: the ``pois`` table)."""
    pois = load_pois(spark, data_dir) if pois is None else pois
    return label_requests(clean_requests(load_requests(spark, data_dir)), pois)


def load_poi_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile of every POI in the ``pois`` table."""
    pois = load_pois(spark, data_dir)
    return profile_pois(load_labelled_requests(spark, data_dir, pois), pois)


def load_task_graph(spark: SparkSession, data_dir: str) -> TaskGraph:
    """Load the task dependency graph."""
    return TaskGraph(read_table(spark, data_dir, "task_edges"))


def task_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questions about the graph, one row per starting task."""
    return read_table(spark, data_dir, "task_jobs", "job_id", "start_id", "goal_id")
