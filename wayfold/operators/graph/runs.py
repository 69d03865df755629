"""Validate the run log against the dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.traversal import TaskGraph
from wayfold.operators.skew import join_skewed


def find_order_violations(graph: TaskGraph, runs: DataFrame) -> DataFrame:
    """Return edges whose ``dst`` first started before ``src`` first completed, including when ``src`` never did."""
    edges = graph.edges.filter("src != dst")
    edge_times = join_skewed(
        edges, _get_first_event_times(runs, "started", "dst"), ["dst"]
    )
    edge_times = join_skewed(
        edge_times, _get_first_event_times(runs, "completed", "src"), ["src"], "left"
    )
    violations = edge_times.filter(
        "src_completed_at IS NULL OR src_completed_at > dst_started_at"
    )
    return violations.select("src", "dst", "dst_started_at", "src_completed_at")


def _get_first_event_times(
    runs: DataFrame, run_state: str, endpoint_col: str
) -> DataFrame:
    events = runs.filter(F.col("run_state") == run_state).filter("task_id IS NOT NULL")
    return (
        events.groupBy("task_id")
        .agg(F.min("event_at"))
        .toDF(endpoint_col, f"{endpoint_col}_{run_state}_at")
    )
