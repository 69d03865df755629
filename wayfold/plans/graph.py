"""Jobs on the task dependency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.graph import planning, routes, runs, structure
from wayfold.operators.graph.traversal import TaskGraph, check_edges
from wayfold.plans.inputs import load_task_graph, task_jobs
from wayfold.sources.results import write_result
from wayfold.sources.tables import read_table
from wayfold.workspace import resolve_output_dir


def graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated edges, validated against the task list, and quarantine rows with a null endpoint."""
    output_dir = resolve_output_dir(spark, output_dir)
    raw_edges = read_table(spark, data_dir, "task_edges")
    write_result(
        raw_edges.filter("src IS NULL OR dst IS NULL"), output_dir, "rejected_edges"
    )
    checked_edges = check_edges(
        TaskGraph(raw_edges), read_table(spark, data_dir, "task_list")
    )
    return write_result(checked_edges, output_dir, "graph_edges")


def graph_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that directly depend on each job's starting tasks."""
    return routes.find_successors(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_all_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every route from each starting task to its goal."""
    paths = routes.all_paths(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )
    return write_result(paths, output_dir, "graph_all_paths")


def graph_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the routes from each starting task that run out before they meet the goal."""
    return routes.find_dead_ends(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the most direct route from each starting task to its goal."""
    return routes.shortest_paths(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths from each start task to its goal, even when there are too many to enumerate."""
    return routes.count_paths(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_prerequisites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive dependencies of each job's goal."""
    return planning.find_prerequisites(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tasks that are necessary and sufficient to reach each job's goal from its start tasks."""
    return planning.find_pending_tasks(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_task_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each job's pending tasks in topological order, and report the jobs blocked by a cycle."""
    output_dir = resolve_output_dir(spark, output_dir)
    ordered_tasks = planning.task_order(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )
    ordered_tasks = write_result(ordered_tasks, output_dir, "graph_task_order")
    write_result(planning.blocked_jobs(ordered_tasks), output_dir, "blocked_jobs")
    return ordered_tasks


def graph_critical_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's critical path: the longest chain of pending tasks, which bounds how soon it can finish."""
    return planning.find_critical_chains(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir)
    )


def graph_resume_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a single execution plan for all goals that skips completed tasks and runs shared tasks once."""
    run_log = read_table(spark, data_dir, "task_runs", "task_id", "run_state")
    plan = planning.build_resume_plan(
        load_task_graph(spark, data_dir), task_jobs(spark, data_dir), run_log
    )
    return write_result(plan, output_dir, "graph_resume_plan")


def graph_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the run log for tasks that started before a direct prerequisite had completed."""
    return runs.find_order_violations(
        load_task_graph(spark, data_dir), read_table(spark, data_dir, "task_runs")
    )


def graph_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks in cycles, grouped by strongly connected component; an acyclic graph returns no rows."""
    return structure.find_cyclic_tasks(load_task_graph(spark, data_dir))


def graph_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tasks to topological levels; tasks on the same level can run in parallel."""
    return structure.compute_task_levels(
        load_task_graph(spark, data_dir), read_table(spark, data_dir, "task_list")
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tasks into weakly connected components, which can be scheduled independently."""
    return structure.find_task_components(
        load_task_graph(spark, data_dir), read_table(spark, data_dir, "task_list")
    )


def graph_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream tasks and jobs that each task would block if it failed."""
    task_list = read_table(spark, data_dir, "task_list")
    return structure.compute_downstream_impact(
        load_task_graph(spark, data_dir), task_list, task_jobs(spark, data_dir)
    )


def graph_redundant_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the declared dependencies that are transitively implied by other dependencies."""
    return structure.find_redundant_edges(load_task_graph(spark, data_dir))
