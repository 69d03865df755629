"""Compute each job's pending tasks and their execution order.

A job is a distinct ``(job_id, goal_id)`` with a non-null goal. All prerequisites of its start tasks
are treated as completed, so its pending tasks are the goal and the goal's remaining prerequisites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.ordering import (
    LONGEST_CHAIN_MEASURE,
    levels,
    topological_sort_groups,
)
from wayfold.operators.graph.traversal import TaskGraph, reach, reach_through_hubs
from wayfold.operators.ranking import top_n_per_group
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.session import run_concurrently
from wayfold.workspace import materialize

JOB = ["job_id", "goal_id"]
# Jobs with at most this many start tasks use one search per start task, shared across all jobs.
FEW_STARTS = 8


def find_prerequisites(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return the transitive prerequisites of each job's goal with their minimum hop counts, excluding the goal."""
    goals = _distinct_jobs(jobs)
    upstream = reach(
        goals.selectExpr("goal_id", "goal_id AS node"), graph.backward, ["goal_id"]
    ).filter("hops > 0")
    return join_many_to_many(upstream, goals, ["goal_id"]).selectExpr(
        *JOB, "node AS task_id", "hops"
    )


def find_pending_tasks(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return each job's pending tasks, with ``is_start`` flagging its start tasks.

    The backward search from a goal stops at the job's start tasks and at hubs. Its results are checked against
    the prerequisites of each start task, which are never expanded per job. Only pending hubs are traversed further.
    """
    starts = jobs.filter("goal_id IS NOT NULL").select(*JOB, "start_id").distinct()
    hubs, searches = run_concurrently(
        jobs.sparkSession,
        lambda: graph.gathering_hubs,
        lambda: _build_job_searches(starts),
    )
    goal_searches, start_searches = searches.filter("search.stops IS NOT NULL").drop(
        "node"
    ), searches.filter("search.stops IS NULL")
    start_flags = start_searches.selectExpr(*JOB, "node", "true AS is_start")
    # Seed start searches one hop upstream, so a task counts as its own prerequisite only if it is on a cycle.
    direct_prerequisites = graph.backward.follow(
        start_searches.select("search", "node").distinct()
    ).select("search", "next")
    seeds = goal_searches.selectExpr("search", "goal_id AS node").union(
        direct_prerequisites
    )
    reached = reach(
        seeds,
        hubs.up_to,
        ["search"],
        stop="array_contains(search.stops, node) <=> true",
    ).drop("hops")
    completed, start_searches = reached.filter(
        "search.stops IS NULL"
    ), start_searches.drop("node")
    if hubs.tasks is not None:
        completed_hubs = join_many_to_many(
            start_searches, hubs.met_by(completed), ["search"]
        )
        start_searches = materialize(
            start_searches.union(
                completed_hubs.selectExpr(*JOB, _search_key_sql("hub"))
            )
        )
        completed = completed.union(
            hubs.beyond.selectExpr(_search_key_sql("hub"), "node")
        )

    def exclude_completed(tasks: DataFrame) -> DataFrame:
        tasks = tasks.select(*JOB, "node")
        lookups = join_many_to_many(tasks, start_searches.distinct(), JOB, stored=True)
        completed_tasks = join_skewed(
            lookups, completed, ["node", "search"], "left_semi", stored=True
        )
        return tasks.join(completed_tasks, [*JOB, "node"], "left_anti")

    def add_start_flag(tasks: DataFrame) -> DataFrame:
        return tasks.join(start_flags, [*JOB, "node"], "left").fillna(
            {"is_start": False}
        )

    pending = exclude_completed(
        join_many_to_many(reached, goal_searches, ["search"], stored=True)
    )
    if hubs.tasks is not None:
        pending = materialize(pending)
        pending_hubs = hubs.met_by(add_start_flag(pending).filter("NOT is_start"))
        pending = pending.union(
            exclude_completed(join_many_to_many(hubs.beyond, pending_hubs, ["hub"]))
        ).distinct()
    return add_start_flag(pending).withColumnRenamed("node", "task_id")


def task_order(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return each job's pending tasks with their topological level and step; both are null if a cycle blocks the job."""
    ordered = topological_sort_groups(
        _get_pending_edges(graph, jobs), JOB, numbered=True
    )
    return ordered.selectExpr(
        *JOB, "node AS task_id", "if(step IS NULL, NULL, level) AS task_level", "step"
    )


def blocked_jobs(ordered_tasks: DataFrame) -> DataFrame:
    """Return the jobs in a ``task_order`` result that are blocked by a cycle, with their task counts."""
    return (
        ordered_tasks.filter("step IS NULL")
        .groupBy(*JOB)
        .agg(F.count("*").alias("task_count"))
    )


def build_job_plans(
    graph: TaskGraph, jobs: DataFrame, name: str = "CAST(task_id AS string)"
) -> DataFrame:
    """Return one row per job with its pending tasks in execution order as a comma-separated string.

    ``name`` is the SQL expression used to label each task. The string is null if a cycle blocks the job.
    """
    start_counts = (
        jobs.filter("goal_id IS NOT NULL")
        .groupBy(*JOB)
        .agg(F.count_distinct("start_id").alias("start_count"))
    )
    steps_sql = f"sort_array(collect_list(struct(step, {name} AS name)) FILTER (WHERE step IS NOT NULL))"
    plans = (
        task_order(graph, jobs)
        .groupBy(*JOB)
        .agg(F.count("*").alias("task_count"), F.expr(steps_sql).alias("steps"))
    )
    return start_counts.join(plans, JOB, "left").selectExpr(
        *start_counts.columns,
        "coalesce(task_count, 0) AS task_count",
        "CASE WHEN steps IS NULL THEN '' WHEN size(steps) > 0 THEN array_join(steps.name, ',') END AS task_order",
    )


def find_critical_chains(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return each runnable job's critical path (longest chain of pending tasks) and the size of its widest level."""
    ordered = topological_sort_groups(
        _get_pending_edges(graph, jobs), JOB, [LONGEST_CHAIN_MEASURE]
    )
    per_level = ordered.groupBy(*JOB, "level").agg(
        F.count("*").alias("tasks"),
        F.expr("max(if(node = goal_id, chain, NULL)) AS chain"),
    )
    per_job = per_level.groupBy(*JOB).agg(
        F.sum("tasks").alias("task_count"),
        F.max("chain").alias("chain"),
        F.max("tasks").alias("widest_level"),
    )
    # Every pending task has a path to the goal, so any cycle makes the goal's chain null.
    return per_job.filter("chain IS NOT NULL").selectExpr(
        *JOB,
        "task_count",
        "array_join(CAST(chain AS array<string>), '>') AS chain",
        "CAST(size(chain) AS bigint) AS chain_tasks",
        "widest_level",
    )


def build_resume_plan(graph: TaskGraph, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a single plan for all goals, skipping completed tasks, with each required task's job count and wave."""
    completed = (
        runs.filter("run_state = 'completed'").select("task_id").dropna().distinct()
    )
    remaining_graph = TaskGraph(
        materialize(
            join_skewed(graph.rows, completed.toDF("src"), ["src"], "left_anti")
        )
    )
    goals = (
        _distinct_jobs(jobs)
        .groupBy("goal_id")
        .count()
        .join(completed.toDF("goal_id"), "goal_id", "left_anti")
    )
    goals = materialize(goals.toDF("origin", "jobs"))
    hub_sets, shared_nodes, local_nodes = reach_through_hubs(
        goals, remaining_graph.gathering_hubs
    )
    partial_counts = join_skewed(local_nodes, goals, ["origin"], stored=True).select(
        "node", "jobs"
    )
    if remaining_graph.gathering_hubs.tasks is not None:
        jobs_per_hub_set = (
            hub_sets.join(goals, "origin")
            .groupBy("hub_set")
            .agg(F.sum("jobs").alias("jobs"))
        )
        partial_counts = partial_counts.union(
            join_skewed(shared_nodes, jobs_per_hub_set, ["hub_set"]).select(
                "node", "jobs"
            )
        )
    required_tasks = materialize(
        partial_counts.groupBy("node").agg(F.sum("jobs").alias("job_count"))
    )
    edges = remaining_graph.backward.follow(required_tasks.select("node")).toDF(
        "node", "before"
    )
    dependencies = edges.union(required_tasks.selectExpr("node", "NULL"))
    return required_tasks.join(levels(dependencies), "node").selectExpr(
        "node AS task_id", "job_count", "level AS wave"
    )


def _build_job_searches(starts: DataFrame) -> DataFrame:
    """Return each job's goal and start tasks as ``node``, with the key of the ``search`` seeded from each."""
    lowest_starts = top_n_per_group(
        starts, JOB, [F.asc_nulls_last("start_id")], FEW_STARTS + 1
    )
    stops = lowest_starts.groupBy(*JOB).agg(
        F.sort_array(F.collect_list("start_id")).alias("stops")
    )
    has_many_starts = F.size("stops") > FEW_STARTS
    individual_starts = stops.filter(~has_many_starts).select(
        *JOB, F.explode("stops").alias("node")
    )
    grouped_starts = starts.filter("start_id IS NOT NULL").join(
        stops.filter(has_many_starts), JOB, "left_semi"
    )
    return materialize(
        stops.selectExpr(
            *JOB, _search_key_sql("goal_id", stops="stops"), "goal_id AS node"
        )
        .union(individual_starts.selectExpr(*JOB, _search_key_sql("node"), "node"))
        .union(
            grouped_starts.selectExpr(
                *JOB, _search_key_sql("goal_id", owner="string(job_id)"), "start_id"
            )
        )
    )


def _search_key_sql(root: str, stops: str = "", owner: str = "string(NULL)") -> str:
    """Build the SQL key for a search from a goal to its ``stops``, from one task, or from all starts of job ``owner``."""
    return f"struct({root} AS root, {stops or f'if(false, array({root}), NULL)'} AS stops, {owner} AS owner) AS search"


def _distinct_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select(*JOB).dropna().distinct()


def _get_pending_edges(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    pending = materialize(
        find_pending_tasks(graph, jobs).withColumnRenamed("task_id", "node")
    )
    nodes = pending.drop("is_start")
    # Skip start tasks, since all of their prerequisites are completed.
    dependencies = graph.backward.follow(
        pending.filter("NOT is_start").drop("is_start")
    ).withColumnRenamed("next", "before")
    pending_edges = join_skewed(
        dependencies,
        nodes.withColumnRenamed("node", "before"),
        [*JOB, "before"],
        "left_semi",
        stored=True,
    )
    return pending_edges.unionByName(nodes, allowMissingColumns=True)
