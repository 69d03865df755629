"""Routes from starting tasks to goals.

A question is a distinct ``(job_id, start_id, goal_id)`` without nulls. Each pair of start and goal
is worked out once, however many jobs ask for it.

Searches run backwards from the goals. One goes no further than its start, if the goal has only one, and
stops at any hub that gathers very many prerequisites. A route through such hubs has two legs, which meet
at the last of them, and all that lies before a hub is searched once for all questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.ordering import (
    ROUTE_COUNT_MEASURE,
    topological_sort_groups,
)
from wayfold.operators.graph.propagation import Adjacency, build_adjacency, propagate
from wayfold.operators.graph.traversal import TaskGraph, reach
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.session import run_concurrently
from wayfold.workspace import materialize

ENDPOINT_KEYS = ["start_id", "goal_id"]
PATH_QUERY_KEYS = ["job_id", *ENDPOINT_KEYS]
PATH_COLUMNS = [
    "array_join(CAST(path AS array<string>), '>') AS task_path",
    "CAST(size(path) - 1 AS bigint) AS hops",
]
# A segment either ends at a goal with no intermediate hubs, or ends at a hub and may pass through others.
SEARCH_KEYS = ["goal_id", "to_hub"]
SEGMENT_KEYS = ["start_id", *SEARCH_KEYS]


def find_successors(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """The tasks that directly need each job's starting tasks."""
    starts = materialize(
        jobs.selectExpr("job_id", "start_id AS node").dropna().distinct()
    )
    return graph.forward.follow(starts).toDF("job_id", "start_id", "task_id")


def all_paths(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return every simple path (no repeated tasks) from start to goal."""
    queries = _distinct_path_queries(jobs)
    return _join_paths_to_queries(find_paths_between(graph, queries), queries)


def find_paths_between(graph: TaskGraph, endpoints: DataFrame) -> DataFrame:
    """Return every ``path`` array for each distinct start/goal pair, traversing only edges that can reach the goal."""
    segments = _RouteSegments(graph, endpoints)
    return segments.joined(
        _enumerate_paths(
            segments.needed.select(*SEGMENT_KEYS).distinct(), segments.adjacency()
        )
    )


def find_dead_ends(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return every path from the start that avoids the goal and ends at a sink (a task with no dependents).

    Only tasks that can reach a sink without passing through the goal are traversed. The goal's edges are
    replaced with an edge from each sink to the goal, which reduces the problem to finding paths to the goal.
    """
    queries = _distinct_path_queries(jobs).filter("start_id != goal_id")
    downstream = reach(
        queries.selectExpr(*ENDPOINT_KEYS, "start_id AS node"),
        graph.forward,
        ENDPOINT_KEYS,
        stop="node = goal_id",
    )
    downstream = downstream.filter("node != goal_id").drop("hops")
    sinks = join_skewed(
        downstream,
        graph.rows.selectExpr("src AS node").distinct(),
        ["node"],
        "left_anti",
    )
    edges = (
        graph.forward.follow(downstream)
        .filter("next != goal_id")
        .unionByName(sinks.selectExpr("*", "goal_id AS next"))
    )
    backward = build_adjacency(
        materialize(edges.selectExpr(*ENDPOINT_KEYS, "next AS src", "node AS dst")),
        ENDPOINT_KEYS,
    )
    pruned_edges = backward.follow(
        reach(
            queries.selectExpr(*ENDPOINT_KEYS, "goal_id AS node"),
            backward,
            ENDPOINT_KEYS,
        )
    )
    forward = build_adjacency(
        materialize(
            pruned_edges.selectExpr(*ENDPOINT_KEYS, "next AS src", "node AS dst")
        ),
        ENDPOINT_KEYS,
    )
    paths = _enumerate_paths(queries.select(*ENDPOINT_KEYS).distinct(), forward)
    return _join_paths_to_queries(
        paths.withColumn("path", F.expr("slice(path, 1, size(path) - 1)")), queries
    )


def shortest_paths(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return the path with the fewest hops for each query, breaking ties lexicographically by task ID."""
    queries = _distinct_path_queries(jobs)
    segments = _RouteSegments(graph, queries, trace=True)
    segment_paths = segments.upstream.withColumnRenamed("node", "start_id")
    candidate_paths = segments.joined(
        segment_paths.join(
            segments.needed.select(*SEGMENT_KEYS).distinct(), SEGMENT_KEYS
        )
    )
    shortest = candidate_paths.groupBy(*ENDPOINT_KEYS).agg(
        F.expr("min(struct(size(path), path)).path AS path")
    )
    results = join_skewed(
        queries,
        shortest.selectExpr(*ENDPOINT_KEYS, *PATH_COLUMNS),
        ENDPOINT_KEYS,
        "left",
    )
    return results.select(*PATH_QUERY_KEYS, "task_path", "hops")


def count_paths(graph: TaskGraph, jobs: DataFrame) -> DataFrame:
    """Return the number of tasks between start and goal, the path count and the maximum hops for each query.

    Paths are counted level by level without being enumerated. ``path_count`` and ``max_hops`` are null if
    there is a cycle between start and goal. ``path_count`` is also null if it overflows 64 bits.
    """
    queries = _distinct_path_queries(jobs)
    # Continue searching past the start task, since a cycle through it also counts.
    segments = _RouteSegments(graph, queries, past_start=True)
    forward = segments.adjacency()
    segment_edges = forward.follow(
        reach(
            segments.needed.selectExpr(*SEGMENT_KEYS, "start_id AS node"),
            forward,
            SEGMENT_KEYS,
        )
    )
    edges = join_many_to_many(segment_edges, segments.needed, SEGMENT_KEYS).selectExpr(
        "asked.*", "node", "next"
    )
    dependencies = edges.selectExpr(
        *ENDPOINT_KEYS,
        "inline(array(struct(next AS node, node AS before), struct(node, NULL AS before)))",
    )
    dependencies = dependencies.union(
        queries.selectExpr(*ENDPOINT_KEYS, "goal_id", "NULL")
    ).distinct()
    path_stats = (
        topological_sort_groups(dependencies, ENDPOINT_KEYS, [ROUTE_COUNT_MEASURE])
        .groupBy(*ENDPOINT_KEYS)
        .agg(
            F.expr(
                "if(count(*) = 1 AND start_id != goal_id, 0, count(*)) AS corridor_tasks"
            ),
            *[
                F.expr(f"max(if(node = goal_id, {name}, NULL)) AS {name}")
                for name in ("routes", "level")
            ],
        )
    )
    return join_skewed(queries, path_stats, ENDPOINT_KEYS).selectExpr(
        *PATH_QUERY_KEYS,
        "corridor_tasks",
        "if(corridor_tasks = 0, 0, try_cast(routes AS bigint)) AS path_count",
        "if(corridor_tasks = 0, NULL, level) AS max_hops",
    )


class _RouteSegments:
    """The segments that make up the paths between a set of start/goal pairs.

    ``upstream`` holds every ``node`` reached by each search (keyed by ``SEARCH_KEYS``). ``needed`` holds each
    required segment (keyed by ``SEGMENT_KEYS``), with the requesting pair in ``asked``. ``vias`` maps each pair
    to the hubs that can be the last hub on one of its paths.
    """

    def __init__(
        self,
        graph: TaskGraph,
        endpoints: DataFrame,
        trace: bool = False,
        past_start: bool = False,
    ):
        endpoints, query_key_sql = (
            endpoints.select(*ENDPOINT_KEYS).distinct(),
            "struct(start_id, goal_id) AS asked",
        )
        hubs, self.ends = run_concurrently(
            endpoints.sparkSession,
            lambda: graph.gathering_hubs,
            lambda: materialize(endpoints),
        )
        self.graph, self.vias = graph, None
        # If a goal has several starts, use the goal itself as a sentinel that never triggers the stop condition.
        goals = self.ends.groupBy("goal_id").agg(
            F.expr("if(count(*) = 1, min(start_id), goal_id) AS only_start")
        )
        self.stop = "false" if past_start else "node = only_start AND node != goal_id"
        self.near = reach(
            goals.selectExpr("*", "goal_id AS node"),
            hubs.up_to,
            goals.columns,
            self.stop,
            trace,
        )
        self.upstream = self.near.drop("only_start").withColumn("to_hub", F.lit(False))
        self.needed = self.ends.selectExpr(
            *ENDPOINT_KEYS, "false AS to_hub", query_key_sql
        )
        if hubs.tasks is None:
            return
        reached_hubs = join_many_to_many(
            self.ends, hubs.met_by(self.near).select("goal_id", "hub"), ["goal_id"]
        )
        hub_ancestors = hubs.beyond.selectExpr("hub", "node AS start_id")
        self.vias = materialize(
            join_skewed(reached_hubs, hub_ancestors, ["hub", "start_id"], stored=True)
        )
        hub_upstream = reach(
            self.vias.selectExpr("hub AS goal_id", "hub AS node"),
            graph.backward,
            ["goal_id"],
            trace=trace,
        )
        self.upstream = self.upstream.unionByName(
            hub_upstream.withColumn("to_hub", F.lit(True))
        )
        for segment_exprs in (("start_id", "hub", "true"), ("hub", "goal_id", "false")):
            self.needed = self.needed.union(
                self.vias.selectExpr(*segment_exprs, query_key_sql)
            )

    def adjacency(self) -> Adjacency:
        """Build each search's adjacency from the edges that can reach its target, excluding the target's outgoing edges."""
        edges = self.graph.gathering_hubs.up_to.follow(
            self.near.filter(f"NOT ({self.stop})")
        )
        edges = edges.selectExpr(
            "goal_id", "false AS to_hub", "next AS src", "node AS dst"
        )
        if self.vias is not None:
            hub_upstream_edges = self.graph.backward.follow(
                self.upstream.filter("to_hub")
            )
            edges = edges.union(hub_upstream_edges.select(*SEARCH_KEYS, "next", "node"))
        return build_adjacency(materialize(edges.filter("src != goal_id")), SEARCH_KEYS)

    def joined(self, paths: DataFrame) -> DataFrame:
        """Concatenate materialized paths of the required segments into full ``(start_id, goal_id, path)`` rows."""
        if self.vias is None:
            return paths.select(*ENDPOINT_KEYS, "path")
        prefixes = paths.filter("to_hub").selectExpr(
            "start_id", "goal_id AS hub", "slice(path, 1, size(path) - 1) AS head"
        )
        suffixes = paths.filter("NOT to_hub").select(*ENDPOINT_KEYS, "path")
        prefixes_with_goals = join_many_to_many(
            prefixes, self.vias, ["start_id", "hub"]
        )
        hub_paths = join_many_to_many(
            suffixes.withColumnRenamed("start_id", "hub"),
            prefixes_with_goals,
            ["hub", "goal_id"],
        )
        direct_paths = join_skewed(
            suffixes, self.ends, ENDPOINT_KEYS, "left_semi", stored=True
        )
        return direct_paths.unionByName(
            hub_paths.selectExpr(*ENDPOINT_KEYS, "concat(head, path) AS path")
        )


def _distinct_path_queries(jobs: DataFrame) -> DataFrame:
    return jobs.select(*PATH_QUERY_KEYS).dropna().distinct()


def _enumerate_paths(endpoints: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Return one row per simple ``path`` from start to goal for each row of ``endpoints``, which must be distinct."""

    def extend_paths(messages: DataFrame) -> DataFrame:
        paths = messages.filter(
            "if(next IS NULL, node = goal_id, NOT array_contains(path, next))"
        ).selectExpr(
            *endpoints.columns,
            "coalesce(next, node) AS node",
            "if(next IS NULL, path, array_append(path, next)) AS path",
            "coalesce(next != goal_id, false) AS active",
        )
        # Repartition to avoid skew: paths can multiply with every hop, and one query may produce most of them.
        return paths.repartition("goal_id", "path")

    seeds = endpoints.selectExpr(
        "*",
        "start_id AS node",
        "array(start_id) AS path",
        "start_id != goal_id AS active",
    )
    return (
        propagate(seeds, adjacency, extend_paths).filter("node = goal_id").drop("node")
    )


def _join_paths_to_queries(paths: DataFrame, queries: DataFrame) -> DataFrame:
    return join_many_to_many(
        paths.selectExpr(*ENDPOINT_KEYS, *PATH_COLUMNS), queries, ENDPOINT_KEYS
    ).select(*PATH_QUERY_KEYS, "task_path", "hops")
