"""The task dependency graph and multi-source breadth-first search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.propagation import Adjacency, build_adjacency, propagate
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.session import run_concurrently
from wayfold.workspace import materialize

# Minimum degree of a hub. Each hub is traversed once, and the result is shared by all searches that reach it.
HUB_DEGREE = 256


@dataclass(frozen=True)
class HubIndex:
    """Precomputed reachability for a graph's hubs (high-degree nodes) in one search direction.

    ``up_to`` is the adjacency without the edges that continue from a hub. ``beyond`` holds ``(hub, node, hops)``
    for every node reachable from each hub in one or more hops, and ``tasks`` lists each ``hub``. Both may be
    None if the graph has no hubs.
    """

    up_to: Adjacency
    tasks: DataFrame | None = None
    beyond: DataFrame | None = None

    def met_by(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``node`` is a hub, renaming that column to ``hub``."""
        return join_skewed(
            df.withColumnRenamed("node", "hub"),
            self.tasks,
            ["hub"],
            "left_semi",
            stored=True,
        )


class TaskGraph:
    """A directed graph of the edges with non-null ``src`` and ``dst``. Duplicate rows count as one edge."""

    def __init__(self, edges: DataFrame):
        self.rows = edges.select("src", "dst").dropna()

    @cached_property
    def edges(self) -> DataFrame:
        """The deduplicated, materialized edges."""
        return materialize(self.rows.distinct())

    @cached_property
    def forward(self) -> Adjacency:
        """The adjacency from each task to its direct dependents."""
        return build_adjacency(self.rows)

    @cached_property
    def backward(self) -> Adjacency:
        """The adjacency from each task to its direct prerequisites."""
        return build_adjacency(self.rows.selectExpr("dst AS src", "src AS dst"))

    @cached_property
    def gathering_hubs(self) -> HubIndex:
        """The hub index for backward searches: high in-degree tasks that have dependents and are not on a cycle.

        Excluding cyclic tasks guarantees that a hub's ancestors and descendants are disjoint.
        """
        candidates = (
            self._degrees().filter(f"passed AND needs >= {HUB_DEGREE}").select("hub")
        )
        backward, no_hubs = run_concurrently(
            self.rows.sparkSession, lambda: self.backward, candidates.isEmpty
        )
        if no_hubs:
            return HubIndex(backward)
        hub_ancestors = find_reachable_from_hubs(materialize(candidates), backward)
        cycle_flags = hub_ancestors.groupBy("hub").agg(
            F.expr("bool_or(node = hub) AS cyclic")
        )
        hubs = materialize(cycle_flags.filter("NOT cyclic").select("hub"))
        non_hub_edges = join_skewed(
            self.rows, hubs.toDF("dst"), ["dst"], "left_anti", stored=True
        )
        return HubIndex(
            build_adjacency(non_hub_edges.selectExpr("dst AS src", "src AS dst")),
            hubs,
            hub_ancestors,
        )

    @cached_property
    def busy_tasks(self) -> DataFrame:
        """The high-degree tasks as ``hub``, materialized. ``passed`` flags those with both incoming and outgoing edges."""
        return materialize(
            self._degrees()
            .filter(f"needs + needed >= {HUB_DEGREE}")
            .select("hub", "passed")
        )

    def prepared_for_planning(self) -> TaskGraph:
        """Eagerly build the indexes used for planning and return this graph, for reuse across batches."""
        _ = self.backward, self.gathering_hubs
        return self

    def tasks(self, task_list: DataFrame) -> DataFrame:
        """Return the distinct ``task_id`` values from ``task_list`` and the edge endpoints."""
        endpoints = self.rows.selectExpr("explode(array(src, dst)) AS task_id")
        return endpoints.unionByName(task_list.select("task_id")).distinct()

    def _degrees(self) -> DataFrame:
        endpoints = self.rows.selectExpr(
            "stack(2, dst, true, src, false) AS (hub, enters)"
        )
        degrees = endpoints.groupBy("hub").agg(
            F.expr("count_if(enters) AS needs"),
            F.expr("count_if(NOT enters) AS needed"),
        )
        return degrees.selectExpr("*", "needs > 0 AND needed > 0 AS passed")


def check_edges(graph: TaskGraph, task_list: DataFrame) -> DataFrame:
    """Return each edge with its occurrence count, whether each endpoint is in ``task_list``, and a self-loop flag."""
    edge_checks = materialize(
        graph.rows.groupBy("src", "dst").agg(F.count("*").alias("copies"))
    )
    listed_tasks = materialize(
        task_list.selectExpr("task_id", "true AS listed").distinct()
    )
    for endpoint in ("src", "dst"):
        edge_checks = join_skewed(
            edge_checks,
            listed_tasks.toDF(endpoint, f"{endpoint}_listed"),
            [endpoint],
            "left",
            stored=True,
        ).fillna(False)
    return edge_checks.selectExpr(
        "src", "dst", "copies", "src_listed", "dst_listed", "src = dst AS self_loop"
    )


def reach(
    seeds: DataFrame,
    adjacency: Adjacency,
    origin_keys: Sequence[str],
    stop: str = "false",
    trace: bool = False,
) -> DataFrame:
    """Return every ``node`` reachable from each origin's seeds, with its minimum ``hops`` (0 for seeds).

    Rows matching the SQL predicate ``stop`` are returned but not expanded. With ``trace``, ``path`` holds
    the shortest path from the node back to a seed, with ties broken lexicographically.
    """

    def merge_shortest(messages: DataFrame) -> DataFrame:
        candidates = messages.selectExpr(
            *origin_keys,
            "coalesce(next, node) AS node",
            "if(next IS NULL, hops, hops + 1) AS hops",
            "next IS NOT NULL AS arrived",
            *(
                ["if(next IS NULL, path, concat(array(next), path)) AS path"]
                if trace
                else []
            ),
        )
        # Group by node first so a later sort compares numbers; an origin key may be a struct.
        return candidates.groupBy("node", *origin_keys).agg(*agg_exprs)

    key_cols = [F.col(name) for name in (*origin_keys, "node")]
    agg_exprs = [
        F.expr("min(hops) AS hops"),
        F.expr(f"bool_and(arrived) AND NOT ({stop}) AS active"),
    ]
    initial_state = (
        seeds.select(*key_cols)
        .distinct()
        .selectExpr("*", "0L AS hops", f"NOT ({stop}) AS active")
    )
    if trace:
        agg_exprs.append(F.expr("min(struct(hops, path)).path AS path"))
        initial_state = initial_state.selectExpr("*", "array(node) AS path")
    return propagate(initial_state, adjacency, merge_shortest, once_per=origin_keys)


def reach_through_hubs(
    origins: DataFrame, hubs: HubIndex
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Find the nodes reachable from each distinct ``origin``, including itself, without expanding hubs per origin.

    Returns ``(origin, hub_set)`` for origins that reach hubs, ``(hub_set, node)`` for the nodes reachable from
    each distinct set of hubs, and ``(origin, node)`` for each origin's remaining reachable nodes.
    """
    reached = reach(
        origins.selectExpr("origin", "origin AS node"), hubs.up_to, ["origin"]
    ).drop("hops")
    if hubs.tasks is None:
        empty_df = reached.withColumn("hub_set", F.lit("")).limit(0)
        return empty_df.drop("node"), empty_df.drop("origin"), reached
    hub_sets = (
        hubs.met_by(reached)
        .groupBy("origin")
        .agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
    )
    hub_sets = materialize(
        hub_sets.withColumn("hub_set", F.sha2(F.col("hubs").cast("string"), 256))
    )
    hub_set_members = hub_sets.dropDuplicates(["hub_set"]).selectExpr(
        "hub_set", "explode(hubs) AS hub"
    )
    shared_nodes = materialize(
        join_many_to_many(hubs.beyond, hub_set_members, ["hub"])
        .select("hub_set", "node")
        .distinct()
    )
    local_nodes = join_skewed(
        reached, hub_sets.drop("hubs"), ["origin"], "left", stored=True
    )
    local_nodes = join_skewed(
        local_nodes, shared_nodes, ["hub_set", "node"], "left_anti", stored=True
    )
    return hub_sets.drop("hubs"), shared_nodes, local_nodes.drop("hub_set")


def find_reachable_from_hubs(hubs: DataFrame, adjacency: Adjacency) -> DataFrame:
    """Return ``(hub, node, hops)`` for every node reachable from each hub in one or more hops."""
    neighbours = adjacency.follow(hubs.toDF("node")).toDF("hub", "node")
    return reach(neighbours, adjacency, ["hub"]).selectExpr(
        "hub", "node", "hops + 1 AS hops"
    )
