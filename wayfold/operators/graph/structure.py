"""Whole-graph analysis: topological levels, connected components, cycles, downstream impact and redundant edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.bitsets import compute_downstream_bitsets, assign_task_bits
from wayfold.operators.graph.components import connected_components
from wayfold.operators.graph.ordering import levels
from wayfold.operators.graph.propagation import build_adjacency, propagate
from wayfold.operators.graph.traversal import TaskGraph, reach
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.session import run_concurrently
from wayfold.workspace import materialize

# Sentinel level for tasks on or downstream of a cycle, which are never upstream of a task with a valid level.
BLOCKED_LEVEL = 2**62


def compute_task_levels(graph: TaskGraph, task_list: DataFrame) -> DataFrame:
    """Return each task's topological level. Tasks on or downstream of a cycle are flagged as ``blocked``."""
    dependencies = graph.edges.selectExpr("dst AS node", "src AS before").unionByName(
        graph.tasks(task_list).toDF("node"), allowMissingColumns=True
    )
    return levels(dependencies).selectExpr(
        "node AS task_id", "level AS task_level", "level IS NULL AS blocked"
    )


def find_task_components(graph: TaskGraph, task_list: DataFrame) -> DataFrame:
    """Return the ID and size of each task's weakly connected component."""
    self_loops = task_list.selectExpr("task_id AS src", "task_id AS dst")
    components = connected_components(graph.rows.unionByName(self_loops).distinct())
    return components.selectExpr(
        "node AS task_id", "component AS component_id", "size AS component_size"
    )


def find_cyclic_tasks(graph: TaskGraph) -> DataFrame:
    """Return the tasks on a cycle, with the minimum task ID and size of their strongly connected component (SCC).

    Tasks with a topological level in either direction are on no cycle and are pruned first. Label propagation
    then gives each remaining task its minimum upstream and downstream label (``mark``). If the two match, the
    task is in the same SCC as the task that label came from. An edge whose endpoints have different labels is
    on no cycle, so each iteration works on fewer and smaller subgraphs.
    """
    members = graph.edges.filter("src = dst").selectExpr(
        "src AS task_id", "xxhash64(src) AS mark"
    )
    edges = graph.edges.filter("src != dst")
    dependencies = _add_reversed_edges(edges).selectExpr(
        "reversed",
        "inline(array(struct(dst AS node, src AS before), struct(src AS node, NULL AS before)))",
    )
    cycle_candidates = (
        levels(dependencies, ["reversed"])
        .filter("level IS NULL")
        .groupBy("node")
        .count()
        .filter("count = 2")
    )
    edges = materialize(_join_endpoints(edges, cycle_candidates.select("node")))
    while not edges.isEmpty():
        same_label_edges = materialize(
            _join_endpoints(edges, _propagate_min_labels(edges)).filter(
                "src_marks = dst_marks"
            )
        )
        is_resolved = F.expr("src_marks.upstream = src_marks.downstream")
        members = members.union(
            same_label_edges.filter(is_resolved).select("src", "src_marks.upstream")
        )
        edges = same_label_edges.filter(~is_resolved).select("src", "dst")
    # A task with a self-loop may also belong to a larger SCC, whose label is never greater than its own.
    members = members.groupBy("task_id").agg(F.min("mark").alias("mark"))
    components = members.groupBy("mark").agg(
        F.min("task_id").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    return join_skewed(members, components, ["mark"], counted_in="cycle_size").drop(
        "mark"
    )


def compute_downstream_impact(
    graph: TaskGraph, task_list: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count the tasks and jobs that would be blocked by each task's failure.

    Dependents are stored as bitsets. Tasks downstream of hubs are counted once per distinct set of
    reached hubs, which avoids a cross product of a hub's upstream and downstream tasks.
    """
    task_bits = assign_task_bits(graph, task_list)
    hub_sets, shared_bitsets, local_bitsets = compute_downstream_bitsets(
        graph, task_bits
    )
    goals = (
        jobs.select("job_id", "goal_id")
        .dropna()
        .distinct()
        .groupBy("goal_id")
        .count()
        .toDF("node", "jobs")
    )
    goal_masks = (
        goals.join(task_bits, "node")
        .groupBy("word", "jobs")
        .agg(F.bit_or("bits").alias("mask"))
    )
    goal_masks = materialize(
        goal_masks.groupBy("word").agg(
            F.expr("collect_list(struct(jobs, mask)) AS goals")
        )
    )

    def count_impact(bitsets: DataFrame, key: str) -> DataFrame:
        affected_jobs_sql = "sum(aggregate(goals, 0L, (total, goal) -> total + goal.jobs * bit_count(bits & goal.mask))) AS jobs"
        with_masks = join_skewed(bitsets, goal_masks, ["word"], "left", stored=True)
        return with_masks.groupBy(key).agg(
            F.expr("sum(bit_count(bits)) AS tasks"), F.expr(affected_jobs_sql)
        )

    partial_counts = count_impact(local_bitsets, "node").unionByName(
        join_skewed(
            hub_sets, count_impact(shared_bitsets, "hub_set"), ["hub_set"]
        ).drop("hub_set")
    )
    direct_counts = graph.edges.filter("src != dst").selectExpr(
        "src AS node", "1L AS direct"
    )
    return (
        partial_counts.unionByName(direct_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy(F.col("node").alias("task_id"))
        .agg(
            F.sum("direct").alias("direct_dependents"),
            (F.sum("tasks") - 1).alias("all_dependents"),
            F.sum("jobs").alias("affected_jobs"),
        )
    )


def find_redundant_edges(graph: TaskGraph) -> DataFrame:
    """Return transitively redundant edges, with the hop count of the shortest alternative path.

    An alternative path must enter ``dst`` through another direct prerequisite, so only tasks with several
    prerequisites are searched: backward, once per prerequisite, and never through the task itself. Levels never
    increase upstream, so a search stops at the minimum level among those prerequisites. It also stops at
    high in-degree hubs, where ``src`` is looked up among the hub's precomputed ancestors instead.
    """
    edges = graph.edges.filter("src != dst")
    hubs, leveled_edges = run_concurrently(
        edges.sparkSession,
        lambda: graph.gathering_hubs,
        lambda: _add_endpoint_levels(edges),
    )
    min_level_expr = F.expr(f"least(min(lower[1]), {BLOCKED_LEVEL - 1}) AS floor")
    min_levels = (
        leveled_edges.groupBy("dst")
        .agg(F.count("*").alias("count"), min_level_expr)
        .filter("count > 1")
    )
    seeds = materialize(
        join_skewed(leveled_edges, min_levels, ["dst"], counted_in="count").select(
            "src", "dst", "floor", "lower"
        )
    )
    candidate_edges = seeds.select("src", "dst")
    if hubs.tasks is not None:
        leveled_edges = join_skewed(
            leveled_edges, hubs.tasks.toDF("dst"), ["dst"], "left_anti", stored=True
        )
    backward = build_adjacency(leveled_edges.selectExpr("upper AS src", "lower AS dst"))
    origin_keys = ["entry", "dst", "floor"]
    stop_condition = "node[0] = dst OR node[1] <= floor"
    upstream = reach(
        seeds.toDF(*origin_keys, "node"), backward, origin_keys, stop_condition
    ).selectExpr("dst", "node[0] AS node", "hops")

    alternative_paths = upstream.filter("hops > 0").selectExpr(
        "node AS src", "dst", "hops + 1 AS hops"
    )
    if hubs.tasks is not None:
        reached_hubs = (
            hubs.met_by(upstream)
            .groupBy("dst", "hub")
            .agg(F.min("hops").alias("after"))
        )
        hub_ancestors = hubs.beyond.withColumnRenamed("node", "src")
        hub_paths = join_skewed(
            join_many_to_many(candidate_edges, reached_hubs, ["dst"]),
            hub_ancestors,
            ["hub", "src"],
            stored=True,
        )
        alternative_paths = alternative_paths.union(
            hub_paths.selectExpr("src", "dst", "hops + after + 1")
        )
    shortest = alternative_paths.groupBy("src", "dst").agg(
        F.min("hops").alias("detour_hops")
    )
    return shortest.join(candidate_edges, ["src", "dst"], "left_semi")


def _add_endpoint_levels(edges: DataFrame) -> DataFrame:
    """Add ``[task, level]`` array columns to each edge: ``lower`` for ``src`` and ``upper`` for ``dst``."""
    dependencies = edges.selectExpr("stack(2, dst, src, src, NULL) AS (node, before)")
    leveled_edges = _join_endpoints(
        edges,
        levels(dependencies).selectExpr(
            "node", f"coalesce(level, {BLOCKED_LEVEL}) AS level"
        ),
    )
    lower_sql = "array(src, src_level) AS lower"
    upper_sql = "array(dst, dst_level) AS upper"
    return materialize(leveled_edges.selectExpr("src", "dst", lower_sql, upper_sql))


def _add_reversed_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(false AS reversed, src, dst), struct(true AS reversed, dst AS src, src AS dst)))"
    )


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in ``nodes``, adding the node attributes as ``src_*`` and ``dst_*`` columns."""
    nodes = materialize(nodes)
    for endpoint in ("src", "dst"):
        column_names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        edges = join_skewed(edges, nodes.toDF(*column_names), [endpoint], stored=True)
    return edges


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    def merge_labels(messages: DataFrame) -> DataFrame:
        candidates = messages.selectExpr(
            "reversed",
            "coalesce(next, node) AS node",
            "mark",
            "if(next IS NULL, mark, NULL) AS own",
        )
        return candidates.groupBy("reversed", "node").agg(*agg_exprs)

    agg_exprs = [F.expr("min(mark) AS mark"), F.expr("min(mark) < min(own) AS active")]
    bidirectional_edges = _add_reversed_edges(edges)
    nodes = bidirectional_edges.selectExpr(
        "reversed", "explode(array(src, dst)) AS node"
    ).distinct()
    seeds = nodes.selectExpr("*", "xxhash64(node) AS mark", "true AS active")
    labeled_nodes = propagate(
        seeds,
        build_adjacency(bidirectional_edges, ["reversed"]),
        merge_labels,
        unsettled="true",
    )
    upstream_label = F.expr("min(if(reversed, NULL, mark))")
    downstream_label = F.expr("min(if(reversed, mark, NULL))")
    labels = F.struct(
        upstream_label.alias("upstream"), downstream_label.alias("downstream")
    )
    return labeled_nodes.groupBy("node").agg(labels.alias("marks"))
