"""Transitive closure of the task graph, stored as sparse bitsets.

Each task is assigned one bit of a 64-bit ``word``, and tasks in the same workflow get adjacent bits. A set of tasks
is stored as one ``(word, bits)`` row per non-empty word, so most tasks need only a row or two for all their descendants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph.components import connected_components
from wayfold.operators.graph.propagation import build_adjacency, propagate
from wayfold.operators.graph.traversal import TaskGraph, find_reachable_from_hubs
from wayfold.operators.ranking import with_running_total
from wayfold.operators.skew import join_many_to_many, join_skewed
from wayfold.session import run_concurrently
from wayfold.workspace import materialize


def assign_task_bits(graph: TaskGraph, task_list: DataFrame) -> DataFrame:
    """Assign each task a unique bit as ``(node, word, bits)``. Edges of high-degree tasks are ignored when grouping workflows."""
    non_hub_edges = graph.rows
    for endpoint in ("src", "dst"):
        non_hub_edges = join_skewed(
            non_hub_edges,
            graph.busy_tasks.selectExpr(f"hub AS {endpoint}"),
            [endpoint],
            "left_anti",
            stored=True,
        )
    self_loops = graph.tasks(task_list).selectExpr("task_id AS src", "task_id AS dst")
    workflows = connected_components(
        materialize(non_hub_edges.unionByName(self_loops))
    ).select("component", "node")
    numbered = with_running_total(workflows, "place", workflows.columns)
    return materialize(
        numbered.selectExpr(
            "node", "place DIV 64 AS word", "shiftleft(1L, int(place % 64)) AS bits"
        )
    )


def compute_downstream_bitsets(
    graph: TaskGraph, task_bits: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute the tasks reachable from each task of ``assign_task_bits``, itself included, without propagating through hubs.

    Returns ``(node, hub_set)`` for tasks that reach hubs, ``(hub_set, word, bits)`` for the tasks downstream of
    each distinct set of hubs, and ``(node, word, bits)`` for the remaining tasks reachable from each task.
    """
    hubs = graph.busy_tasks.filter("passed").select("hub")
    pruned_edges = join_skewed(
        graph.rows, hubs.toDF("src"), ["src"], "left_anti", stored=True
    )
    reachable, hub_downstream = run_concurrently(
        task_bits.sparkSession,
        lambda: _propagate_bits_upstream(task_bits, pruned_edges),
        lambda: _compute_hub_bitsets(graph, hubs, task_bits),
    )
    hub_bits = materialize(
        join_skewed(
            task_bits.toDF("hub", "word", "bit"),
            hubs,
            ["hub"],
            "left_semi",
            stored=True,
        )
    )
    reached_hubs = join_skewed(
        reachable, hub_bits.groupBy("word").agg(F.bit_or("bit").alias("mask")), ["word"]
    )
    hubs_agg = F.expr(
        "sort_array(collect_list(struct(word, bits & mask AS bits))) AS hubs"
    )
    reached_hubs = reached_hubs.filter("bits & mask != 0").groupBy("node").agg(hubs_agg)
    reached_hubs = materialize(
        reached_hubs.withColumn("hub_set", F.sha2(F.col("hubs").cast("string"), 256))
    )
    hub_set_members = reached_hubs.dropDuplicates(["hub_set"]).selectExpr(
        "hub_set", "inline(hubs)"
    )
    hub_set_members = join_many_to_many(
        hub_set_members, hub_bits, ["word"], stored=True
    ).filter("bits & bit != 0")
    shared_bitsets = join_many_to_many(
        hub_downstream, hub_set_members.select("hub_set", "hub"), ["hub"]
    )
    node_hub_sets = reached_hubs.drop("hubs")
    shared_bitsets = materialize(_union_bitsets(shared_bitsets, "hub_set"))

    node_bitsets = join_skewed(reachable, node_hub_sets, ["node"], "left", stored=True)
    node_bitsets = join_skewed(
        node_bitsets,
        shared_bitsets.withColumnRenamed("bits", "taken"),
        ["hub_set", "word"],
        "left",
        stored=True,
    )
    return (
        node_hub_sets,
        shared_bitsets,
        node_bitsets.selectExpr("node", "word", "bits & ~coalesce(taken, 0L) AS bits"),
    )


def _propagate_bits_upstream(task_bits: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate bitsets along reversed edges until no word gains a bit."""

    def merge_messages(messages: DataFrame) -> DataFrame:
        updates = messages.selectExpr(
            "coalesce(next, node) AS node",
            "word",
            "bits",
            "if(next IS NULL, bits, 0L) AS had",
        )
        return updates.groupBy("node", "word").agg(*agg_exprs)

    agg_exprs = [
        F.expr("bit_or(bits) AS bits"),
        F.expr("bit_or(bits) != bit_or(had) AS active"),
    ]
    reverse_adjacency = build_adjacency(edges.selectExpr("dst AS src", "src AS dst"))
    return propagate(
        task_bits.selectExpr("*", "true AS active"),
        reverse_adjacency,
        merge_messages,
        unsettled="true",
    )


def _compute_hub_bitsets(
    graph: TaskGraph, hubs: DataFrame, task_bits: DataFrame
) -> DataFrame:
    downstream_bits = join_skewed(
        find_reachable_from_hubs(hubs, graph.forward), task_bits, ["node"], stored=True
    )
    return materialize(_union_bitsets(downstream_bits, "hub"))


def _union_bitsets(bitsets: DataFrame, key: str) -> DataFrame:
    return bitsets.groupBy(key, "word").agg(F.bit_or("bits").alias("bits"))
