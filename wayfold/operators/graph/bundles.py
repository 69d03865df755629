"""Execution orders and routes for bundles, each of which defines its own query and dependency graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph import ordering
from wayfold.operators.graph.batches import IndexedEdges, NodeIndex
from wayfold.operators.graph.planning import build_job_plans
from wayfold.operators.graph.routes import ENDPOINT_KEYS, find_paths_between
from wayfold.operators.graph.traversal import TaskGraph
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize


def order_bundles(parsed: DataFrame) -> DataFrame:
    """Return the status and topologically sorted pending tasks of each bundle from ``parse_bundles``.

    Each bundle is a single row, so normal-sized bundles are planned within their partition, without a
    shuffle. Oversized bundles are exploded into edges and planned with joins.
    """
    bundles = _group_items_by_kind(parsed)
    valid_bundles = bundles.filter("size(goals) = 1").selectExpr(
        "bundle_id", "get(goals, 0) AS goal", "starts", "edges"
    )
    is_oversized = F.size("edges") > ordering.LOCAL_LINKS
    plans = _plan_locally(valid_bundles.filter(~is_oversized))
    if not valid_bundles.filter(is_oversized).isEmpty():
        plans = plans.unionByName(_plan_with_joins(valid_bundles.filter(is_oversized)))
    results = plans.selectExpr(
        "bundle_id",
        "if(task_order IS NULL, 'cycle', 'ok') AS status",
        "if(task_order IS NULL, NULL, task_count) AS task_count",
        "task_order",
    )
    invalid_bundles = bundles.filter("size(goals) != 1").selectExpr(
        "bundle_id", "'bad_goal' AS status"
    )
    return results.unionByName(invalid_bundles, allowMissingColumns=True)


def route_bundles(parsed: DataFrame) -> DataFrame:
    """Find all simple paths from each start task to the goal, for each bundle from ``parse_bundles``.

    A start without a path has the status ``no_route``. A bundle without exactly one goal is ``bad_goal``;
    otherwise, one without a start is ``no_start``. There may be very many paths, so they are enumerated with joins.
    """
    bundles = _group_items_by_kind(parsed)
    valid_bundles = bundles.filter("size(goals) = 1 AND size(starts) > 0")
    queries = valid_bundles.selectExpr(
        "bundle_id", "explode(starts) AS start_task", "get(goals, 0) AS goal_task"
    )
    queries = queries.selectExpr(
        "*",
        f"{_add_bundle_prefix('start_task')} AS start_id",
        f"{_add_bundle_prefix('goal_task')} AS goal_id",
    )
    paths = find_paths_between(_build_combined_graph(valid_bundles), queries)
    results = join_skewed(paths, queries, ENDPOINT_KEYS).unionByName(
        queries.join(
            paths.select(*ENDPOINT_KEYS).distinct(), ENDPOINT_KEYS, "left_anti"
        ),
        allowMissingColumns=True,
    )
    results = results.selectExpr(
        "bundle_id",
        "if(path IS NULL, 'no_route', 'ok') AS status",
        "start_task",
        "goal_task",
        f"array_join(transform(path, task -> {_strip_bundle_prefix('task')}), '->') AS task_path",
        "CAST(array_size(path) - 1 AS bigint) AS hops",
    )
    invalid_bundles = bundles.filter("size(goals) != 1 OR size(starts) = 0")
    invalid_bundles = invalid_bundles.selectExpr(
        "bundle_id", "if(size(goals) = 1, 'no_start', 'bad_goal') AS status"
    )
    return results.unionByName(invalid_bundles, allowMissingColumns=True)


def _group_items_by_kind(parsed: DataFrame) -> DataFrame:
    return materialize(
        parsed.selectExpr(
            "bundle_id",
            "array_distinct(filter(items, each -> each.kind = 'goal').item) AS goals",
            "array_distinct(filter(items, each -> each.kind = 'start').item) AS starts",
            "filter(items, each -> each.kind = 'edge') AS edges",
        )
    )


def _plan_locally(bundles: DataFrame) -> DataFrame:
    plan_udf = F.arrow_udf(_plan_batch, "task_count bigint, task_order string")
    planned = bundles.withColumn(
        "plan", plan_udf(F.array("goal"), "starts", "edges.item", "edges.next_item")
    )
    return planned.select("bundle_id", "plan.*")


def _plan_batch(
    goals: pa.Array, starts: pa.Array, sources: pa.Array, targets: pa.Array
) -> pa.Array:
    node_index = NodeIndex(goals, starts, sources, targets)
    goal_ids, start_ids, source_ids, target_ids = node_index.numbers
    reversed_edges = IndexedEdges(len(node_index), target_ids, source_ids)
    is_pending = reversed_edges.reached_from(goal_ids)
    is_pending[goal_ids] = True
    is_pending &= ~reversed_edges.reached_from(start_ids)
    edge_mask = is_pending[source_ids] & is_pending[target_ids]
    node_levels = IndexedEdges(
        len(node_index), source_ids[edge_mask], target_ids[edge_mask]
    ).levels()
    order = np.lexsort((node_levels, node_index.graphs))
    order = order[is_pending[order]]
    plans = node_index.lists(order, node_index.names.take(order))
    task_order = pc.if_else(
        node_index.any_per_graph(node_levels < 0), None, pc.binary_join(plans, ",")
    )
    return pa.record_batch(
        {"task_count": plans.value_lengths().cast(pa.int64()), "task_order": task_order}
    ).to_struct_array()


def _plan_with_joins(bundles: DataFrame) -> DataFrame:
    jobs = bundles.selectExpr(
        "bundle_id", "goal", "explode_outer(starts) AS start"
    ).selectExpr(
        "bundle_id AS job_id",
        f"{_add_bundle_prefix('start')} AS start_id",
        f"{_add_bundle_prefix('goal')} AS goal_id",
    )
    plans = build_job_plans(
        _build_combined_graph(bundles), jobs, name=_strip_bundle_prefix("task_id")
    )
    return plans.selectExpr("job_id AS bundle_id", "task_count", "task_order")


def _build_combined_graph(bundles: DataFrame) -> TaskGraph:
    edges = bundles.selectExpr("bundle_id", "inline(edges)")
    return TaskGraph(
        edges.selectExpr(
            f"{_add_bundle_prefix('item')} AS src",
            f"{_add_bundle_prefix('next_item')} AS dst",
        )
    )


def _add_bundle_prefix(column: str) -> str:
    # Task names are only unique within a bundle, so prefix them with the bundle id in the combined graph.
    return f"concat(hex(bundle_id), ':', {column})"


def _strip_bundle_prefix(column: str) -> str:
    return f"substring({column}, instr({column}, ':') + 1)"
