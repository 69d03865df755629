"""Topological levels of one large graph, or of very many graphs at once.

A graph comes as links ``(keys..., node, before)``: one row per node with a null ``before``, and one
row per distinct edge from ``before`` to ``node``. A node's level is the length of the longest
chain before it, and null on or after a cycle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, LongType, StructType

from wayfold.operators.graph.batches import (
    ROUTE_COUNT_OVERFLOW,
    IndexedEdges,
    NodeIndex,
)
from wayfold.operators.graph.propagation import build_adjacency, propagate
from wayfold.operators.ranking import with_running_total
from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

# A graph of at most this many links is ordered inside one task; a larger one by joins.
LOCAL_LINKS = 20_000


@dataclass(frozen=True)
class NodeMeasure:
    """A value that each node derives from those before it, as SQL for joins and as arrays within a task."""

    name: str
    data_type: DataType
    initial: str
    sent: str
    merged: str
    in_task: Callable[[IndexedEdges, NodeIndex], pa.Array]


# The number of routes that lead to a node from nodes of level 0.
ROUTE_COUNT_MEASURE = NodeMeasure(
    "routes",
    DecimalType(38, 0),
    initial="CAST(if(waiting = 0, 1, 0) AS decimal(38, 0))",
    sent="routes",
    merged=f"least(sum(routes), {ROUTE_COUNT_OVERFLOW})",
    in_task=lambda edges, nodes: edges.route_counts(),
)

# The longest route that ends at a node; of equally long ones, the lowest.
LONGEST_CHAIN_MEASURE = NodeMeasure(
    "chain",
    ArrayType(LongType()),
    initial="array(node)",
    sent="array_append(chain, next)",
    merged="min(struct(-level, chain)).chain",
    in_task=lambda edges, nodes: edges.longest_chains(nodes.names),
)


def levels(
    links: DataFrame, keys: Sequence[str] = (), measures: Sequence[NodeMeasure] = ()
) -> DataFrame:
    """Each node's ``level`` and measures, by joins. Every edge carries one message, once."""

    def merge(moves: DataFrame) -> DataFrame:
        moved = moves.selectExpr(
            *keys,
            "coalesce(next, node) AS node",
            "if(next IS NULL, waiting, -1) AS waiting",
            "if(next IS NULL, level, level + 1) AS level",
            *[
                f"if(next IS NULL, {each.name}, {each.sent}) AS {each.name}"
                for each in measures
            ],
        )
        return moved.groupBy(*keys, "node").agg(*totals)

    totals = [
        F.expr("sum(waiting) AS waiting"),
        F.expr("max(level) AS level"),
        F.expr("sum(waiting) = 0 AND min(waiting) < 0 AS active"),
        *[F.expr(f"{each.merged} AS {each.name}") for each in measures],
    ]
    seeds = links.groupBy(*keys, "node").agg(F.count("before").alias("waiting"))
    seeds = seeds.selectExpr(
        "*",
        "0L AS level",
        "waiting = 0 AS active",
        *[f"{each.initial} AS {each.name}" for each in measures],
    )
    edges = links.filter("before IS NOT NULL").selectExpr(
        *keys, "before AS src", "node AS dst"
    )
    final = propagate(
        seeds, build_adjacency(edges, keys), merge, unsettled="active OR waiting > 0"
    )
    names = ["level", *[each.name for each in measures]]
    return final.selectExpr(
        *keys, "node", *[f"if(waiting = 0, {name}, NULL) AS {name}" for name in names]
    )


def topological_sort_groups(
    links: DataFrame,
    keys: Sequence[str],
    measures: Sequence[NodeMeasure] = (),
    numbered: bool = False,
) -> DataFrame:
    """Like ``levels``, for one graph per value of ``keys``.

    Graphs are counted first. The many small ones take a single shuffle; only the large ones pay for
    a join per level. If ``numbered``, ``step`` counts each graph's nodes from 1 by level and node,
    and is null throughout a graph that holds a cycle.
    """
    links = materialize(links)
    large = (
        links.groupBy(*keys)
        .agg(F.count("*").alias("_links"))
        .filter(f"_links > {LOCAL_LINKS}")
    )
    if large.isEmpty():
        return _sort_locally(links, keys, measures, numbered)
    sized = materialize(join_skewed(links, large, keys, "left", counted_in="_links"))
    by_joins = levels(sized.filter("_links IS NOT NULL"), keys, measures)
    if numbered:
        by_joins = _add_step_numbers(by_joins, keys)
    return _sort_locally(
        sized.filter("_links IS NULL"), keys, measures, numbered
    ).unionByName(by_joins)


def _add_step_numbers(levelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    counted = with_running_total(levelled, "step", ["level", "node"], keys)
    sizes = levelled.groupBy(*keys).agg(
        F.count("*").alias("_nodes"), F.count("level").alias("_levelled")
    )
    joined = join_skewed(counted, sizes, keys, counted_in="_nodes")
    return joined.selectExpr(
        *levelled.columns, "if(_levelled = _nodes, step, NULL) AS step"
    )


def _sort_locally(
    links: DataFrame,
    keys: Sequence[str],
    measures: Sequence[NodeMeasure],
    numbered: bool,
) -> DataFrame:
    row_type = (
        StructType()
        .add("node", links.schema["node"].dataType)
        .add("level", LongType())
        .add("step", LongType())
    )
    for each in measures:
        row_type.add(each.name, each.data_type)

    @F.arrow_udf(ArrayType(row_type))
    def order(later: pa.Array, earlier: pa.Array) -> pa.Array:
        return _sort_batch(NodeIndex(later, earlier), measures)

    graphs = links.groupBy(*keys).agg(
        F.expr("collect_list(struct(node, before)) AS links")
    )
    ordered = graphs.withColumn(
        "nodes", order("links.node", "links.before")
    ).selectExpr(*keys, "inline_outer(nodes)")
    return ordered if numbered else ordered.drop("step")


def _sort_batch(nodes: NodeIndex, measures: Sequence[NodeMeasure]) -> pa.Array:
    later, earlier = nodes.numbers
    edges = IndexedEdges(len(nodes), earlier[earlier >= 0], later[earlier >= 0])
    level = edges.levels()
    place = np.argsort(np.lexsort((level, nodes.graphs))) - np.searchsorted(
        nodes.graphs, nodes.graphs
    )
    columns = {
        "node": nodes.names,
        "level": pa.array(level, mask=level < 0),
        "step": pa.array(place + 1, mask=nodes.any_per_graph(level < 0)[nodes.graphs]),
        **{
            each.name: pc.if_else(level >= 0, each.in_task(edges, nodes), None)
            for each in measures
        },
    }
    return nodes.lists(
        np.arange(len(nodes)), pa.record_batch(columns).to_struct_array()
    )
