"""Tests for graph propagation over edge tables that are too large to broadcast."""

import pytest

from tests.support import assert_rows
from wayfold.operators.graph import propagation
from wayfold.operators.graph.propagation import BroadcastEdges, PartitionedEdges
from wayfold.operators.graph.traversal import reach
from wayfold.session import session_settings


def test_small_frontier_runs_multiple_hops_per_job(spark, monkeypatch):
    written_dfs = []
    original_write = propagation.write_scratch
    monkeypatch.setattr(
        propagation,
        "write_scratch",
        lambda df: written_dfs.append(df) or original_write(df),
    )
    chain = PartitionedEdges(
        spark.range(20).selectExpr("id AS src", "id + 1 AS dst"), []
    )
    reached = reach(spark.sql("SELECT 7 AS origin, 0L AS node"), chain, ["origin"])
    assert_rows(reached, [(7, node, node) for node in range(21)])
    assert len(written_dfs) == 3


def test_small_edge_table_is_not_over_partitioned(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        chain = PartitionedEdges(
            spark.range(20).selectExpr("id AS src", "id + 1 AS dst"), []
        )
        assert (
            chain.edges.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
        )


@pytest.mark.parametrize("few_active_rows", [0, 4, 1000])
def test_single_and_chained_hops_match_broadcast_with_hub_and_cycle(
    spark, as_if_huge, monkeypatch, few_active_rows
):
    monkeypatch.setattr(propagation, "FEW_ACTIVE_ROWS", few_active_rows)
    monkeypatch.setattr(propagation, "MOST_HOPS_PER_JOB", 2)
    edge_rows = [
        (-1, 0),
        *[(0, leaf) for leaf in range(1, 40)],
        (5, 50),
        (6, 50),
        (50, -1),
    ]
    edges = spark.createDataFrame(edge_rows, "src bigint, dst bigint")
    seeds = spark.sql(
        "SELECT * FROM VALUES (1, -1L), (2, 50L), (3, 99L) AS seeds(origin, node)"
    )
    partitioned_edges = PartitionedEdges(edges, [])
    assert partitioned_edges.hubs
    expected = reach(
        seeds, BroadcastEdges(edges, [], len(edge_rows)), ["origin"], trace=True
    )
    assert_rows(
        reach(seeds, partitioned_edges, ["origin"], trace=True), expected.collect()
    )
