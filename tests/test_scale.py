"""Tests for physical query plans and data skew handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from wayfold.operators.cleaning import clean_requests
from wayfold.operators.graph.propagation import PartitionedEdges, build_adjacency
from wayfold.operators.graph.traversal import reach
from wayfold.operators.labelling import label_requests
from wayfold.operators.ranking import exact_quantiles, with_running_total
from wayfold.operators.skew import (
    HotKeys,
    fits_broadcast,
    join_many_to_many,
    join_skewed,
    bloom_prefilter,
)
from wayfold.plans.inputs import load_pois, load_poi_profiles
from wayfold.session import session_settings
from wayfold.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_cleaning_applies_partial_group_limit_before_both_shuffles(
    spark, sample_dir, plan_of
):
    plan = plan_of(clean_requests(read_table(spark, sample_dir, "requests")))
    assert plan.count("Exchange") == plan.count("row_number(), 1, Partial") == 2


def test_labelling_with_few_pois_avoids_shuffles_joins_and_python_udfs(
    spark, sample_dir, plan_of
):
    labelled_df = label_requests(
        read_table(spark, sample_dir, "requests"), load_pois(spark, sample_dir)
    )
    plan = plan_of(labelled_df.filter("poi_id IS NOT NULL AND latitude > 0"))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert plan.count("array_min") == 1 and plan.count("RLIKE") == 2


def test_profiles_scan_requests_once_with_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(load_poi_profiles(spark, sample_dir), "formatted")
    assert plan.count("requests.parquet") == 1
    assert (
        "ReadSchema: struct<request_id:bigint,ts:string,lat:string,lon:string>" in plan
    )


def test_later_traversals_do_not_reshuffle_partitioned_edges(
    spark, as_if_huge, plan_of
):
    edges = PartitionedEdges(
        spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"), []
    )
    assert (
        reach(spark.sql("SELECT 0 AS origin, 2L AS node"), edges, ["origin"]).count()
        == 2
    )
    plan = plan_of(edges.follow(spark.range(5).toDF("node")))
    assert edges.hubs and "InMemoryRelation" in plan
    assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1


def test_high_fanout_frontier_is_spread_across_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        edges = build_adjacency(
            spark.range(1, 1001).selectExpr("0L AS src", "id AS dst")
        )
        reached_df = reach(
            spark.range(300).selectExpr("id", "0L AS node"), edges, ["id"]
        )
    assert reached_df.count() == 300 * 1001 and len(reached_df.inputFiles()) == 24


def test_bloom_prefilter_does_not_shuffle_stored_rows(spark, skewed, plan_of):
    stored_df = spark.range(100_000).selectExpr("nullif(id, 5) AS key")
    filtered_df = bloom_prefilter(stored_df, skewed, ["key"])
    assert_rows(filtered_df, skewed.select("key").distinct().collect())
    assert "Exchange" not in plan_of(filtered_df).split("BroadcastExchange")[0]


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, monkeypatch):
    broadcast_dfs = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    filtered_df = bloom_prefilter(
        spark.range(600_000), spark.range(0, 600_000, 2), ["id"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 300_000 and false_positives < 6000
    assert (
        0
        < sum(64 * len(df.columns) * df.count() for df in broadcast_dfs)
        < 12 * true_positives
    )


def test_fits_broadcast_accounts_for_row_size(spark, monkeypatch):
    monkeypatch.setattr("wayfold.operators.skew.BROADCAST_BYTES", 1000)
    paths_df = spark.range(10).selectExpr("id", "sequence(0, id * id) AS path")
    assert fits_broadcast(paths_df.filter("id < 5")) and not fits_broadcast(paths_df)


def test_salting_distributes_hot_keys(skewed, as_if_huge):
    hot_keys = HotKeys.sampled(skewed, ["key"])
    assert hot_keys.salts.count() == 2
    assert (
        hot_keys.scatter(skewed, "salt")
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 40
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, as_if_huge, how):
    lookup_df = skewed.filter("id < 100").groupBy("key").count()
    assert_rows(
        join_skewed(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_null_safe_join_matches_null_keys(skewed, either_size):
    joined_df = join_skewed(
        skewed,
        skewed.groupBy("key").count(),
        ["key"],
        counted_in="count",
        match_nulls=True,
    )
    assert_rows(
        joined_df.groupBy(F.col("count").alias("size")).count(), [(1, 200), (200, 400)]
    )


def test_many_to_many_join_handles_skew_on_both_sides(skewed, as_if_huge):
    right_df = skewed.filter("id < 90").toDF("other_id", "key")
    assert_rows(
        join_many_to_many(skewed, right_df, ["key"]),
        skewed.join(right_df, "key").collect(),
    )


def test_running_totals_span_partitions(spark, as_if_huge):
    df = spark.range(90).selectExpr("id", "id >= 10 AS large")
    global_df = with_running_total(df, "total", ["id"], weight="id")
    assert_rows(global_df.drop("large"), [(n, n * (n + 1) // 2) for n in range(90)])
    grouped_df = with_running_total(df, "place", ["id"], ["large"])
    assert_rows(
        grouped_df.drop("large"), [(n, n + 1 if n < 10 else n - 9) for n in range(90)]
    )


def test_exact_quantiles_with_many_ties(skewed, as_if_huge):
    probabilities = [0, 0.25, 0.5, 0.77, 1]
    keys = [row.key for row in skewed.dropna().collect()]
    assert exact_quantiles(skewed, "key", probabilities) == pytest.approx(
        np.quantile(keys, probabilities)
    )
