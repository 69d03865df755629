"""Pregel-style propagation of values along edges, using iterative joins until convergence.

The state is a DataFrame with a ``node`` column and an ``active`` flag. Each hop joins the active rows
to the edges, and a merge function reduces the joined rows to the next state. The state is
checkpointed to shared storage between hops, and there is no iteration limit.
"""

from __future__ import annotations

import math
import weakref
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.operators.skew import HotKeys, join_skewed
from wayfold.session import get_shuffle_partitions, clone_session
from wayfold.workspace import materialize, read_parquet_dirs, write_scratch

# An edge table of at most this many rows is broadcast; a larger one is partitioned once.
BROADCAST_EDGES = 2_000_000
# Every hop launches one Spark task per edge partition, so scale the partition count to the number of edges.
EDGES_PER_PARTITION = 1_000_000
# With broadcast edges or few active rows, several hops are chained into one Spark job. Converged rows are
# carried through the whole job, so the larger the state, the fewer hops are worth chaining.
FEW_ACTIVE_ROWS = 200_000
MOST_HOPS_PER_JOB = 12
ROW_HOPS_PER_JOB = 1_500_000
ROWS_PER_PARTITION = 10_000
# Repartition the state first if the next hop will grow it by more than this factor.
FAST_GROWTH_FACTOR = 4
# Interval, in Spark jobs, at which finished searches are pruned from the visited set.
JOBS_PER_PRUNING = 4

# Plan chained hops once rather than after every stage, and let their stages reuse one generated class.
CHAINED_HOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

MergeFunction = Callable[[DataFrame], DataFrame]


class BroadcastEdges:
    """An edge table known to be small, broadcast as adjacency lists."""

    def __init__(self, edges: DataFrame, keys: Sequence[str], size: int):
        self.keys, self.size = [*keys, "node"], size
        self.most_partitions = get_shuffle_partitions(edges.sparkSession)
        adjacency_lists = edges.groupBy(*keys, "src").agg(F.collect_set("dst"))
        self.lists = F.broadcast(
            materialize(
                adjacency_lists.toDF(*[f"_from_{key}" for key in self.keys], "_to")
            )
        )
        self.matches = " AND ".join(f"{key} = _from_{key}" for key in self.keys)

    def follow(self, rows: DataFrame) -> DataFrame:
        """Join each row to its node's outgoing edges, adding the destination as ``next``."""
        return rows.join(self.lists, F.expr(self.matches)).selectExpr(
            *rows.columns, "explode(_to) AS next"
        )

    def advance(self, state: DataFrame, merge_fn: MergeFunction) -> DataFrame | None:
        """Build the plan for the next hops, sized by the first hop's row count. Return None if no row is active."""
        join_condition = F.expr(f"active AND {self.matches}")
        count_exprs = (
            "count(*)",
            "count_if(active)",
            "count(*) + coalesce(sum(array_size(_to)), 0)",
        )
        row_count, active_count, expanded_count = (
            state.join(self.lists, join_condition, "left")
            .selectExpr(*count_exprs)
            .first()
        )
        if not active_count:
            return None
        # Later chained hops may grow the state without being measured, so use every core even while it is small.
        spark = state.sparkSession
        target_partitions = max(
            math.ceil(expanded_count / ROWS_PER_PARTITION),
            spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions",
            num_partitions := min(target_partitions, self.most_partitions),
        )
        if expanded_count > max(ROWS_PER_PARTITION, FAST_GROWTH_FACTOR * row_count):
            state = state.repartition(num_partitions)
        message_exprs = [
            *state.columns,
            "explode(coalesce(array_append(_to, NULL), array(NULL))) AS next",
        ]
        for _ in range(
            min(math.ceil(ROW_HOPS_PER_JOB / expanded_count), MOST_HOPS_PER_JOB)
        ):
            state = merge_fn(
                state.join(self.lists, join_condition, "left").selectExpr(
                    *message_exprs
                )
            )
        return state

    def session(self, spark: SparkSession) -> SparkSession:
        """Return a dedicated session configured for chained hops."""
        return clone_session(spark, CHAINED_HOP_SETTINGS)


class PartitionedEdges:
    """An edge table of any size, partitioned by source node, with hub edges salted to reduce skew.

    The edges stay cached for the lifetime of this object. Lost blocks are recomputed from the materialized table.
    """

    def __init__(self, edges: DataFrame, keys: Sequence[str]):
        spark = edges.sparkSession
        self.keys = [*keys, "node"]
        distinct_edges = materialize(
            edges.selectExpr(*keys, "src AS node", "dst AS next").distinct()
        )
        target_partitions = max(
            math.ceil(distinct_edges.count() / EDGES_PER_PARTITION),
            spark.sparkContext.defaultParallelism,
        )
        self.most_partitions = get_shuffle_partitions(spark)
        self.partitions = min(target_partitions, self.most_partitions)
        self.hubs = HotKeys.sampled(distinct_edges, self.keys)
        self.join_keys = [*self.keys, "_hub_salt"] if self.hubs else self.keys
        self.edges = (
            self.hubs.scatter(distinct_edges, "_hub_salt")
            .repartition(self.partitions, *self.join_keys)
            .sortWithinPartitions(*self.join_keys)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Populate the cache now; later joins only see its partitioning once it is materialized.
        self.edges.count()
        weakref.finalize(self, _unpersist_if_active, self.edges).atexit = False

    def follow(self, rows: DataFrame) -> DataFrame:
        """Join each row to its node's outgoing edges, adding the destination as ``next``."""
        salted_rows = self.hubs.replicate(rows, "_hub_salt")
        hot_keys = HotKeys.sampled(rows, self.keys)
        if not hot_keys:
            return salted_rows.join(self.edges, self.join_keys).select(
                *rows.columns, "next"
            )
        # The input is skewed on its join key: filter to the matching edges once, then salt the hot rows.
        matching_edges = self.edges.join(
            salted_rows.select(*self.join_keys).distinct(), self.join_keys, "left_semi"
        )
        joined = hot_keys.scatter(salted_rows, "_salt").join(
            hot_keys.replicate(matching_edges, "_salt"), [*self.join_keys, "_salt"]
        )
        return joined.select(*rows.columns, "next")

    def advance(self, state: DataFrame, merge_fn: MergeFunction) -> DataFrame | None:
        """Build the plan for one hop, or several chained hops if few rows are active. Return None if none are."""
        row_count, active_count = state.selectExpr(
            "count(*)", "count_if(active)"
        ).first()
        if not active_count:
            return None
        num_hops = min(
            ROW_HOPS_PER_JOB // (row_count + active_count), MOST_HOPS_PER_JOB
        )
        should_chain = num_hops > 1 and active_count <= FEW_ACTIVE_ROWS
        conf = state.sparkSession.conf
        conf.set("spark.sql.adaptive.enabled", not should_chain)
        conf.set(
            "spark.sql.shuffle.partitions",
            self.partitions if should_chain else self.most_partitions,
        )
        if not should_chain:
            return merge_fn(
                state.unionByName(
                    self.follow(state.filter("active")), allowMissingColumns=True
                )
            )
        for _ in range(num_hops):
            state = merge_fn(self._stay_and_go(state))
        return state

    def session(self, spark: SparkSession) -> SparkSession:
        """Return a dedicated session for chained hops, with auto-broadcast disabled to keep rows off the driver."""
        return clone_session(
            spark,
            {**CHAINED_HOP_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"},
        )

    def _stay_and_go(self, state: DataFrame) -> DataFrame:
        """Build one hop's merge input. The state is read only once, so a chained plan doesn't double with every hop."""
        expanded = state.selectExpr(
            "*", "explode(if(active, array(false, true), array(false))) AS _goes"
        )
        if self.hubs:
            expanded = self.hubs.replicate(expanded, "_hub_salt").filter(
                "_goes OR _hub_salt = 0"
            )
        edges = self.edges.withColumnsRenamed(
            {key: f"_from_{key}" for key in self.join_keys}
        )
        join_condition = " AND ".join(
            ["_goes", *[f"{key} = _from_{key}" for key in self.join_keys]]
        )
        messages = expanded.join(edges, F.expr(join_condition), "left").filter(
            "next IS NOT NULL OR NOT _goes"
        )
        # Partition by destination so the merge and the next hop's join share one shuffle.
        destination_keys = [*self.keys[:-1], F.coalesce("next", "node")]
        return messages.select(*state.columns, "next").repartition(
            self.partitions, *destination_keys
        )


Adjacency = BroadcastEdges | PartitionedEdges


def build_adjacency(edges: DataFrame, keys: Sequence[str] = ()) -> Adjacency:
    """Broadcast or partition non-null edges ``(keys..., src, dst)`` for joining. The input is read twice."""
    edge_count = edges.count()
    return (
        BroadcastEdges(edges, keys, edge_count)
        if edge_count <= BROADCAST_EDGES
        else PartitionedEdges(edges, keys)
    )


def propagate(
    seeds: DataFrame,
    adjacency: Adjacency,
    merge_fn: MergeFunction,
    *,
    unsettled: str = "active",
    once_per: Sequence[str] = (),
) -> DataFrame:
    """Iterate until no row is active and return the final state.

    ``merge_fn`` receives every row once with a null ``next``, plus one copy of each active row per outgoing
    edge. Rows that no longer match the SQL predicate ``unsettled`` are final and are not shuffled again. With
    ``once_per``, each value of those columns identifies a search that never revisits a finalized node.
    """
    spark = seeds.sparkSession
    checkpoint_dirs = [write_scratch(seeds)]
    visited = None
    session = adjacency.session(spark)
    state = read_parquet_dirs(session, checkpoint_dirs, seeds.schema)
    while (next_state := adjacency.advance(state, merge_fn)) is not None:
        if visited is not None:
            if len(checkpoint_dirs) % JOBS_PER_PRUNING == 0:
                visited = materialize(
                    join_skewed(visited, state.select(*once_per).distinct(), once_per)
                )
            next_state = next_state.join(visited, ["node", *once_per], "left_anti")
        checkpoint_dirs.append(write_scratch(next_state))
        checkpoint = read_parquet_dirs(session, checkpoint_dirs[-1:], seeds.schema)
        state = checkpoint.filter(unsettled)
        if once_per:
            finalized = checkpoint.filter(f"NOT ({unsettled})").select(
                *once_per, "node"
            )
            visited = finalized if visited is None else visited.unionByName(finalized)
    final_state = read_parquet_dirs(spark, checkpoint_dirs[-1:], seeds.schema)
    if intermediate_dirs := checkpoint_dirs[1:-1]:
        final_state = final_state.union(
            read_parquet_dirs(spark, intermediate_dirs, seeds.schema).filter(
                f"NOT ({unsettled})"
            )
        )
    return final_state.drop("active")


def _unpersist_if_active(cached: DataFrame) -> None:
    if SparkSession.getActiveSession():
        cached.unpersist()
