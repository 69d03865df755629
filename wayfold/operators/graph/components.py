"""Connected components by repeated contraction, in a number of passes that ignores chain length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.skew import join_skewed
from wayfold.workspace import materialize

# The most edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """For every ``node`` on an edge ``(src, dst)`` of integers: its component's lowest node and size.

    Each pass sorts the edges into ranges, which splits a hub's edges like any others. Every range
    is contracted to one root per piece that is connected within it. A node that got different
    roots in different ranges links those roots, and these links are the next, far smaller graph.
    """
    passes = []
    while not passes or not edges.isEmpty():
        passes.append(materialize(_contract_edges(edges, len(passes))))
        edges = passes[-1].selectExpr(
            "roots[0] AS src", "explode(slice(roots, 2, size(roots))) AS dst"
        )
    labels = None
    for contracted in reversed(passes):
        finer = contracted.selectExpr("node", "roots[0] AS root")
        if labels is not None:
            coarser = labels.selectExpr("node AS root", "root AS final_root")
            finer = join_skewed(finer, coarser, ["root"], "left")
            finer = finer.selectExpr("node", "coalesce(final_root, root) AS root")
        labels = finer
    if len(passes) > 1:
        labels = materialize(labels)
    components = labels.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, ["root"], counted_in="size").drop("root")


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Each node with the sorted roots that it was given, at most one per chunk of edges."""
    limit = EDGES_PER_CHUNK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += len(batch)
            if size >= limit:
                yield _find_roots(pa.Table.from_batches(chunk), seed)
                chunk, size = [], 0
        if size:
            yield _find_roots(pa.Table.from_batches(chunk), seed)

    both_ways = edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    ranges = both_ways.repartitionByRange("src", "dst").sortWithinPartitions("src")
    rooted = ranges.mapInArrow(contract, "node bigint, root bigint")
    return rooted.groupBy("node").agg(F.expr("sort_array(collect_set(root)) AS roots"))


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """The SplitMix64 hash of each node, which differs from seed to seed."""
    mixed = nodes.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed


def _find_roots(chunk: pa.Table, seed: int) -> pa.RecordBatch:
    nodes = np.union1d(chunk["src"].unique(), chunk["dst"].unique())
    # Roots are drawn by a fresh hash in every pass, so no numbering of the nodes can slow the contraction.
    by_draw = np.argsort(_hash_nodes(nodes, seed))
    place = np.argsort(by_draw).astype(np.int32)
    left, right = (
        np.concatenate(
            [place[np.searchsorted(nodes, ends)] for ends in chunk[side].chunks]
        )
        for side in ("src", "dst")
    )
    root = np.arange(len(nodes), dtype=np.int32)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((above := root[root]) != root).any():
            root = above
        apart = root[left] != root[right]
        left = root[left[apart]]
        right = root[right[apart]]
    return pa.record_batch({"node": nodes[by_draw], "root": nodes[by_draw][root]})
