"""Many small graphs as one set of arrays, so that a task works through all of them level by level at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Route counts stop growing here, one above the greatest 64-bit integer.
ROUTE_COUNT_OVERFLOW = 2**63


class NodeIndex:
    """Numbers the nodes named in some list columns, with one row per graph, in order of graph and name."""

    def __init__(self, *columns: pa.Array):
        names = pa.concat_arrays([column.flatten() for column in columns])
        graphs = np.concatenate(
            [pc.list_parent_indices(column).to_numpy() for column in columns]
        )
        named = np.flatnonzero(names.is_valid())
        keys = graphs * (len(names) + 1) + pc.rank(
            names, tiebreaker="dense"
        ).to_numpy().astype(np.int64)
        _, first, inverse = np.unique(
            keys[named], return_index=True, return_inverse=True
        )
        numbers = np.full(len(names), -1)
        numbers[named] = inverse
        self.graph_count = len(columns[0])
        self.graphs = graphs[named[first]]
        self.names = names.take(named[first])
        # The numbers of each column's elements; -1 for a null.
        self.numbers = np.split(
            numbers,
            np.cumsum(
                [len(column.flatten()) for column in columns[:-1]], dtype=np.int64
            ),
        )

    def __len__(self) -> int:
        return len(self.graphs)

    def lists(self, nodes: np.ndarray, values: pa.Array) -> pa.ListArray:
        """One list per graph, from the values of some nodes that are in order of graph."""
        bounds = np.searchsorted(self.graphs[nodes], np.arange(self.graph_count + 1))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), values)

    def any_per_graph(self, flags: np.ndarray) -> np.ndarray:
        """Whether each graph has a flagged node."""
        return np.bincount(self.graphs[flags], minlength=self.graph_count) > 0


class IndexedEdges:
    """Edges between numbered nodes."""

    def __init__(self, size: int, sources: np.ndarray, targets: np.ndarray):
        order = np.argsort(sources)
        self.size, self.targets = size, targets[order]
        self.bounds = np.searchsorted(sources[order], np.arange(size + 1))

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both ends of all edges that leave some nodes."""
        counts = self.bounds[nodes + 1] - self.bounds[nodes]
        places = np.arange(counts.sum()) + np.repeat(
            self.bounds[nodes + 1] - np.cumsum(counts), counts
        )
        return np.repeat(nodes, counts), self.targets[places]

    def reached_from(self, nodes: np.ndarray) -> np.ndarray:
        """Whether one edge or more lead to each node from any of these."""
        reached = np.zeros(self.size, bool)
        while len(nodes):
            nodes = np.unique(self.leaving(nodes)[1])
            nodes = nodes[~reached[nodes]]
            reached[nodes] = True
        return reached

    def waves(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Level by level: the sorted nodes, and the edges that leave them. Nodes on or after a cycle never come."""
        waiting = np.bincount(self.targets, minlength=self.size)
        wave = np.flatnonzero(waiting == 0)
        while len(wave):
            sources, targets = self.leaving(wave)
            yield wave, sources, targets
            np.subtract.at(waiting, targets, 1)
            wave = np.unique(targets[waiting[targets] == 0])

    def levels(self) -> np.ndarray:
        """The length of the longest chain before each node; -1 on or after a cycle."""
        levels = np.full(self.size, -1)
        for level, (wave, _, _) in enumerate(self.waves()):
            levels[wave] = level
        return levels

    def route_counts(self) -> pa.Array:
        """The routes that lead to each node from level 0, up to ``TOO_MANY_ROUTES``."""
        # Exact sums wrap around at 2**64, and a rough sum beside each tells when it has.
        exact = np.zeros(self.size, np.uint64)
        rough = np.zeros(self.size)
        for wave, sources, targets in self.waves():
            exact[wave[rough[wave] > 1.5 * ROUTE_COUNT_OVERFLOW]] = ROUTE_COUNT_OVERFLOW
            exact[wave] = exact[wave].clip(1, ROUTE_COUNT_OVERFLOW)
            np.add.at(exact, targets, exact[sources])
            np.add.at(rough, targets, exact[sources].astype(np.float64))
        return pa.array(exact).cast(pa.decimal128(38, 0))

    def longest_chains(self, names: pa.Array) -> pa.Array:
        """The names along the longest route to each node; of equally long ones, the lowest."""
        # Chains are ranked as their levels come, so a node's best chain is the lowest rank of the level before.
        levels = self.levels()
        ranked = np.empty(self.size, np.int64)
        ranks = np.zeros(self.size, np.int64)
        best_before = np.full(self.size, self.size)
        done = 0
        for wave, sources, targets in self.waves():
            wave = wave[np.argsort(best_before[wave], kind="stable")]
            ranked[done : done + len(wave)], ranks[wave], done = (
                wave,
                done + np.arange(len(wave)),
                done + len(wave),
            )
            tight = levels[targets] == levels[sources] + 1
            np.minimum.at(best_before, targets[tight], ranks[sources[tight]])
        bounds = np.append(0, np.cumsum(levels + 1))
        chains = np.empty(bounds[-1], np.int64)
        nodes = np.flatnonzero(levels >= 0)
        starts = bounds[nodes]
        while len(nodes):
            chains[starts + levels[nodes]] = nodes
            going = levels[nodes] > 0
            starts = starts[going]
            nodes = ranked[best_before[nodes[going]]]
        return pa.ListArray.from_arrays(bounds.astype(np.int32), names.take(chains))
