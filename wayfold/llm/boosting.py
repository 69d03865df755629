"""Histogram-based gradient-boosted trees for binary classification, small enough to ship in a task closure."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
# L2 penalty added to each leaf's Hessian sum, which shrinks the values of leaves with few samples.
REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth. The root is 1; node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit by minimizing logistic loss with Newton steps. ``samples`` has shape ``(n_samples, n_features)``."""
        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        model = cls(
            np.zeros((num_trees, 2**depth), np.int64),
            *np.zeros((2, num_trees, 2**depth), np.float32),
        )
        margins = np.zeros(len(samples))
        sample_indices = np.arange(len(samples))
        for tree in range(num_trees):
            probs = 1 / (1 + np.exp(-margins))
            residuals, hessians, nodes = (
                labels - probs,
                probs * (1 - probs),
                np.zeros(len(samples), np.int64),
            )
            for num_nodes in 2 ** np.arange(depth):
                split_features, split_bins = _find_best_splits(
                    bins, nodes, num_nodes, residuals, hessians
                )
                model.features[tree, num_nodes : 2 * num_nodes] = split_features
                model.thresholds[tree, num_nodes : 2 * num_nodes] = bin_edges[
                    split_features, split_bins
                ]
                nodes = 2 * nodes + (
                    bins[split_features[nodes], sample_indices] > split_bins[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
            )
            model.leaves[tree] = (
                learning_rate * residual_sums / (hessian_sums + REGULARIZATION)
            )
            margins += model.leaves[tree, nodes]
        return model

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (
                    flat_values.take(row_offsets + features.take(nodes))
                    > thresholds.take(nodes)
                )
            margins += leaves.take(nodes - len(leaves))
        return margins


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at roughly evenly spaced ranks."""
    distinct_values = np.unique(values)
    lower_indices = (
        np.linspace(0, max(len(distinct_values) - 2, 0), NUM_BINS - 1)
        .round()
        .astype(np.int64)
    )
    return (
        distinct_values[lower_indices]
        + distinct_values.take(lower_indices + 1, mode="clip")
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature index and the left child's last bin."""
    histogram_indices = nodes * NUM_BINS + bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * NUM_BINS).reshape(
                num_nodes, NUM_BINS
            )
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    cum_residuals = build_cumulative_histograms(residuals)
    cum_hessians = build_cumulative_histograms(hessians)
    left_gain = cum_residuals**2 / (cum_hessians + REGULARIZATION)
    right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + REGULARIZATION
    )
    return np.divmod(
        (left_gain + right_gain)[..., :-1].reshape(num_nodes, -1).argmax(axis=1),
        NUM_BINS - 1,
    )
