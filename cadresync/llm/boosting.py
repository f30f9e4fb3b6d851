"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `penalty` is the L2 regularisation strength for leaf values."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    penalty: float = 2.0
    min_leaf_curvature: float = 0.25


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node n branches to 2n + 2 for values above its threshold, else to 2n + 1."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1. Each level is vectorised over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit the trees by Newton boosting on the logistic loss. With no samples, the model always predicts 0.5."""
    num_leaves = 2**config.depth
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((config.trees, num_leaves - 1), np.intp),
        thresholds=np.full((config.trees, num_leaves - 1), np.inf),
        leaves=np.zeros((config.trees, num_leaves)),
    )
    if not len(samples):
        return forest
    edges = np.stack([_compute_bin_edges(values, config.bins) for values in samples.T])
    binned = np.stack(
        [
            np.searchsorted(upper_edges, values)
            for upper_edges, values in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), forest.prior)
    for tree in range(config.trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node_indices = np.zeros(len(samples), np.intp)
        for num_nodes in (2**level for level in range(config.depth)):
            features, bins = _find_best_splits(
                binned, node_indices, num_nodes, residuals, hessians, config
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, bins
            ]
            node_indices = 2 * node_indices + (
                binned[features[node_indices], np.arange(len(samples))]
                > bins[node_indices]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_indices, values, num_leaves)
            for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            config.learning_rate * residual_sums / (hessian_sums + config.penalty)
        )
        margins += forest.leaves[tree, node_indices]
    return forest


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between a quantile and the next larger value. The last bin is unbounded."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.arange(1, num_bins + 1) / num_bins, method="lower"
    )
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left bin for each node in a level. The unbounded bin means no split."""
    histogram_indices = binned + node_indices * config.bins

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, values, num_nodes * config.bins).reshape(num_nodes, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = compute_left_sums(residuals)
    left_hessian = compute_left_sums(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    split_scores = left_residual**2 / (
        left_hessian + config.penalty
    ) + right_residual**2 / (right_hessian + config.penalty)
    below_min_hessian = (
        np.minimum(left_hessian, right_hessian) < config.min_leaf_curvature
    )
    split_scores[..., :-1][below_min_hessian[..., :-1]] = -np.inf
    return np.divmod(split_scores.reshape(num_nodes, -1).argmax(axis=1), config.bins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
