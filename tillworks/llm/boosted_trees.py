"""Histogram-based gradient-boosted trees for binary classification.

Features are discretized into quantile bins once. Trees are grown level-wise from histograms of the log loss
gradients per node, feature and bin. Every tree is complete and stored in heap order, so a forest is three flat
arrays and prediction is vectorized across all rows and trees, with one step per level.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64


class Forest(NamedTuple):
    """A fitted tree ensemble.

    ``features`` and ``thresholds`` have shape (trees, internal nodes). ``leaves`` has shape (trees, leaves) and
    contains log-odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample. Values above a threshold go to the right child."""
        num_trees, num_internal = self.features.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return sigmoid(self.base + self.leaves[tree, node - num_internal].sum(axis=1))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 4,
    learning_rate: float = 0.15,
    feature_share: float = 0.4,
    l2: float = 1.0,
    seed: int = 0,
) -> Forest:
    """Fit a forest to finite feature values and 0/1 labels.

    Each tree uses a seeded random fraction (``feature_share``) of the features. With no training samples, the
    forest predicts 0.5.
    """
    num_internal = 2**depth - 1
    num_features = samples.shape[1]
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (trees, num_internal)
    forest = Forest(
        base_margin,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((trees, num_internal + 1)),
    )
    if not len(samples):
        return forest

    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margin = np.full(len(samples), base_margin)
    sample_indices = np.arange(len(samples))
    rng = np.random.default_rng(seed)
    for tree in range(trees):
        probability = sigmoid(margin)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        feature_subset = np.sort(
            rng.choice(
                num_features, max(1, round(feature_share * num_features)), replace=False
            )
        )
        node = np.zeros(len(samples), np.intp)
        for level in range(depth):
            subset_idx, split_bin = _find_best_splits(
                binned[feature_subset], node, 2**level, gradient, hessian, l2
            )
            feature = feature_subset[subset_idx]
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes], forest.thresholds[tree, level_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        newton_step = np.bincount(node, gradient, num_internal + 1) / (
            np.bincount(node, hessian, num_internal + 1) + l2
        )
        forest.leaves[tree] = -learning_rate * newton_step
        margin += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as midpoints between observed values. Unused bins and the last bin end at infinity."""
    values = np.unique(column)
    # Take half of the quantiles over the distinct values, so that a mostly constant feature keeps its rare tail.
    quantile_levels = np.linspace(0, 1, _NUM_BINS // 2, endpoint=False)
    quantiles = np.concatenate(
        [
            np.quantile(source, quantile_levels, method="lower")
            for source in (column, values)
        ]
    )
    lower_idx = np.unique(np.searchsorted(values, quantiles))
    lower_idx = lower_idx[lower_idx < len(values) - 1]
    return np.pad(
        (values[lower_idx] + values[lower_idx + 1]) / 2,
        (0, _NUM_BINS - len(lower_idx)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. If no split has positive gain, all samples go left."""

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(flat_bins, weights, num_nodes * _NUM_BINS)
            for flat_bins in node * _NUM_BINS + binned
        ]
        return (
            np.reshape(histograms, (-1, num_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    left_grad = compute_left_sums(gradient)
    left_hess = compute_left_sums(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = (
        left_grad**2 / (left_hess + l2)
        + (total_grad - left_grad) ** 2 / (total_hess - left_hess + l2)
        - total_grad**2 / (total_hess + l2)
    )
    gain = gain.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-6, split_bin, _NUM_BINS - 1)
