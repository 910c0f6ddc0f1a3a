"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `feature_share` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    feature_share: float = 0.5
    leaf_penalty: float = 1.0
    min_gain: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. The children of node `i` are `2i + 1` and `2i + 2`.

    A node that doesn't split has an infinite threshold, so every sample goes to its left child.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-wise traversal of all trees."""
        num_trees, num_splits = self.features.shape
        root_offsets = np.arange(num_trees) * num_splits
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(root_offsets + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (values > self.thresholds.take(root_offsets + nodes))
            )
        return sigmoid(
            self.bias
            + self.leaves[np.arange(num_trees), nodes - num_splits].sum(axis=1)
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit boosted trees to 0/1 labels with logistic loss. With no samples, the model predicts 0.5."""
    edges = [_bin_edges(values) for values in samples.T]
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    num_splits = 2**config.depth - 1
    forest = Forest(
        bias=float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        features=np.zeros((config.trees, num_splits), np.int64),
        thresholds=np.full((config.trees, num_splits), np.inf),
        leaves=np.zeros((config.trees, num_splits + 1)),
    )
    rng = np.random.default_rng(config.seed)
    features_per_tree = max(round(config.feature_share * len(edges)), 1)
    margins = np.full(len(samples), forest.bias)
    for tree in range(config.trees):
        probs = sigmoid(margins)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        feature_subset = rng.permutation(len(edges))[:features_per_tree]
        nodes = np.zeros(len(samples), np.int64)
        for level in range(config.depth):
            first_node = 2**level - 1
            gains = _split_gains(
                bins[feature_subset], nodes - first_node, 2**level, grad_hess, config
            )
            for node, node_gains in enumerate(gains, first_node):
                best_feature, best_bin = np.unravel_index(
                    node_gains.argmax(), node_gains.shape
                )
                if node_gains[best_feature, best_bin] > config.min_gain:
                    forest.features[tree, node] = feature_subset[best_feature]
                    forest.thresholds[tree, node] = edges[feature_subset[best_feature]][
                        best_bin
                    ]
            values = samples[np.arange(len(samples)), forest.features[tree, nodes]]
            nodes = 2 * nodes + 1 + (values > forest.thresholds[tree, nodes])
        gradient, hessian = (
            np.bincount(nodes - num_splits, weights, num_splits + 1)
            for weights in grad_hess
        )
        forest.leaves[tree] = (
            -config.learning_rate * gradient / (hessian + config.leaf_penalty)
        )
        margins += forest.leaves[tree, nodes - num_splits]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoints of adjacent quantiles, leaving a margin on both sides."""
    indices = np.linspace(0, len(values) - 1, min(_BINS, len(values))).astype(np.int64)
    quantiles = np.unique(np.sort(values)[indices])
    return (quantiles[:-1] + quantiles[1:]) / 2


def _split_gains(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    grad_hess: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Return the split gains for one tree level, indexed by node, feature and last left bin."""
    flat_bins = bins + nodes * _BINS
    histograms = [
        np.bincount(indices, weights, num_nodes * _BINS)
        for weights in grad_hess
        for indices in flat_bins
    ]
    left = np.reshape(histograms, (2, len(bins), num_nodes, _BINS)).cumsum(axis=-1)
    parent = left[..., -1:]

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.leaf_penalty)

    return (score_node(left) + score_node(parent - left) - score_node(parent)).swapaxes(
        0, 1
    )
