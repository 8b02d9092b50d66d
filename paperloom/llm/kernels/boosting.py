"""Histogram-based gradient-boosted trees for binary classification (Ke et al., NeurIPS 2017)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 80
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.1
    min_leaf_rows: int = 3
    # To avoid overfitting label noise, ``l2`` shrinks leaf values and a split must reduce the loss by ``min_gain``.
    l2: float = 1.0
    min_gain: float = 3.0


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees stored in flat arrays, one row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the threshold. Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over samples and trees, one level at a time."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _probability(
            self.prior + self.leaves[trees, nodes - n_internal_nodes].sum(1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> TreeEnsemble:
    """Fit an ensemble by minimising log loss with Newton steps. An empty training set gives predictions of 0.5."""
    edges = np.stack([_bin_edges(column, config.n_bins) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(bounds, column).astype(np.uint16)
            for bounds, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds, trees = np.full(len(labels), prior), []
    for _ in range(config.n_trees):
        probs = _probability(log_odds)
        gradients = probs - labels
        hessians = probs * (1 - probs)
        features, split_bins, leaves, leaf_indices = _grow_tree(
            bins, gradients, hessians, config
        )
        trees.append((features, edges[features, split_bins], leaves))
        log_odds += leaves[leaf_indices]
    return TreeEnsemble(*map(np.stack, zip(*trees)), prior)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of approximate quantile bins, each midway between two values. The last is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    bin_ids = np.cumsum(counts) * (n_bins - 1) // max(len(values), 1)
    ends = np.flatnonzero(np.diff(bin_ids[:-1], prepend=0))
    return np.append(
        (distinct[ends].astype(np.float64) + distinct[ends + 1]) / 2,
        np.full(n_bins - len(ends), np.inf),
    )


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, ...]:
    """Grow one tree level by level.

    Returns each node's split feature and last left-side bin, the leaf values, and each sample's leaf index.
    """
    node, features, split_bins = np.zeros(len(gradients), np.intp), [], []
    for level in range(config.depth):
        n_nodes, node_offsets = 1 << level, node * config.n_bins
        histograms = [
            [
                np.bincount(indices, weights, n_nodes * config.n_bins)
                for weights in (gradients, hessians, None)
            ]
            for indices in (node_offsets + column for column in bins)
        ]
        left = (
            np.reshape(histograms, (len(bins), 3, n_nodes, -1))
            .transpose(1, 2, 0, 3)
            .cumsum(-1)
        )
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + config.l2) for sums in (left, right, parent)
        )
        gains = (
            (left_score + right_score - parent_score)
            / 2
            * (np.minimum(left[2], right[2]) >= config.min_leaf_rows)
        )
        gains = gains.reshape(n_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(1), config.n_bins)
        split_bin[gains.max(1) <= config.min_gain] = config.n_bins - 1
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > split_bin[node])
        features.append(feature)
        split_bins.append(split_bin)
    gradient_sums, hessian_sums = (
        np.bincount(node, weights, 1 << config.depth)
        for weights in (gradients, hessians)
    )
    leaves = -config.learning_rate * gradient_sums / (hessian_sums + config.l2)
    return np.concatenate(features), np.concatenate(split_bins), leaves, node


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
