"""Histogram-based gradient-boosted trees for binary classification (Friedman 2001; Ke et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is the L2 penalty on leaves; a split needs ``min_rows`` rows per child."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 64
    ridge: float = 1.0
    min_rows: int = 3


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as flat arrays, one row per tree. The children of node i are 2i + 1 and 2i + 2.

    A sample goes right if its value for the node's ``feature`` exceeds ``threshold``, which is infinite when
    no split has positive gain. ``leaf`` holds the leaf log odds, which are added to ``prior``.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row. Traversal is vectorised over rows and trees at each level."""
        tree = np.arange(len(self.leaf))
        n_splits = self.feature.shape[1]
        node = np.zeros((len(features), len(tree)), np.intp)
        for _ in range(n_splits.bit_length()):
            go_right = (
                np.take_along_axis(features, self.feature[tree, node], axis=1)
                > self.threshold[tree, node]
            )
            node = 2 * node + 1 + go_right
        return _sigmoid(self.prior + self.leaf[tree, node - n_splits].sum(axis=1))


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad_hess: tuple,
    settings: BoostingConfig,
):
    """Return each node's best feature and the highest bin sent left, which is the last bin if no split has any gain."""
    hist_indices = [node * settings.bins + column for column in binned]
    histograms = [
        [np.bincount(idx, weights, n_nodes * settings.bins) for idx in hist_indices]
        for weights in (*grad_hess, None)
    ]
    left = np.reshape(histograms, (3, len(binned), n_nodes, settings.bins)).cumsum(
        axis=-1
    )
    total = left[..., -1:]
    right = total - left

    def score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.ridge)

    gain = np.where(
        np.minimum(left[2], right[2]) >= settings.min_rows,
        score(left) + score(right) - score(total),
        0,
    )
    gain = gain.transpose(1, 0, 2).reshape(n_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), settings.bins)
    return split_feature, np.where(
        gain.max(axis=1) > 1e-9, split_bin, settings.bins - 1
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit trees to labels in [0, 1] using Newton steps on the log loss. With no training rows, predictions are 0.5."""
    bin_edges = np.full((features.shape[1], settings.bins), np.inf)
    if len(features):
        bin_edges[:, :-1] = np.quantile(
            features,
            np.arange(1, settings.bins) / settings.bins,
            axis=0,
            method="midpoint",
        ).T
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )

    n_leaves = 2**settings.depth
    row_indices = np.arange(len(features))
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        feature=np.zeros((settings.trees, n_leaves - 1), np.intp),
        threshold=np.zeros((settings.trees, n_leaves - 1)),
        leaf=np.zeros((settings.trees, n_leaves)),
    )
    margin = np.full(len(features), model.prior)
    for tree in range(settings.trees):
        probability = _sigmoid(margin)
        grad_hess = (labels - probability, probability * (1 - probability))
        node = np.zeros(len(features), np.intp)
        for level in range(settings.depth):
            n_nodes = 2**level
            split_feature, split_bin = _find_best_splits(
                binned, node, n_nodes, grad_hess, settings
            )
            model.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_feature, split_bin
            ]
            node = 2 * node + (
                binned[split_feature[node], row_indices] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, weights, n_leaves) for weights in grad_hess
        )
        model.leaf[tree] = settings.rate * residual_sum / (hessian_sum + settings.ridge)
        margin += model.leaf[tree, node]
    return model
