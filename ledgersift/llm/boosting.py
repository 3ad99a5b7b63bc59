"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeGrowthSettings:
    """Settings for second-order log-loss boosting with ``bins`` quantile bins per feature and L2-regularized leaves."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 128
    ridge: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True, eq=False)
class MonotoneBoostedTrees:
    """Ensemble of complete binary trees of equal depth, stored one tree per array row.

    A sample moves from node ``i`` to ``2i + 2`` if its value of ``feature[i]`` exceeds ``cut[i]``, else to ``2i + 1``.
    Unsplit nodes have an infinite threshold. ``leaf`` holds each leaf's contribution to the log-odds.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int],
        settings: TreeGrowthSettings,
    ) -> MonotoneBoostedTrees:
        """Fit the ensemble. ``labels`` must contain both classes.

        The probability is non-decreasing in features with constraint +1 and non-increasing in those with -1.
        """
        thresholds = np.stack(
            [_candidate_thresholds(column, settings.bins) for column in features.T]
        )
        binned = np.column_stack(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, features.T)
            ]
        )
        prior = float(np.log(labels.mean() / (1 - labels.mean())))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(settings.trees):
            probs = _sigmoid(margins)
            feature, split_bin, leaf, leaf_ids = _grow_tree(
                binned, probs - labels, probs * (1 - probs), constraints, settings
            )
            margins += settings.rate * leaf[leaf_ids]
            trees.append(
                (feature, thresholds[feature, split_bin], settings.rate * leaf)
            )
        return cls(*map(np.stack, zip(*trees)), prior)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-wise traversal vectorized over rows and trees."""
        n_trees, n_splits = self.cut.shape
        tree_ids = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(features, self.feature[tree_ids, node], axis=1)
            node = 2 * node + 1 + (values > self.cut[tree_ids, node])
        return _sigmoid(self.prior + self.leaf[tree_ids, node - n_splits].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _candidate_thresholds(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between each quantile and the next distinct value, padded to ``bins`` with infinity."""
    distinct = np.append(np.unique(column), np.inf)
    indices = np.unique(
        np.searchsorted(
            distinct, np.quantile(column, np.arange(1, bins) / bins, method="lower")
        )
    )
    return np.pad(
        (distinct[indices] + distinct[indices + 1]) / 2,
        (0, bins - len(indices)),
        constant_values=np.inf,
    )


def _grow_tree(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: Sequence[int],
    settings: TreeGrowthSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each split's feature and last left-side bin, the leaf values and each row's leaf index.

    A split on a constrained feature must order its child values accordingly. Their midpoint then bounds all descendant
    values on either side, which makes the whole tree monotonic.
    """
    n_features = binned.shape[1]
    constraints = np.asarray(constraints)
    flat_bins = binned + settings.bins * np.arange(n_features)
    rows = np.arange(len(binned))
    weights = (np.repeat(gradients, n_features), np.repeat(hessians, n_features), None)
    node = np.zeros(len(binned), np.int64)
    lower = np.array([-np.inf])
    upper = np.array([np.inf])
    split_features, split_bins = [], []

    for level in range(settings.depth):
        nodes, shape = np.arange(1 << level), (1 << level, n_features, settings.bins)
        hist_indices = (flat_bins + node[:, None] * n_features * settings.bins).ravel()
        left_sums = [
            np.bincount(hist_indices, weight, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weight in weights
        ]
        grad_sum, hess_sum, counts = (
            np.stack([total, total[..., -1:] - total]) for total in left_sums
        )

        values = (-grad_sum / (hess_sum + settings.ridge)).clip(
            lower[:, None, None], upper[:, None, None]
        )
        loss = (grad_sum * values + (hess_sum + settings.ridge) * values**2 / 2).sum(
            axis=0
        )
        is_allowed = (counts.min(axis=0) >= settings.min_leaf_rows) & (
            (values[1] - values[0]) * constraints[:, None] >= 0
        )
        # Splitting after the last bin sends every row left, which represents "no split".
        is_allowed[:, 0, -1] = True
        loss[~is_allowed] = np.inf
        feature = loss.min(axis=2).argmin(axis=1)
        split_bin = np.array(
            [_middle_argmin(node_losses) for node_losses in loss[nodes, feature]]
        )

        child_values = values[:, nodes, feature, split_bin]
        direction = constraints[feature] * (split_bin < settings.bins - 1)
        midpoint = np.repeat(child_values.mean(axis=0), 2)
        side = np.outer(direction, [-1, 1]).ravel()
        lower = np.where(side > 0, midpoint, np.repeat(lower, 2))
        upper = np.where(side < 0, midpoint, np.repeat(upper, 2))
        node = 2 * node + (binned[rows, feature[node]] > split_bin[node])
        split_features.append(feature)
        split_bins.append(split_bin)
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        child_values.T.ravel(),
        node,
    )


def _middle_argmin(losses: np.ndarray) -> int:
    """Return the middle index among tied minima. Empty bins cause ties, and the middle split has the widest margin."""
    min_indices = np.flatnonzero(losses == losses.min())
    return min_indices[len(min_indices) // 2]
