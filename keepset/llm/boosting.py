"""Gradient-boosted trees for binary classification, small enough to ship with every task.

Features are integer bin indices below ``N_BINS``. Trees are oblivious: all nodes at one depth share
a split, so a tree is a list of splits and a table of leaf values, and scoring is vectorized.
"""

from dataclasses import dataclass

import numpy as np

N_BINS = 64

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. At depth ``d``, tree ``t`` splits ``columns[t, d]`` at ``cuts[t, d]``."""

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by minimizing logistic loss, with one Newton step per tree."""
        columns, cuts = np.zeros((2, n_trees, depth), np.int64)
        leaves = np.zeros((n_trees, 2**depth))
        margins = np.zeros(len(labels))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            leaf_ids = np.zeros(len(labels), np.int64)
            for level in range(depth):
                column, cut = _find_best_split(features, leaf_ids, residuals, hessians)
                columns[tree, level], cuts[tree, level] = column, cut
                leaf_ids += (features[:, column] > cut) << level
            residual_sums, hessian_sums = (
                np.bincount(leaf_ids, values, 2**depth)
                for values in (residuals, hessians)
            )
            leaves[tree] = learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[tree, leaf_ids]
        return cls(columns, cuts, leaves)

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of each row."""
        total = np.zeros(len(features))
        bit_weights = 1 << np.arange(self.cuts.shape[1])
        for columns, cuts, leaves in zip(self.columns, self.cuts, self.leaves):
            total += leaves[(features[:, columns] > cuts) @ bit_weights]
        return total


def _find_best_split(
    features: np.ndarray,
    leaf_ids: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[int, int]:
    """Return the column and cut with the highest gain over all leaves, from gradient histograms."""
    n_leaves = leaf_ids.max() + 1
    n_features = features.shape[1]
    bin_ids = (
        (leaf_ids[:, None] * n_features + np.arange(n_features)) * N_BINS + features
    ).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            bin_ids, np.repeat(values, n_features), n_leaves * n_features * N_BINS
        )
        return histogram.reshape(n_leaves, n_features, N_BINS).cumsum(axis=2)

    left_resid = cumulative_histogram(residuals)
    left_hess = cumulative_histogram(hessians)
    right_resid = left_resid[..., -1:] - left_resid
    right_hess = left_hess[..., -1:] - left_hess
    gains = (
        left_resid**2 / (left_hess + _L2_PENALTY)
        + right_resid**2 / (right_hess + _L2_PENALTY)
    ).sum(axis=0)
    return divmod(int(gains.argmax()), N_BINS)


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins and return the slope and intercept."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + _L2_PENALTY * np.eye(2)
        weights += np.linalg.solve(
            hessian, inputs.T @ (labels - probs) - _L2_PENALTY * weights
        )
    return float(weights[0]), float(weights[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``precision``, or infinity if none does."""
    thresholds = np.linspace(0.5, 1, 100, endpoint=False)
    predicted = probs >= thresholds[:, None]
    n_predicted = predicted.sum(axis=1)
    n_true_pos = (predicted & labels).sum(axis=1)
    return float(
        thresholds[(n_true_pos > 0) & (n_true_pos >= precision * n_predicted)].min(
            initial=np.inf
        )
    )
