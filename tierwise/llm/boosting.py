"""Gradient-boosted trees trained on a bounded sample and compiled to one Spark SQL expression.

The trees minimise log loss using Newton steps (Friedman, 2001; Chen and Guestrin, 2016). They
compile to nested conditionals on integer features, so scoring runs in generated code at any scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tierwise.functions.literals import double

_L2 = 1.0
_MIN_GAIN = 0.01


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split on ``feature <= bound`` into ``low`` and ``high``."""

    value: float = 0.0
    feature: int = 0
    bound: int = 0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def values(self, features: np.ndarray) -> np.ndarray:
        """Return the tree's prediction for each row of features."""
        if self.low is None:
            return np.full(len(features), self.value)
        is_low = features[:, self.feature] <= self.bound
        return np.where(is_low, self.low.values(features), self.high.values(features))

    def sql(self, columns: Sequence[str]) -> str:
        """Compile the tree to a SQL expression over the given feature columns."""
        if self.low is None:
            return double(self.value)
        condition = f"{columns[self.feature]} <= {self.bound}"
        return f"IF({condition}, {self.low.sql(columns)}, {self.high.sql(columns)})"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose summed predictions estimate the log-odds of the 0/1 labels."""
    margins, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += ensemble[-1].values(features)
    return ensemble


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    resid_sum = residuals.sum()
    hess_sum = hessians.sum()
    best_gain = resid_sum**2 / (hess_sum + _L2) + _MIN_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        bin_values, bin_indices = np.unique(features[:, feature], return_inverse=True)
        low_resid = np.cumsum(np.bincount(bin_indices, residuals))[:-1]
        low_hess = np.cumsum(np.bincount(bin_indices, hessians))[:-1]
        gains = low_resid**2 / (low_hess + _L2) + (resid_sum - low_resid) ** 2 / (
            hess_sum - low_hess + _L2
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(bin_values[gains.argmax()]))
    if best_split is None:
        return Tree(value=float(learning_rate * resid_sum / (hess_sum + _L2)))

    feature, bound = best_split
    is_low = features[:, feature] <= bound
    low, high = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return Tree(feature=feature, bound=bound, low=low, high=high)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept mapping held-out margins to calibrated log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def find_best_threshold(scores: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold that maximises F-beta, midway between two adjacent scores.

    Falls back to 0.5 unless both classes are present.
    """
    if labels.all() or not labels.any():
        return 0.5
    bin_values, bin_indices = np.unique(scores, return_inverse=True)
    predicted_positives = np.cumsum(np.bincount(bin_indices)[::-1])[::-1]
    true_positives = np.cumsum(np.bincount(bin_indices, labels)[::-1])[::-1]
    best_bin = int(
        np.argmax(true_positives / (beta**2 * labels.sum() + predicted_positives))
    )
    return (
        float(bin_values[best_bin] + (bin_values[best_bin - 1] if best_bin else 0)) / 2
    )
