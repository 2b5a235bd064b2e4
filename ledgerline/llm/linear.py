"""Logistic regression on sparse hashed features, small enough to fit on one machine.

Rows of a sample are given as two arrays of (row, feature) pairs with a value
each.  Training data is bounded by its callers; scoring runs inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Sparse:
    """Non-zero entries of a matrix with ``rows`` rows."""

    rows: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def take(self, chosen: np.ndarray) -> Sparse:
        """The rows marked in the boolean array ``chosen``, renumbered."""
        keep, number = chosen[self.row], np.cumsum(chosen) - 1
        return Sparse(int(chosen.sum()), number[self.row[keep]], self.feature[keep], self.value[keep])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.feature], minlength=self.rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(data: Sparse, dense: np.ndarray, target: np.ndarray, features: int, ridge: float = 1e-4,
                 steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the sparse features and of the columns of ``dense``, by accelerated gradient descent.

    ``target`` may hold probabilities.  ``ridge`` penalises the sparse weights.
    """
    if data.rows == 0:
        return np.zeros(features), np.zeros(dense.shape[1])
    # the squared length of the longest row bounds the curvature
    length = np.bincount(data.row, data.value**2, minlength=data.rows) + (dense**2).sum(axis=1)
    rate = 4 / max(length.max(), 1e-9)
    weights = ahead = np.zeros(features + dense.shape[1])
    momentum = 1.0
    for _ in range(steps):
        error = (sigmoid(data.times(ahead[:features]) + dense @ ahead[features:]) - target) / data.rows
        slope = np.concatenate([np.bincount(data.feature, data.value * error[data.row], minlength=features)
                                + ridge * ahead[:features], error @ dense])
        after = ahead - rate * slope
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = after + (momentum - 1) / following * (after - weights)
        weights, momentum = after, following
    return weights[:features], weights[features:]
