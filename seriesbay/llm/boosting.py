"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: per tree and inner node a feature and a limit, per leaf a value."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.zeros(len(rows))
        number = np.arange(len(rows))
        for features, limits, leaves in zip(*self, strict=True):
            node = np.zeros(len(rows), int)
            while len(rows) and node[0] < len(features):
                node = 2 * node + 1 + (rows[number, features[node]] > limits[node])
            total += leaves[node - len(features)] if len(rows) else 0
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> Trees:
    """Trees fitted one after another to the gradient of the logistic loss."""
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, rows.T, strict=True)], 1)
    inner, number = 2**depth - 1, np.arange(len(rows))
    found = Trees(np.zeros((trees, inner), int), np.zeros((trees, inner)), np.zeros((trees, inner + 1)))
    margin = np.zeros(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            width = 2**level
            sums = lambda values, column, width=width: np.bincount(node * bins + column, values, width * bins).reshape(width, bins)
            best = np.full(width, -1.0)
            split = np.zeros((width, 2), int)
            for feature, column in enumerate(binned.T):
                left, weight = (np.cumsum(sums(v, column), 1) for v in (slope, bend))
                right, other = left[:, -1:] - left, weight[:, -1:] - weight
                gain = (left**2 / (weight + 1) + right**2 / (other + 1))[:, : len(limits[feature])]
                if gain.shape[1]:
                    top = gain.argmax(1)
                    value = gain[np.arange(width), top]
                    split[value > best] = np.stack([np.full(width, feature), top], 1)[value > best]
                    best = np.maximum(best, value)
            at = slice(width - 1, 2 * width - 1)
            found.features[tree, at] = split[:, 0]
            found.limits[tree, at] = [limits[f][b] if len(limits[f]) else 0 for f, b in split]
            node = 2 * node + (binned[number, split[node, 0]] > split[node, 1])
        leaves = -rate * np.bincount(node, slope, inner + 1) / (np.bincount(node, bend, inner + 1) + 1)
        found.leaves[tree] = leaves
        margin += leaves[node]
    return found
