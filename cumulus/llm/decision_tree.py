"""A small classification tree over numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """A leaf with an answer, or a split: rows with feature <= limit go to `low`."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    low: "Node | None" = None
    high: "Node | None" = None


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def fit(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """Grow a tree by the splits that lower the Gini impurity most; ties go to the first feature."""
    leaf = Node(bool(labels.mean() >= 0.5))
    if not depth or labels.all() or not labels.any():
        return leaf
    best = (_impurity(labels) - 1e-9, -1, 0.0)
    for j in range(features.shape[1]):
        values = np.unique(features[:, j])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, j] <= limit
            best = min(best, (_impurity(labels[low]) + _impurity(labels[~low]), j, float(limit)), key=lambda x: x[0])
    _, feature, limit = best
    if feature < 0:
        return leaf
    low = features[:, feature] <= limit
    return Node(leaf.answer, feature, limit, fit(features[low], labels[low], depth - 1), fit(features[~low], labels[~low], depth - 1))


def predict(node: Node, features: np.ndarray) -> np.ndarray:
    """The answer for every row."""
    if node.feature < 0:
        return np.full(len(features), node.answer)
    return np.where(features[:, node.feature] <= node.limit, predict(node.low, features), predict(node.high, features))
