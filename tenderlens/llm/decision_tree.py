"""A classification tree for small tables, light enough to be applied inside a task."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Sends rows to ``above`` if a feature exceeds a threshold. A leaf is just its class."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


Tree = Split | bool


def grow(rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int) -> Tree:
    """Split greedily by Gini impurity. A leaf without a majority of true labels is false."""
    majority = bool(2 * labels.sum() > len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority
    cuts = [
        (*_find_best_split(column, labels, min_leaf), at)
        for at, column in enumerate(rows.T)
    ]
    impurity, threshold, feature = min(cuts, key=lambda cut: cut[0])
    if np.isinf(impurity):
        return majority
    is_above = rows[:, feature] > threshold
    below, above = (
        grow(rows[side], labels[side], max_depth - 1, min_leaf)
        for side in (~is_above, is_above)
    )
    return below if below == above else Split(feature, threshold, below, above)


def predict(tree: Tree, rows: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    is_above = rows[:, tree.feature] > tree.threshold
    classes = np.empty(len(rows), bool)
    classes[is_above] = predict(tree.above, rows[is_above])
    classes[~is_above] = predict(tree.below, rows[~is_above])
    return classes


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """The least impurity that a threshold leaves, infinite if none may be used, and the best."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    true_below = np.cumsum(labels[order])[:-1]
    below = np.arange(1, len(values))
    above = len(values) - below
    true_above = labels.sum() - true_below
    impurity = true_below * (1 - true_below / below) + true_above * (
        1 - true_above / above
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(below, above) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())
