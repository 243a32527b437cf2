"""Fitted tree models of Spark as plain trees, to score rows wherever they are.

A tree is a number (leaf) or a tuple ``(feature, threshold, left, right)``;
values up to the threshold go left.
"""

from __future__ import annotations

import numpy as np


def _plain(node, leaf):
    if node.subtreeDepth() == 0:
        return float(leaf(node))
    split = node.split()
    return (split.featureIndex(), split.threshold(), _plain(node.leftChild(), leaf), _plain(node.rightChild(), leaf))


def class_trees(model) -> list:
    """Trees of a random forest classifier; leaves hold the share of class 1."""
    return [_plain(t._call_java("rootNode"), lambda n: n.impurityStats().prob(1.0)) for t in model.trees]


def boosted_trees(model) -> list[tuple[float, object]]:
    """``(weight, tree)`` of a boosted classifier; the sum's sign is the class."""
    return [(w, _plain(t._call_java("rootNode"), lambda n: n.prediction()))
            for w, t in zip(model.treeWeights, model.trees)]


def tree_sql(tree, names: list[str]) -> str:
    """The tree as a nested ``CASE`` expression over ``names``."""
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    return (f"CASE WHEN {names[feature]} <= {threshold!r}D THEN {tree_sql(left, names)} "
            f"ELSE {tree_sql(right, names)} END")


def tree_values(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's value for every row of a feature matrix."""
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, threshold, left, right = tree
    low = rows[:, feature] <= threshold
    values = np.empty(len(rows))
    values[low] = tree_values(left, rows[low])
    values[~low] = tree_values(right, rows[~low])
    return values
