"""Decision trees trained on a small in-memory dataset and evaluated as Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from mienframe.llm.fitting import sigmoid

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Split:
    """An internal node routing rows with ``feature <= threshold`` to ``low``. Leaves are floats."""

    feature: str
    threshold: float
    low: Split | float
    high: Split | float


Tree = Split | float


def fit_tree(
    features: Features,
    targets: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    ridge: float,
) -> Tree:
    """Fit a tree whose leaves predict ``sum(targets) / (sum(weights) + ridge)`` over their rows.

    Labels and unit weights give a classification tree with the Gini criterion. Negative gradients
    and Hessians give a Newton boosting step.
    """
    total_sum = targets.sum()
    total_weight = weights.sum()
    best_gain = total_sum**2 / (total_weight + ridge) + 1e-6
    best_split = None
    for name, values in features.items() if max_depth else ():
        unique_values, inverse = np.unique(values, return_inverse=True)
        left_sum, left_weight = (
            np.bincount(inverse, stat).cumsum()[:-1] for stat in (targets, weights)
        )
        gains = left_sum**2 / (left_weight + ridge) + (total_sum - left_sum) ** 2 / (
            total_weight - left_weight + ridge
        )
        if len(gains) and gains.max() > best_gain:
            split_index = gains.argmax()
            best_gain = gains[split_index]
            best_split = (
                name,
                float(unique_values[split_index : split_index + 2].mean()),
            )
    if best_split is None:
        return float(total_sum / (total_weight + ridge))

    def fit_subtree(mask):
        child_features = {name: values[mask] for name, values in features.items()}
        return fit_tree(
            child_features, targets[mask], weights[mask], max_depth - 1, ridge
        )

    is_low = features[best_split[0]] <= best_split[1]
    return Split(*best_split, fit_subtree(is_low), fit_subtree(~is_low))


def fit_boosted_trees(
    features: Features, labels: np.ndarray, n_trees: int, max_depth: int, rate: float
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. Their sum is the log-odds of label 1."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            fit_tree(
                features, rate * (labels - probs), probs * (1 - probs), max_depth, 1.0
            )
        )
        margins += predict(trees[-1], features)
    return trees


def predict(tree: Tree, features: Features) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[tree.feature] <= tree.threshold
    return np.where(is_low, predict(tree.low, features), predict(tree.high, features))


def as_expression(tree: Tree, features: Mapping[str, Column] | Column) -> Column:
    """Convert a tree to nested ``CASE`` expressions over named columns or struct fields."""
    if not isinstance(tree, Split):
        return lit(tree)
    low = as_expression(tree.low, features)
    high = as_expression(tree.high, features)
    return when(features[tree.feature] <= tree.threshold, low).otherwise(high)
