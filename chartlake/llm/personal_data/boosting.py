"""Gradient-boosted trees over small integer features, compiled to a single SQL expression.

Spark evaluates the expression inside a higher-order array function, where a fitted MLlib model
cannot be called. Each text's candidates are thus scored in its row, avoiding a shuffle to regroup
them.
"""

from dataclasses import dataclass

import numpy as np

from chartlake.llm.training import sigmoid

_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that sends rows with feature value <= ``limit`` to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def margin_sql(self, features_expr: str) -> str:
        """Return SQL that computes the margin for the feature array ``features_expr``."""
        return " + ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees that minimise logistic loss, with one Newton step per tree (Friedman, 2001)."""
    distinct, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    features = distinct[:, :-1]
    labels = distinct[:, -1]
    trees, margins = [], np.zeros(len(features))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        residuals = counts * (labels - probs)
        hessians = counts * probs * (1 - probs)
        trees.append(
            _grow_tree(features, residuals, hessians, max_depth, learning_rate)
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = round(
        float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY)), 5
    )
    if max_depth == 0:
        return leaf_value

    num_bins = features.max() + 1
    num_features = features.shape[1]
    bin_indices = (features + num_bins * np.arange(num_features)).ravel()
    low_residual, low_hessian = (
        np.bincount(
            bin_indices, np.repeat(values, num_features), num_bins * num_features
        )
        .reshape(num_features, -1)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    scores = _structure_score(low_residual, low_hessian) + _structure_score(
        residual_sum - low_residual, hessian_sum - low_hessian
    )
    if scores.max() - _structure_score(residual_sum, hessian_sum) < _MIN_SPLIT_GAIN:
        return leaf_value
    feature, threshold = map(int, np.unravel_index(scores.argmax(), scores.shape))
    is_low = features[:, feature] <= threshold
    children = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(feature, threshold, *children)


def _structure_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return np.square(residual_sum) / (hessian_sum + _L2_PENALTY)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree}D"
    low = _tree_to_sql(tree.low, features_expr)
    high = _tree_to_sql(tree.high, features_expr)
    return f"CASE WHEN {features_expr}[{tree.feature}] <= {tree.limit} THEN {low} ELSE {high} END"
