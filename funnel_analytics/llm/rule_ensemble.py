"""Sparse rule ensemble training (Friedman and Popescu, "Predictive Learning via Rule Ensembles").

Shallow boosted trees are used only to generate candidate rules, one per root-to-node path. A lasso
logistic regression then selects a sparse subset and fits their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from funnel_analytics.llm.arrays import sigmoid

_THRESHOLDS_PER_FEATURE = 128
_MIN_SAMPLES_LEAF = 3
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    """A split condition: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: dict):
        """Evaluate the condition on a dict of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit gradient-boosted trees and return their distinct decision paths, shortest first."""
    rng = np.random.default_rng(seed)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], features[name]) for name in features
    }
    margins = np.full(len(labels), _log_odds(labels))

    def grow_tree(
        rows: np.ndarray, feature_names: list[str], path: Rule
    ) -> Iterator[Rule]:
        probs = sigmoid(margins[rows])
        residuals = labels[rows] - probs
        splits = (
            (*_find_best_split(bins[name][rows], residuals), name)
            for name in feature_names
        )
        gain, split_bin, name = max(splits) if len(path) < max_depth else (0.0, 0, "")
        if gain <= 1e-9:
            leaf_value = residuals.sum() / ((probs * (1 - probs)).sum() + 1)
            margins[evaluate_rule(path, features)] += _LEARNING_RATE * leaf_value
            return
        for above in (False, True):
            child_path = (
                *path,
                Condition(name, above, float(thresholds[name][split_bin])),
            )
            yield tuple(sorted(child_path))
            yield from grow_tree(
                rows[(bins[name][rows] > split_bin) == above], feature_names, child_path
            )

    rules: set[Rule] = set()
    for _ in range(n_trees):
        # Subsample rows and features for each tree to diversify the rules.
        feature_names = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        rules.update(
            grow_tree(np.flatnonzero(rng.random(len(labels)) < 0.7), feature_names, ())
        )
    return sorted(rules, key=lambda rule: (len(rule), rule))


def evaluate_rule(rule: Rule, features: dict[str, np.ndarray]) -> np.ndarray:
    """Return a boolean mask of the examples that satisfy every condition of the rule."""
    mask = np.ones(len(next(iter(features.values()))), bool)
    for condition in rule:
        mask &= condition.holds(features)
    return mask


def fit_lasso_logistic(
    columns: list[np.ndarray],
    labels: np.ndarray,
    penalties: np.ndarray,
    n_iter: int = 60,
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights for boolean columns, minimizing mean log loss plus weighted L1.

    Uses cyclic coordinate descent with clipped Newton steps. Most iterations update only the active
    set, meaning the columns with nonzero weights.
    """
    intercept = _log_odds(labels)
    weights = np.zeros(len(columns))
    margins = np.full(len(labels), intercept)

    def apply_newton_step(
        rows: np.ndarray | slice, weight: float, penalty: float
    ) -> float:
        probs = sigmoid(margins[rows])
        hessian = (probs * (1 - probs)).sum() + 1e-6
        numerator = weight * hessian + (labels[rows] - probs).sum()
        target_weight = (
            np.sign(numerator)
            * max(abs(numerator) - penalty * len(labels), 0)
            / hessian
        )
        step = float(np.clip(target_weight - weight, -1, 1))
        margins[rows] += step
        return weight + step

    for iteration in range(n_iter if 0 < labels.sum() < len(labels) else 0):
        for j in (
            range(len(columns)) if iteration % 15 == 0 else np.flatnonzero(weights)
        ):
            weights[j] = apply_newton_step(
                np.flatnonzero(columns[j]), weights[j], penalties[j]
            )
        intercept = apply_newton_step(slice(None), intercept, 0)
    return intercept, weights


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent distinct values, at evenly spaced ranks and in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    strided_idx = np.arange(0, len(gaps), len(gaps) // _THRESHOLDS_PER_FEATURE + 1)
    selected_idx = np.union1d(strided_idx, np.argsort(gaps, kind="stable")[-8:])
    return distinct[selected_idx] + gaps[selected_idx] / 2


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the largest reduction in squared error from splitting after a bin, and that bin."""
    count, total = len(bins), residuals.sum()
    left_count = np.bincount(bins).cumsum()
    left_sum = np.bincount(bins, residuals).cumsum()
    split_bins = np.flatnonzero(
        (left_count >= _MIN_SAMPLES_LEAF) & (count - left_count >= _MIN_SAMPLES_LEAF)
    )
    if not len(split_bins):
        return 0.0, 0
    left_count = left_count[split_bins]
    left_sum = left_sum[split_bins]
    gains = (
        left_sum**2 / left_count
        + (total - left_sum) ** 2 / (count - left_count)
        - total**2 / count
    )
    return float(gains.max()), int(split_bins[gains.argmax()])
