"""Fit a sparse rule ensemble (Friedman and Popescu 2008) to an in-memory table of numeric features.

Gradient-boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Logistic regression with a lasso penalty then selects a small subset of the rules.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

log = logging.getLogger(__name__)


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def test(self, statistics):
        """Evaluate the condition on a pandas DataFrame or a Spark struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]

_LEARNING_RATE = 0.3
_ROW_SUBSAMPLE = 0.6
_FEATURE_SUBSAMPLE = 0.5
_MIN_LEAF_ROWS = 2
_RIDGE = 1.0
_LASSO_STEPS = 5_000


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _find_best_split(
    node: pd.DataFrame, gradients: np.ndarray, hessians: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold that reduce the logistic loss most, or None if no valid split reduces it.

    The threshold is the midpoint between two adjacent feature values.
    """
    if len(node) < 2 * _MIN_LEAF_ROWS:
        return None
    best_split = None
    best_gain = gradients.sum() ** 2 / (hessians.sum() + _RIDGE) + 1e-6
    for name in node.columns:
        order = np.argsort(node[name].to_numpy(), kind="stable")
        values = node[name].to_numpy()[order]
        cum_grad = gradients[order].cumsum()
        cum_hess = hessians[order].cumsum()
        gains = cum_grad**2 / (cum_hess + _RIDGE) + (cum_grad[-1] - cum_grad) ** 2 / (
            cum_hess[-1] - cum_hess + _RIDGE
        )
        candidates = np.arange(_MIN_LEAF_ROWS - 1, len(values) - _MIN_LEAF_ROWS)
        candidates = candidates[values[candidates] < values[candidates + 1]]
        if len(candidates) and gains[candidates].max() > best_gain:
            split_idx = candidates[gains[candidates].argmax()]
            best_split = (name, float(values[split_idx] + values[split_idx + 1]) / 2)
            best_gain = gains[split_idx]
    return best_split


def _tree_paths(
    node: pd.DataFrame,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, float]]:
    """Grow one tree, yielding the path to each node with its Newton step (0 for internal nodes)."""
    split = _find_best_split(node, gradients, hessians) if depth else None
    yield path, 0.0 if split else gradients.sum() / (hessians.sum() + _RIDGE)
    for above in (False, True) if split else ():
        condition = Condition(split[0], above, split[1])
        mask = condition.test(node).to_numpy()
        # A deeper condition with the same feature and direction makes the earlier one redundant.
        child_path = tuple(
            sorted(
                [
                    *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                    condition,
                ]
            )
        )
        yield from _tree_paths(
            node[mask], gradients[mask], hessians[mask], depth - 1, child_path
        )


def evaluate_rule(rule: Rule, stats_pdf: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce(
        [
            np.ones(len(stats_pdf), bool),
            *(condition.test(stats_pdf) for condition in rule),
        ]
    )


def propose_rules(
    stats_pdf: pd.DataFrame, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Return candidate rules from the paths of boosted trees, shortest first.

    Rules that partition the rows identically are deduplicated, keeping the first.
    """
    rng = np.random.default_rng(seed)
    margins = np.full(len(labels), prior_log_odds(labels))
    paths = []
    for _ in range(trees):
        mask = rng.random(len(labels)) < _ROW_SUBSAMPLE
        columns = rng.permutation(stats_pdf.columns)[
            : max(1, round(_FEATURE_SUBSAMPLE * stats_pdf.shape[1]))
        ]
        probs = sigmoid(margins[mask])
        for path, step in _tree_paths(
            stats_pdf.loc[mask, columns],
            labels[mask] - probs,
            probs * (1 - probs),
            depth,
        ):
            margins += _LEARNING_RATE * step * evaluate_rule(path, stats_pdf)
            paths.append(path)
    unique_rules = {}
    for path in sorted(filter(None, paths), key=len):
        matches = evaluate_rule(path, stats_pdf)
        unique_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), path)
    return list(unique_rules.values())


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total log loss plus `penalties @ abs(weights)`.

    Runs accelerated proximal gradient descent on the distinct rows of the binary feature matrix. A pseudocount of
    0.5 per class, placed at the feature means, keeps the intercept finite.
    """
    unique_rows, inverse = np.unique(
        np.packbits(features, axis=1), axis=0, return_inverse=True
    )
    means = features.mean(axis=0)
    centred = (
        np.vstack([np.unpackbits(unique_rows, axis=1, count=features.shape[1]), means])
        - means
    )
    design = np.column_stack([np.ones(len(centred)), centred])
    counts = np.append(np.bincount(inverse), 1)
    positives = np.append(np.bincount(inverse, labels), 0.5)
    step_size = 4 / np.linalg.eigvalsh(design.T * counts @ design)[-1]
    shrinkage = step_size * np.append(0, penalties)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = lookahead - step_size * design.T.dot(
            counts * sigmoid(design @ lookahead) - positives
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < 1e-3 * step_size:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    else:
        log.warning(
            "the lasso has not settled after %d steps, so its weights are approximate",
            _LASSO_STEPS,
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
