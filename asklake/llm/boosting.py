"""Gradient-boosted trees for binary classification, small enough to score inside an Arrow UDF.

The trees are symmetric (oblivious): all nodes on a level use the same split, so the split results
form the bits of the leaf index and a whole batch is scored with a few array operations.
"""

from dataclasses import dataclass

import numpy as np

SPLITS_PER_FEATURE = 24
L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble with a split feature and threshold per tree level and a log-odds value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        log_odds = np.zeros(len(rows))
        bit_weights = 1 << np.arange(self.features.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            log_odds += leaves[(rows[:, features] > thresholds) @ bit_weights]
        return _logistic(log_odds)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit the ensemble one tree at a time, minimising logistic loss with Newton steps."""
    # Candidates with the same format have identical features, so deduplicate and weight by count.
    unique_rows, counts = np.unique(
        np.column_stack([rows, labels]), axis=0, return_counts=True
    )
    rows = unique_rows[:, :-1]
    labels = unique_rows[:, -1]
    quantiles = np.quantile(
        rows, np.linspace(0, 1, SPLITS_PER_FEATURE), axis=0, method="lower"
    )
    splits = [
        (i, value)
        for i, column in enumerate(quantiles.T)
        for value in np.unique(column)
    ]
    features, thresholds = map(np.array, zip(*splits))
    split_masks = (rows[:, features] > thresholds).astype(float)

    log_odds = np.zeros(len(rows))
    best_splits = np.zeros((trees, depth), int)
    leaf_values = []
    for tree in range(trees):
        probs = _logistic(log_odds)
        grad_hess = counts * np.stack([labels - probs, probs * (1 - probs)])
        leaf_ids = np.zeros(len(rows), int)
        for level in range(depth):
            best_splits[tree, level] = _find_best_split(
                split_masks, grad_hess, leaf_ids
            )
            leaf_ids += split_masks[:, best_splits[tree, level]].astype(int) << level
        neg_grad, hess = (
            np.bincount(leaf_ids, weights, 2**depth) for weights in grad_hess
        )
        leaf_values.append(learning_rate * neg_grad / (hess + L2_REGULARIZATION))
        log_odds += leaf_values[-1][leaf_ids]
    return BoostedTrees(
        features[best_splits], thresholds[best_splits], np.array(leaf_values)
    )


def _find_best_split(
    split_masks: np.ndarray, grad_hess: np.ndarray, leaf_ids: np.ndarray
) -> int:
    gains = np.zeros(split_masks.shape[1])
    for leaf_id in np.unique(leaf_ids):
        in_leaf = leaf_ids == leaf_id
        right = grad_hess[:, in_leaf] @ split_masks[in_leaf]
        left = grad_hess[:, in_leaf].sum(axis=1, keepdims=True) - right
        gains += sum(
            neg_grad**2 / (hess + L2_REGULARIZATION) for neg_grad, hess in (right, left)
        )
    return int(np.argmax(gains.round(6)))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
