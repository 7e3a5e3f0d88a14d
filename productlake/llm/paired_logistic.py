"""Sparse logistic regression with non-negative weights and a penalty on score differences between paired inputs."""

from typing import NamedTuple

import numpy as np

MAX_SWEEPS = 200
NEW_FEATURES_PER_SWEEP = 16
TOLERANCE = 2e-3


class SparseEntries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_column(self, num_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each column's row indices and values, sorted by row so that the input order does not matter."""
        order = np.lexsort((self.rows, self.columns))
        split_points = np.searchsorted(self.columns[order], np.arange(1, num_columns))
        return list(
            zip(
                np.split(self.rows[order], split_points),
                np.split(self.values[order], split_points),
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit(
    features: SparseEntries,
    labels: np.ndarray,
    pair_penalty: SparseEntries,
    num_features: int,
    l1: float,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Return the weights ``w >= 0`` and the bias that minimise the regularised log loss.

    The objective is ``log_loss + l1 * sum(w) + l2 * sum(w**2) / 2 + w.T @ pair_penalty @ w / 2``.

    Each coordinate descent sweep takes Newton steps on the non-zero weights and adds the features with the steepest
    descent to the active set. A featureless pseudo-example with label 0.5 keeps the bias finite when one class is absent.
    """
    feature_columns = features.by_column(num_features)
    penalty_columns = pair_penalty.by_column(num_features)
    labels = np.append(labels, 0.5)
    bias = float(np.log(labels.sum() / (1 - labels).sum()))
    weights = np.zeros(num_features)
    logits = np.full(len(labels), bias)
    for _ in range(MAX_SWEEPS):
        probs = sigmoid(logits)
        gains = (
            np.bincount(
                features.columns,
                features.values * (labels - probs)[features.rows],
                num_features,
            )
            - l1
        )
        gains = gains - np.bincount(
            pair_penalty.columns,
            pair_penalty.values * weights[pair_penalty.rows],
            num_features,
        )
        candidates = np.flatnonzero((gains > 0) & (weights == 0))
        new_features = candidates[
            np.argsort(-gains[candidates], kind="stable")[:NEW_FEATURES_PER_SWEEP]
        ]
        prev_weights = weights.copy()
        for column in (*new_features, *np.flatnonzero(weights)):
            (rows, values), (penalty_rows, penalties) = (
                feature_columns[column],
                penalty_columns[column],
            )
            probs = sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows])
                + l1
                + l2 * weights[column]
                + penalties @ weights[penalty_rows]
            )
            curvature = (
                values**2 @ (probs * (1 - probs))
                + l2
                + penalties[penalty_rows == column].sum()
            )
            step = max(min(-gradient / curvature, 1.0), -1.0, -weights[column])
            weights[column] += step
            logits[rows] += step * values
        probs = sigmoid(logits)
        bias_step = float(
            np.clip((labels - probs).sum() / (probs * (1 - probs)).sum(), -1, 1)
        )
        bias = bias + bias_step
        logits = logits + bias_step
        if np.abs(weights - prev_weights).max(initial=abs(bias_step)) < TOLERANCE:
            break
    return weights, bias
