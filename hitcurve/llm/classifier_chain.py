"""Classifier chain of sparse logistic regression models, each using earlier models' probabilities as features."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of the given ``shape`` in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a new matrix with ``values`` appended as the last column."""
        num_rows, num_cols = self.shape
        rows = np.append(self.rows, np.arange(num_rows))
        columns = np.append(self.columns, np.full(num_rows, num_cols))
        return SparseRows(
            rows, columns, np.append(self.values, values), (num_rows, num_cols + 1)
        )


def fit_chain(
    features: SparseRows,
    labels: np.ndarray,
    counts: np.ndarray,
    folds: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Fit one weight vector per column of ``labels``: feature weights, intercept, then weights for earlier labels.

    A label is 0, 1, or NaN if unknown. ``counts`` gives the number of identical examples each row represents. Each
    model trains on out-of-fold probabilities for the earlier labels, so they are only as accurate as on unseen data.
    """
    inputs = features.with_column(np.ones(len(labels)))
    chain = []
    for position, label_column in enumerate(labels.T, start=1):
        labeled_counts = counts * ~np.isnan(label_column)
        target = np.nan_to_num(label_column)
        chain.append(fit_logistic(inputs, target, labeled_counts, penalty))
        if position < labels.shape[1]:
            inputs = inputs.with_column(
                predict_out_of_fold(inputs, target, labeled_counts, folds, penalty)
            )
    return chain


def predict_chain(features: SparseRows, chain: list[np.ndarray]) -> list[np.ndarray]:
    """Predict the probability of each label for all rows."""
    inputs = features.with_column(np.ones(features.shape[0]))
    probabilities = []
    for weights in chain:
        probabilities.append(_sigmoid(inputs.times(weights)))
        inputs = inputs.with_column(probabilities[-1])
    return probabilities


def predict_out_of_fold(
    inputs: SparseRows,
    target: np.ndarray,
    counts: np.ndarray,
    folds: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(folds):
        weights = fit_logistic(inputs, target, counts * (folds != fold), penalty)
        probabilities[folds == fold] = _sigmoid(inputs.times(weights))[folds == fold]
    return probabilities


def fit_logistic(
    inputs: SparseRows, target: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize the total log loss plus ``penalty`` times the L1 norm of the weights. Inputs must be non-negative.

    Uses accelerated proximal gradient descent (FISTA), with per-coordinate step sizes derived from a curvature bound.
    """
    inputs_t = inputs.transposed()
    step_sizes = 4 / np.maximum(
        inputs_t.times(counts * inputs.times(np.ones(inputs.shape[1]))), 1e-9
    )
    weights = lookahead = np.zeros(inputs.shape[1])
    for iteration in range(_MAX_ITERATIONS):
        updated = lookahead - step_sizes * inputs_t.times(
            counts * (_sigmoid(inputs.times(lookahead)) - target)
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * penalty, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
