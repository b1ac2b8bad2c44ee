"""Logistic regression by Newton's method, for many fits at once.

One pass over the examples computes the loss, gradient and Hessian of every fit, summed per partition and then by
Spark. Only those sums, a few hundred numbers per fit, are collected to the driver to update the weights. A grid of
300 fits therefore needs about twenty passes in total, whereas a quasi-Newton solver needs around a hundred per fit.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitcurve.learning.classifiers import Logistic, probability
from hitcurve.learning.examples import (
    Examples,
    FitSpec,
    feature_matrix,
    split_batches_by_block,
)

_TOLERANCE = 1e-10
_MAX_PASSES = 100
_MAX_SIGN_CHANGES_PER_WEIGHT = 20


class LogisticModel(NamedTuple):
    """Fitted ``weights`` in input order, and the final ``objective``: summed log loss plus penalty divided by c."""

    weights: list[float]
    intercept: float
    objective: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of target 1 for each row of a feature matrix."""
        return probability(features @ self.weights + self.intercept)


def fit(examples: Examples, fits: Sequence[FitSpec]) -> list[LogisticModel]:
    """Train each of ``fits`` to convergence. Their training rows must contain both classes."""
    states = [
        _OptimizerState(
            spec.model, len(examples.inputs), *examples.class_sizes(spec.split.train)
        )
        for spec in fits
    ]
    for _ in range(_MAX_PASSES):
        active = {
            spec: state for spec, state in zip(fits, states) if not state.finished
        }
        if not active:
            return [state.model() for state in states]
        derivatives = _compute_derivatives(
            examples, list(active), np.array([state.trial for state in active.values()])
        )
        for state, *trial_derivatives in zip(active.values(), *derivatives):
            state.advance(*trial_derivatives)
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def scores(examples: Examples, fits: Sequence[FitSpec]) -> DataFrame:
    """Return each fit's test rows with their ``score``, the probability of target 1."""
    return examples.score_tests(
        {spec: model.probabilities for spec, model in zip(fits, fit(examples, fits))}
    )


class _OptimizerState:
    """Newton optimizer state for one fit. The intercept is the last weight, and the only unregularized one."""

    def __init__(
        self, model: Logistic, feature_count: int, negatives: int, positives: int
    ):
        if model.penalty not in ("l1", "l2") or model.c <= 0:
            raise ValueError(f"{model} needs a positive c and the penalty l1 or l2")
        reg_strength = np.append(np.full(feature_count, 1 / model.c), 0.0)
        self.l1 = reg_strength * (model.penalty == "l1")
        self.l2 = reg_strength * (model.penalty == "l2")
        self.best = self.trial = np.append(
            np.zeros(feature_count), np.log(positives / negatives)
        )
        self.objective, self.finished = np.inf, False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the loss and derivatives at ``trial``, or backtrack if the objective increased."""
        trial_objective = (
            loss + self.l1 @ np.abs(self.trial) + self.l2 @ self.trial**2 / 2
        )
        if trial_objective > self.objective * (1 + _TOLERANCE):
            self.trial = self.best + (self.trial - self.best) / 4
            return
        self.best, self.objective = self.trial, trial_objective
        reg_gradient = gradient + self.l2 * self.best
        self.trial = _solve_l1_quadratic(
            self.best, reg_gradient, hessian + np.diag(self.l2), self.l1
        )
        expected_decrease = reg_gradient @ (self.best - self.trial) + self.l1 @ (
            np.abs(self.best) - np.abs(self.trial)
        )
        self.finished = expected_decrease <= _TOLERANCE * self.objective

    def model(self) -> LogisticModel:
        """Return the fitted model. Only valid once ``finished`` is true."""
        return LogisticModel(
            self.trial[:-1].tolist(), float(self.trial[-1]), float(self.objective)
        )


def _compute_derivatives(
    examples: Examples, fits: Sequence[FitSpec], weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each fit's summed log loss, gradient and Hessian at its ``weights``."""
    fits_by_block: dict[int, list[int]] = {}
    for fit_index, spec in enumerate(fits):
        for block in spec.split.train:
            fits_by_block.setdefault(block, []).append(fit_index)
    totals = (
        examples.in_blocks(fits_by_block)
        .select("block", "target", "features")
        .mapInArrow(
            partial(_compute_partition_derivatives, fits_by_block, weights),
            "slot bigint, amount double",
        )
        .groupBy("slot")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    sums = totals.sort_by("slot")["amount"].to_numpy().reshape(len(fits), -1)
    dim = weights.shape[1]
    rows, columns = np.triu_indices(dim)
    hessian = np.empty((len(fits), dim, dim))
    hessian[:, rows, columns] = hessian[:, columns, rows] = sums[:, 1 + dim :]
    return sums[:, 0], sums[:, 1 : 1 + dim], hessian


def _compute_partition_derivatives(
    users: dict[int, list[int]], weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums for :func:`_compute_derivatives`.

    ``users`` maps each block to the indices of the fits that train on it.
    """
    fit_count, dim = weights.shape
    loss = np.zeros((fit_count, 1))
    gradient = np.zeros((fit_count, dim))
    hessian = np.zeros((fit_count, dim, dim))
    for block, examples in split_batches_by_block(batches):
        x = np.column_stack([feature_matrix(examples), np.ones(examples.num_rows)])
        y = examples["target"].to_numpy()
        fit_indices = users[block]
        log_odds = weights[fit_indices] @ x.T
        probabilities = probability(log_odds)
        loss[fit_indices, 0] -= np.log(probability((2 * y - 1) * log_odds)).sum(axis=1)
        gradient[fit_indices] += (probabilities - y) @ x
        for fit_index, stddev in zip(
            fit_indices, np.sqrt(probabilities * (1 - probabilities))
        ):
            weighted = x * stddev[:, None]
            hessian[fit_index] += weighted.T @ weighted
    rows, columns = np.triu_indices(dim)
    partial_sums = np.hstack([loss, gradient, hessian[:, rows, columns]]).ravel()
    yield pa.record_batch(
        {"slot": np.arange(len(partial_sums)), "amount": partial_sums}
    )


def _solve_l1_quadratic(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the quadratic approximation around ``start`` plus the exact L1 penalty.

    Uses an active-set method. With the signs of the weights fixed, the problem is a linear system. Each iteration
    steps towards its solution and either clamps the first weight that would change sign to 0, or activates a
    clamped weight whose gradient magnitude exceeds its penalty.
    """
    # A small damping term keeps the system nonsingular when inputs are constant or collinear.
    hessian = hessian + 1e-12 * (1 + hessian.trace()) * np.eye(len(start))
    weights = start.copy()
    signs = np.sign(start) * (l1 > 0)
    for _ in range(_MAX_SIGN_CHANGES_PER_WEIGHT * len(start)):
        active = (signs != 0) | (l1 == 0)
        current_gradient = gradient + hessian @ (weights - start) + l1 * signs
        step = np.zeros(len(start))
        step[active] = -np.linalg.solve(
            hessian[np.ix_(active, active)], current_gradient[active]
        )
        zero_crossings = np.flatnonzero((weights + step) * signs < 0)
        if len(zero_crossings):
            first_crossing = zero_crossings[
                np.argmin(-weights[zero_crossings] / step[zero_crossings])
            ]
            weights -= step * weights[first_crossing] / step[first_crossing]
            weights[first_crossing] = signs[first_crossing] = 0
            continue
        weights += step
        current_gradient = gradient + hessian @ (weights - start)
        violations = np.where(active, 0, np.abs(current_gradient) - l1 * (1 + 1e-9))
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(current_gradient[violations.argmax()])
    return weights
