"""Small example datasets and simple, unoptimized reference implementations for the learning tests."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from hitcurve.learning.classifiers import STANDARD_MODELS
from hitcurve.learning.examples import Examples, Split
from hitcurve.sources.tables import local_table

HOLD_OUT = Split(fold=1, train=(0,), test=1)

# Fast models for tests that cover job logic rather than model fitting.
QUICK_MODELS = {
    name: STANDARD_MODELS[name] for name in ("naive_bayes", "decision_tree", "logistic")
}


def make_examples(spark, x, y, blocks, splits=(HOLD_OUT,)) -> Examples:
    """Build examples from a feature matrix, using row indices as entry ids."""
    rows = zip(
        range(len(y)), map(int, blocks), map(int, y), np.asarray(x, float).tolist()
    )
    df = local_table(
        spark, rows, "entry_id bigint, block int, target int, x array<double>"
    )
    feature_cols = {f"x{i}": col("x")[i] for i in range(np.shape(x)[1])}
    return Examples.encode(df.repartition(3), feature_cols, col("block"), list(splits))


def as_arrays(examples: Examples, blocks) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and targets of the given blocks, sorted by entry id."""
    table = examples.in_blocks(blocks).toArrow().sort_by("entry_id")
    return np.array(table["features"].to_pylist()), table["target"].to_numpy()


def pairwise_auc(scores, targets) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores, float)
    targets = np.asarray(targets)
    return (
        np.sign(np.subtract.outer(scores[targets == 1], scores[targets == 0])).mean()
        + 1
    ) / 2


def mean_auc(df: pd.DataFrame, score_col: str, fold_col: str = "fold") -> float:
    """Compute the mean AUC of ``score_col`` against the target across folds, excluding fold 0."""
    return np.mean(
        [
            pairwise_auc(fold_df[score_col], fold_df.target)
            for fold, fold_df in df.groupby(fold_col)
            if fold
        ]
    )


def logistic_objective(x, y, weights, intercept, c=1.0, penalty="l2") -> float:
    """Compute the total log loss plus the regularization penalty scaled by ``1 / c``."""
    log_odds = x @ weights + intercept
    weights = np.asarray(weights)
    penalty_term = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    return (np.logaddexp(0, log_odds) - y * log_odds).sum() + penalty_term / c
