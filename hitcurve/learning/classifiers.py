"""Classifier configurations, with their default hyperparameters and search grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

SEED = 42

# Spark ML's maximum tree depth, used when no depth is specified.
MAX_DEPTH = 30

# Number of bins per feature. Trees use the bin edges as split candidates.
BINS = 32

# Cap on training rows: an unpruned tree grows with the training set, and a model has to fit in one JVM.
MAX_FIT_ROWS = 250_000


@dataclass(frozen=True)
class NaiveBayes:
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest variance to every variance."""

    smoothing: float = 1e-9


@dataclass(frozen=True)
class Logistic:
    """Minimizes ``c`` times the summed log loss, plus an ``l1`` or ``l2`` penalty on all weights but the intercept."""

    c: float = 1.0
    penalty: str = "l2"


@dataclass(frozen=True)
class LinearSvm:
    """Minimizes ``c`` times the summed hinge loss, plus half the squared L2 norm of the weights. Scores are margins."""

    c: float = 1.0


@dataclass(frozen=True)
class DecisionTree:
    """Decision tree using Gini impurity. A split requires ``min_split`` rows in the node and ``min_leaf`` per child.

    Training sets larger than ``max_fit_rows`` are downsampled to about that size. All test rows are scored.
    """

    depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    bins: int = BINS
    max_fit_rows: int = MAX_FIT_ROWS


@dataclass(frozen=True)
class RandomForest:
    """Averages ``trees`` decision trees, each trained on a bootstrap sample with per-node feature subsampling."""

    trees: int = 100
    depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    bins: int = BINS
    max_fit_rows: int = MAX_FIT_ROWS


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting with logistic loss: ``rounds`` trees, each scaled by the learning ``rate``.

    Trains on all rows. The plain gradient steps are regularized by a large minimum leaf size, per-node feature
    subsampling, and requiring each split to reduce gradient variance by ``min_gain``. As a result, many trees
    have a single leaf once training nears convergence.
    """

    rounds: int
    rate: float
    depth: int
    min_leaf: int = 100
    min_gain: float = 0.001
    bins: int = BINS


TreeClassifier = DecisionTree | RandomForest | BoostedTrees
Classifier = NaiveBayes | Logistic | LinearSvm | TreeClassifier
Models = Mapping[str, Classifier]

# The six classifiers trained in a study, with their hyperparameters.
STANDARD_MODELS: dict[str, Classifier] = {
    "random_forest": RandomForest(),
    "naive_bayes": NaiveBayes(),
    "decision_tree": DecisionTree(),
    "logistic": Logistic(),
    "boosted_short": BoostedTrees(rounds=100, rate=0.3, depth=6),
    "boosted_long": BoostedTrees(rounds=1000, rate=0.1, depth=6),
}

Grid = Mapping[str, Sequence[object]]

# Hyperparameter search grids for the standard models.
STANDARD_GRIDS: dict[str, Grid] = {
    "random_forest": {
        "trees": (100, 200, 300),
        "depth": (4, 6, 8),
        "min_split": (2, 5, 10),
        "min_leaf": (1, 2, 4),
    },
    "decision_tree": {
        "depth": (3, 5, 10, None),
        "min_split": (2, 5, 10),
        "min_leaf": (1, 2, 4),
    },
    "logistic": {"c": (0.001, 0.01, 0.1, 1, 10, 100), "penalty": ("l1", "l2")},
    "boosted_short": {
        "rounds": (100, 200, 300),
        "rate": (0.01, 0.1, 0.2),
        "depth": (3, 5, 7),
    },
    "boosted_long": {
        "rounds": (500, 1000, 1500),
        "rate": (0.01, 0.05, 0.1),
        "depth": (4, 6, 10),
    },
}


def expand_grid(model: Classifier, grid: Grid) -> dict[str, Classifier]:
    """Return one model per hyperparameter combination, in grid order, keyed by names such as ``c=0.1,penalty=l2``."""
    param_combinations = (dict(zip(grid, values)) for values in product(*grid.values()))
    return {
        ",".join(f"{name}={value}".lower() for name, value in params.items()): replace(
            model, **params
        )
        for params in param_combinations
    }


def tree_count(model: TreeClassifier) -> int:
    """Return the number of trees in a model."""
    match model:
        case BoostedTrees(rounds=count) | RandomForest(trees=count):
            return count
    return 1


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, clipping the exponent to avoid overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
