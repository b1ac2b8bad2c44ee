"""Test that hyperparameter search finds a row's leaf once per tree and scores all nested models from it."""

import tracemalloc

import numpy as np

from hitcurve.learning.classifiers import RandomForest
from hitcurve.learning.trees.ensemble import TreeEnsemble, score_nested_models

DEPTH = 30


def make_skewed_tree():
    """Build a tree where node 2k has 100 - 2k samples and routes x <= k to leaf 2k + 1. Node values equal node IDs."""
    ids = np.arange(2 * DEPTH + 1)
    is_split = (ids % 2 == 0) & (ids < 2 * DEPTH)
    return TreeEnsemble(
        np.array([0]),
        0 * ids,
        ids / 2,
        ids + is_split,
        ids + 2 * is_split,
        ids.astype(float),
        100 - ids,
    )


def test_each_model_respects_its_max_depth_and_min_split_size():
    models = [
        RandomForest(1),
        RandomForest(1, 3),
        RandomForest(1, None, 92),
        RandomForest(1, 3, 101),
    ]
    scores = score_nested_models(
        make_skewed_tree(), np.array([[0.0], [2.0], [7.0], [99.0]]), models
    )
    assert scores.tolist() == [
        [1, 5, 15, 60],
        [1, 5, 6, 6],
        [1, 5, 10, 10],
        [0, 0, 0, 0],
    ]


def test_scoring_peak_memory_is_below_one_input_copy_per_tree_level():
    features = np.linspace(0, DEPTH, 20_000)[:, None]
    tracemalloc.start()
    try:
        score_nested_models(
            make_skewed_tree(), features, [RandomForest(1), RandomForest(1, 3)]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < DEPTH * features.nbytes
