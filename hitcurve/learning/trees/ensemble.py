"""Represent fitted trees as arrays and score the smaller models nested within an ensemble."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hitcurve.learning.classifiers import (
    MAX_DEPTH,
    BoostedTrees,
    DecisionTree,
    RandomForest,
    TreeClassifier,
    probability,
    tree_count,
)


class TreeEnsemble(NamedTuple):
    """Trees stored as flat arrays: ``roots`` has one entry per tree, and all others have one entry per node.

    A row goes ``left`` unless its ``feature`` exceeds the ``threshold``, and a leaf points to itself. ``value`` is a
    node's positive class fraction or, in a boosted tree, its contribution to the log odds. ``rows`` is the number of
    training rows at the node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    def leaves(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per tree with the leaf index of each row."""
        children = np.column_stack([self.left, self.right]).ravel()
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        for root in self.roots:
            nodes = np.full(len(features), root)
            changed = True
            while changed:
                goes_right = values.take(
                    row_offsets + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                next_nodes = children.take(2 * nodes + goes_right)
                nodes, changed = next_nodes, (next_nodes != nodes).any()
            yield nodes

    def pruned_values(self, depth: int | None, min_split: int) -> np.ndarray:
        """Return each node's prediction after pruning at ``depth`` and at nodes with fewer than ``min_split`` rows."""
        effective_nodes = np.arange(len(self.value))
        level = 0
        parents = self.roots
        while len(parents := parents[self.left[parents] != parents]):
            can_split = (
                (effective_nodes[parents] == parents)
                & (self.rows[parents] >= min_split)
                & (level < (depth or MAX_DEPTH))
            )
            children = np.array([self.left[parents], self.right[parents]])
            effective_nodes[children] = np.where(
                can_split, children, effective_nodes[parents]
            )
            level, parents = level + 1, children.ravel()
        return self.value[effective_nodes]


def score_nested_models(
    trees: TreeEnsemble, features: np.ndarray, models: Sequence[TreeClassifier]
) -> np.ndarray:
    """Return the positive class probability per model and row. Each model is a prefix of ``trees``, possibly pruned."""
    if isinstance(models[0], BoostedTrees):
        return _boosted_scores(trees, features, models)
    return _averaged_scores(trees, features, models)


def _boosted_scores(
    trees: TreeEnsemble, features: np.ndarray, models: Sequence[BoostedTrees]
) -> np.ndarray:
    log_odds = np.zeros(len(features))
    staged_scores = dict.fromkeys(model.rounds for model in models)
    for num_trees, leaves in enumerate(trees.leaves(features), start=1):
        log_odds += trees.value[leaves]
        if num_trees in staged_scores:
            staged_scores[num_trees] = probability(log_odds)
    return np.array([staged_scores[model.rounds] for model in models])


def _averaged_scores(
    trees: TreeEnsemble,
    features: np.ndarray,
    models: Sequence[DecisionTree | RandomForest],
) -> np.ndarray:
    """Average the tree predictions for each model, traversing each tree only once.

    Depth and ``min_split`` are only stopping criteria, so a row's leaf determines its prediction in every model.
    """
    pruning_params = list(
        dict.fromkeys((model.depth, model.min_split) for model in models)
    )
    values = np.column_stack(
        [trees.pruned_values(*params) for params in pruning_params]
    )
    sums = np.zeros((len(features), len(pruning_params)))
    staged_scores = dict.fromkeys(map(tree_count, models))
    for num_trees, leaves in enumerate(trees.leaves(features), start=1):
        sums += values.take(leaves, axis=0)
        if num_trees in staged_scores:
            staged_scores[num_trees] = sums.T / num_trees
    return np.array(
        [
            staged_scores[tree_count(model)][
                pruning_params.index((model.depth, model.min_split))
            ]
            for model in models
        ]
    )
