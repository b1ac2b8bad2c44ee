"""Score a family of tree models on one split with a single fit."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from hitcurve.learning import estimators
from hitcurve.learning.classifiers import (
    MAX_DEPTH,
    BoostedTrees,
    TreeClassifier,
    tree_count,
)
from hitcurve.learning.examples import Examples, FitSpec, feature_matrix
from hitcurve.learning.trees.bins import binned
from hitcurve.learning.trees.ensemble import TreeEnsemble, score_nested_models
from hitcurve.learning.trees.export import export_trees


def model_family_key(model: TreeClassifier) -> Hashable:
    """Return a grouping key shared by models that can be derived from one fit by truncation or pruning."""
    if isinstance(model, BoostedTrees):
        return replace(model, rounds=0)
    return type(model), model.min_leaf, model.bins, model.max_fit_rows


def superset_model(models: Iterable[TreeClassifier]) -> TreeClassifier:
    """Return the model that contains all the given models of a family.

    It has no ``min_split`` constraint, because Spark ML doesn't support one.
    """
    models = list(models)
    largest = max(models, key=tree_count)
    if isinstance(largest, BoostedTrees):
        return largest
    return replace(
        largest,
        depth=max(models, key=lambda model: model.depth or MAX_DEPTH).depth,
        min_split=2,
    )


def scores(
    examples: Examples, fits: Sequence[FitSpec], counted: bool = False
) -> DataFrame:
    """Score the test rows for fits that share a family and split. ``score`` is the positive class probability.

    If ``counted`` is set, models derived from a larger one return only confusion matrix counts: ``rows`` per ``target``
    and predicted class, with that class as the score. This avoids emitting every row once per grid point in a search.
    """
    split = fits[0].split
    models = [fit.model for fit in fits]
    fit_ids = [fit.number for fit in fits]
    test_df = examples.in_blocks([split.test])
    negatives, positives = examples.class_sizes(split.train)
    if not (negatives and positives):
        constant_score = lit(float(positives > 0)).alias("score")
        return test_df.select(
            explode(lit(fit_ids)).alias("fit"), "entry_id", "target", constant_score
        )
    if isinstance(models[0], BoostedTrees):
        bins = models[0].bins
        examples = examples.shared(
            ("binned", split.train, bins), partial(binned, examples, split, bins)
        )
        test_df = examples.in_blocks([split.test])
    if models == [superset_model(models)]:
        return estimators.scores(examples, fits)

    trees = export_trees(
        examples.spark, estimators.fit(examples, split, superset_model(models))
    )
    broadcast_trees = examples.spark.sparkContext.broadcast(tuple(trees))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fit_id, probs in zip(
                fit_ids,
                score_nested_models(
                    TreeEnsemble(*broadcast_trees.value), feature_matrix(batch), models
                ),
            ):
                columns = [
                    np.full(len(probs), fit_id, np.int32),
                    batch["entry_id"],
                    batch["target"],
                    probs,
                ]
                yield pa.record_batch(
                    columns, names=["fit", "entry_id", "target", "score"]
                )

    def compute_confusion_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(models), 2, 2), np.int64)
        for batch in batches:
            targets = batch["target"].to_numpy()
            for model_counts, probs in zip(
                counts,
                score_nested_models(
                    TreeEnsemble(*broadcast_trees.value), feature_matrix(batch), models
                ),
            ):
                model_counts += np.bincount(
                    2 * targets + (probs > 0.5), minlength=4
                ).reshape(2, 2)
        model_idx, target, predicted = nonzero_idx = counts.nonzero()
        columns = [
            np.array(fit_ids, np.int32)[model_idx],
            target.astype(np.int32),
            predicted.astype(float),
            counts[nonzero_idx],
        ]
        yield pa.record_batch(columns, names=["fit", "target", "score", "rows"])

    if counted:
        return test_df.select("target", "features").mapInArrow(
            compute_confusion_counts, "fit int, target int, score double, rows bigint"
        )
    return test_df.mapInArrow(
        score_batches, "fit int, entry_id bigint, target int, score double"
    )
