"""Gaussian naive Bayes, fitted on all splits at once from a single aggregation of per-block moments."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, lit, posexplode

from hitcurve.learning.classifiers import probability
from hitcurve.learning.examples import Examples, FitSpec
from hitcurve.operators.moments import moments, pool_moments
from hitcurve.sources.tables import local_table

_MIN_SCORE = 1e-9
_BOTH_CLASSES = 2


def scores(examples: Examples, fits: Sequence[FitSpec]) -> DataFrame:
    """Return each fit's test rows with their ``score``, the posterior probability of target 1.

    If the training rows have a single class or only constant features, the score is the prior.
    """
    fitted = zip(fits, _class_moments(examples, fits))
    return examples.score_tests(
        {
            spec: _build_scorer(examples, spec, means, variances)
            for spec, (means, variances) in fitted
        }
    )


def _build_scorer(
    examples: Examples, spec: FitSpec, means: np.ndarray, variances: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    negatives, positives = examples.class_sizes(spec.split.train)
    epsilon = spec.model.smoothing * variances[_BOTH_CLASSES].max()
    if not (negatives and positives and epsilon):
        return lambda features: np.full(
            len(features), positives / (negatives + positives)
        )
    smoothed = variances + epsilon
    base_log_odds = (
        np.log(positives / negatives) + np.log(smoothed[0] / smoothed[1]).sum() / 2
    )

    def compute_posterior(features: np.ndarray) -> np.ndarray:
        # Subtract per feature before summing, so that very large distances cancel without losing the small ones.
        negative_distance, positive_distance = (
            (features - means[target]) ** 2 / smoothed[target] for target in (0, 1)
        )
        probabilities = probability(
            base_log_odds + (negative_distance - positive_distance).sum(axis=1) / 2
        )
        return np.where(probabilities < _MIN_SCORE, 0.0, probabilities)

    return compute_posterior


def _class_moments(examples: Examples, fits: Sequence[FitSpec]) -> np.ndarray:
    """Compute each fit's training feature means and variances for class 0, class 1 and both classes pooled."""
    block_fit_pairs = [
        (block, fit_index)
        for fit_index, spec in enumerate(fits)
        for block in spec.split.train
    ]
    block_moments = (
        examples.in_blocks(block for block, _ in block_fit_pairs)
        .select("block", "target", posexplode("features").alias("feature", "value"))
        .groupBy("block", "target", "feature")
        .agg(*moments("value"))
        .join(
            broadcast(
                local_table(examples.spark, block_fit_pairs, "block int, place int")
            ),
            "block",
        )
        .withColumn("target", explode(array("target", lit(_BOTH_CLASSES))))
    )
    class_stats = np.zeros((len(fits), 2, _BOTH_CLASSES + 1, len(examples.inputs)))
    for row in pool_moments(block_moments, ["place", "target", "feature"]).collect():
        class_stats[row.place, :, row.target, row.feature] = row.mean, row.variance
    return class_stats
