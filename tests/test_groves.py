"""A large random forest is trained as subforests that together form the full ensemble."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from hitcurve.learning import estimators, training
from hitcurve.learning.classifiers import RandomForest
from hitcurve.learning.examples import Examples
from hitcurve.learning.schemes import NUMERIC_FEATURES
from tests.learning_support import HOLD_OUT, as_arrays, make_examples

FOREST = RandomForest(7)


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(320, 3))
    dataset = make_examples(
        spark, x, 2 * x[:, 0] > rng.normal(size=320), np.arange(320) >= 300
    )
    return Examples(
        dataset.rows, list(NUMERIC_FEATURES[:3]), dataset.splits, dataset.sizes
    )


def assert_matches_spark_forests(examples, forests):
    """Assert that scores and feature importances match the Spark ML forests' average, weighted by tree count."""
    tree_counts, (x_test, _) = [len(forest.trees) for forest in forests], as_arrays(
        examples, [HOLD_OUT.test]
    )
    probabilities = [
        [forest.predictProbability(Vectors.dense(row))[1] for row in x_test]
        for forest in forests
    ]
    scores = (
        training.score_holdout(examples, FOREST).toArrow().sort_by("entry_id")["score"]
    )
    np.testing.assert_allclose(
        scores.to_numpy(), np.average(probabilities, axis=0, weights=tree_counts)
    )
    expected = np.average(
        [forest.featureImportances.toArray() for forest in forests],
        axis=0,
        weights=tree_counts,
    )
    actual = dict(
        training.forest_importance(examples, FOREST)
        .select("feature", "importance")
        .collect()
    )
    np.testing.assert_allclose([actual[name] for name in examples.inputs], expected)


def test_subforests_contain_each_tree_once_with_equal_weight(examples, monkeypatch):
    monkeypatch.setattr(estimators, "_LEAVES_PER_GROVE", 3 * 300)
    subforests = estimators.fit_subforests(examples, HOLD_OUT, FOREST)
    assert [len(subforest.trees) for subforest in subforests] == [3, 3, 1]
    assert (
        len(
            {
                tuple(tree.featureImportances.toArray())
                for subforest in subforests
                for tree in subforest.trees
            }
        )
        == 7
    )
    assert_matches_spark_forests(examples, subforests)


def test_small_forest_matches_single_fit(examples):
    assert_matches_spark_forests(examples, [estimators.fit(examples, HOLD_OUT, FOREST)])
