"""Test that tree hyperparameter search aggregates prediction counts map-side."""

import numpy as np
from pyspark.sql.functions import avg, col

from hitcurve.learning import scoring
from hitcurve.learning.classifiers import DecisionTree
from hitcurve.learning.trees import sweep
from tests.learning_support import make_examples


def test_accuracy_from_prediction_counts_matches_row_level_accuracy(spark):
    rng = np.random.default_rng(3)
    examples = make_examples(
        spark, rng.random((400, 3)), rng.integers(0, 2, 400), np.arange(400) % 2
    )
    fits = examples.fits(DecisionTree(1), DecisionTree(4))
    accuracy = avg((col("predicted") == col("target")).cast("int"))
    expected_df = (
        scoring.score_rows(examples, fits).results.groupBy("fit").agg(accuracy)
    )
    assert dict(scoring.compute_accuracies(examples, fits).results.collect()) == dict(
        expected_df.collect()
    )
    counts = sweep.scores(examples, fits, counted=True).collect()
    assert len(counts) <= 24 and sum(count.rows for count in counts) == 2 * 200
