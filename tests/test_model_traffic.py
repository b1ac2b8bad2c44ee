"""Test the shuffle volume of linear SVM training."""

import numpy as np

from hitcurve.learning import estimators
from hitcurve.learning.classifiers import LinearSvm
from tests.learning_support import HOLD_OUT, make_examples
from tests.traffic import count_shuffled_rows


def test_svm_fit_does_not_shuffle(spark):
    x = np.random.default_rng(2).normal(size=(400, 2))
    examples = make_examples(spark, x, x[:, 0] > 0, np.arange(400) % 2)
    assert (
        count_shuffled_rows(
            spark, lambda: estimators.fit(examples, HOLD_OUT, LinearSvm())
        )
        == 0
    )
