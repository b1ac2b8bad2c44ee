"""Compare boosting with single-leaf late rounds against a full Spark ML fit."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from hitcurve.learning import estimators, training
from hitcurve.learning.classifiers import BoostedTrees
from hitcurve.learning.trees.bins import binned
from tests.learning_support import HOLD_OUT, make_examples

MODEL = BoostedTrees(40, 0.25, 2, min_leaf=20, min_gain=0.05, bins=8)
EARLY_ROUNDS = 12


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(13)
    x = rng.normal(size=(900, 3))
    return make_examples(
        spark,
        x,
        2 * x[:, 0] + x[:, 1] > 1.5 + rng.normal(size=900),
        np.arange(900) >= 600,
    )


def fit_and_score(examples, model):
    binned_examples = binned(examples, HOLD_OUT, model.bins)
    test_df = binned_examples.in_blocks([HOLD_OUT.test]).withColumn(
        "features", array_to_vector("features")
    )
    scored_df = estimators.fit(binned_examples, HOLD_OUT, model).transform(test_df)
    return dict(
        scored_df.select("entry_id", vector_to_array("probability")[1]).collect()
    )


def scores_and_fitted_rounds(examples, model):
    rounds, original_fit = [], GBTClassifier.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            estimators, "_EARLY_STEPS", EARLY_ROUNDS * model.rate, raising=False
        )
        patch.setattr(
            GBTClassifier,
            "fit",
            lambda self, df: rounds.append(self.getMaxIter()) or original_fit(self, df),
        )
        return (
            dict(
                training.score_holdout(examples, model)
                .select("entry_id", "score")
                .collect()
            ),
            rounds,
        )


def test_single_leaf_rounds_contribute_to_scores_without_extra_passes(examples):
    scores, rounds = scores_and_fitted_rounds(examples, MODEL)
    assert rounds == [EARLY_ROUNDS]
    assert scores == pytest.approx(fit_and_score(examples, MODEL), abs=1e-12)
    assert scores != pytest.approx(
        fit_and_score(examples, replace(MODEL, rounds=EARLY_ROUNDS)), abs=1e-4
    )


def test_fits_all_rounds_when_late_rounds_can_split(examples):
    model = replace(MODEL, rounds=2 * EARLY_ROUNDS, min_gain=1e-4)
    scores, rounds = scores_and_fitted_rounds(examples, model)
    assert rounds[-1] == model.rounds
    assert scores == pytest.approx(fit_and_score(examples, model), abs=1e-12)
