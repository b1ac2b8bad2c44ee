"""Compare boosting on aggregated, weighted rows with Spark ML's fit on the original rows."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from hitcurve.learning import scoring
from hitcurve.learning.classifiers import SEED, BoostedTrees
from tests.learning_support import make_examples


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(11)
    x = np.column_stack(
        [rng.normal(size=(3000, 2)), rng.integers(-1, 2, 3000), np.ones(3000)]
    )
    return make_examples(
        spark,
        x,
        x[:, 0] * x[:, 2] + x[:, 1] > rng.normal(size=3000),
        np.arange(3000) >= 2000,
    )


def fit_and_score(examples, model):
    scored_df = scoring.score_rows(
        examples, examples.fits(model), tolerate_failures=False
    ).results
    return dict(scored_df.select("entry_id", "score").collect())


@pytest.mark.parametrize("min_leaf", [100, 1000, 1001])
def test_weighted_fit_matches_unaggregated_scores(examples, min_leaf):
    df = examples.rows.withColumn("features", array_to_vector("features"))
    params = {
        "maxIter": 4,
        "stepSize": 0.3,
        "maxDepth": 4,
        "maxBins": 8,
        "minInstancesPerNode": min_leaf,
    }
    baseline = GBTClassifier(
        labelCol="target",
        minInfoGain=0.001,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        **params
    )
    predictions_df = baseline.fit(df.filter("block = 0")).transform(
        df.filter("block = 1")
    )
    expected = dict(
        predictions_df.select("entry_id", vector_to_array("probability")[1]).collect()
    )
    assert fit_and_score(
        examples, BoostedTrees(4, 0.3, 4, min_leaf, bins=8)
    ) == pytest.approx(expected, abs=1e-9)


def test_boosting_aggregates_rows_by_bins_and_preserves_total_weight(
    examples, monkeypatch
):
    fit_inputs, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda estimator, df: fit_inputs.append(df) or original_fit(estimator, df),
    )
    assert len(fit_and_score(examples, BoostedTrees(1, 0.3, 2, bins=8))) == 1000
    assert fit_inputs[0].count() <= 8 * 8 * 3 * 2
    assert fit_inputs[0].agg(F.sum("weight")).first()[0] == 2000
