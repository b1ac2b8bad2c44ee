"""Test that logistic regression, naive Bayes and the linear SVM optimize their objectives."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import array_to_vector

from hitcurve.features.modelling_table import prepare
from hitcurve.learning import classifiers, estimators, logistic, scoring, training
from hitcurve.learning.classifiers import (
    STANDARD_GRIDS,
    LinearSvm,
    Logistic,
    expand_grid,
)
from hitcurve.learning.examples import FitSpec, FoldedTable
from hitcurve.learning.schemes import ALL_FEATURES
from hitcurve.sources.tables import chart_entries
from tests.learning_support import (
    as_arrays,
    make_examples,
    logistic_objective,
    pairwise_auc,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4))
    return make_examples(
        spark,
        x,
        x @ [2, -1, 0, 0.2] + rng.logistic(size=400) > 1,
        np.arange(400) >= 300,
    )


def as_vectors(examples, block):
    df = examples.in_blocks([block]).withColumn("features", array_to_vector("features"))
    return df.withColumnRenamed("target", "label")


@pytest.mark.parametrize("model", [Logistic(1, "l2"), Logistic(0.05, "l1")])
def test_logistic_weights_match_spark_ml(noisy, model):
    (fitted,) = logistic.fit(noisy, noisy.fits(model))
    expected = LogisticRegression(
        regParam=1 / (300 * model.c),
        elasticNetParam=float(model.penalty == "l1"),
        standardization=False,
        tol=1e-12,
    ).fit(as_vectors(noisy, 0))
    assert [*fitted.weights, fitted.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-4
    )


@pytest.fixture(params=["many songs", "a few nearly separable songs"])
def chart_examples(request, spark, folded, small_dir):
    if request.param == "many songs":
        return folded.outer(ALL_FEATURES, [1, 5])
    return FoldedTable.of(prepare(chart_entries(spark, small_dir)).rows).inner(
        ALL_FEATURES
    )


def test_every_grid_point_satisfies_optimality_conditions(chart_examples):
    examples = chart_examples
    fits = examples.fits(*expand_grid(Logistic(), STANDARD_GRIDS["logistic"]).values())
    pdf = examples.rows.toArrow().to_pandas()
    for (_, split, model), (weights, intercept, objective) in zip(
        fits, logistic.fit(examples, fits)
    ):
        train_pdf = pdf[pdf.block.isin(split.train)]
        x = np.stack(train_pdf.features)
        y = train_pdf.target.to_numpy()
        residuals = (1 + np.tanh((x @ weights + intercept) / 2)) / 2 - y
        grad, weights = residuals @ x, np.array(weights)
        if model.penalty == "l2":
            kkt_violation = grad + weights / model.c
        else:
            kkt_violation = np.where(
                weights,
                grad + np.sign(weights) / model.c,
                np.maximum(abs(grad) - 1 / model.c, 0),
            )
        assert np.abs([*kkt_violation, residuals.sum()]).max() < 0.01
        assert objective == pytest.approx(
            logistic_objective(x, y, weights, intercept, model.c, model.penalty)
        )


def test_logistic_regression_handles_separable_constant_and_duplicate_features(spark):
    x = [[value, value, 7, 0] for value in (-30, -2, -1, 1, 2)]
    examples = make_examples(spark, x, [0, 0, 0, 1, 1], [0] * 5)
    for weights, intercept, _ in logistic.fit(
        examples, examples.fits(Logistic(100, "l1"), Logistic(100, "l2"))
    ):
        assert ((np.array(x) @ weights + intercept) > 0).tolist() == [
            False,
            False,
            False,
            True,
            True,
        ]


def test_naive_bayes_matches_spark_ml(noisy):
    expected_df = (
        NaiveBayes(modelType="gaussian")
        .fit(as_vectors(noisy, 0))
        .transform(as_vectors(noisy, 1))
    )
    scores_df = training.score_holdout(noisy, classifiers.NaiveBayes())
    assert {row.entry_id: row.score for row in scores_df.collect()} == pytest.approx(
        {row.entry_id: row.probability[1] for row in expected_df.collect()}
    )


def test_naive_bayes_returns_prior_for_constant_features(spark):
    examples = make_examples(
        spark, [[0.1]] * 4 + [[9]], [1, 0, 0, 0, 1], [0, 0, 0, 0, 1]
    )
    assert (
        training.score_holdout(examples, classifiers.NaiveBayes()).first().score == 0.25
    )


def test_svm_is_linear_and_near_optimal(folded):
    examples = folded.outer(ALL_FEATURES, [5])
    (split,) = examples.splits
    fitted = estimators.fit(examples, split, LinearSvm())
    x, y = as_arrays(examples, split.train)
    signed_x = np.column_stack([x, np.ones(len(x))]) * (2 * y - 1)[:, None]

    def objective(w):
        return np.maximum(1 - signed_x @ w, 0).sum() + w[:-1] @ w[:-1] / 2

    # Iteratively reweighted least squares, which converges to the minimum of the hinge objective.
    w_opt = np.zeros(signed_x.shape[1])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(500):
        slack = np.maximum(abs(1 - signed_x @ w_opt), 1e-6)
        w_opt = np.linalg.solve(
            2 * ridge + (signed_x.T / slack) @ signed_x, signed_x.T @ (1 + 1 / slack)
        )
    assert objective(
        np.array([*fitted.coefficients, fitted.intercept])
    ) <= 1.05 * objective(w_opt)

    scores_pdf = (
        training.score_holdout(examples, LinearSvm()).toPandas().sort_values("entry_id")
    )
    x_test, y_test = as_arrays(examples, [split.test])
    design = np.column_stack([x_test, np.ones(len(x_test))])
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, scores_pdf.score, rcond=None)[0],
        scores_pdf.score,
        atol=1e-8,
    )
    assert (scores_pdf.predicted == (scores_pdf.score > 0)).all()
    popularity = x_test[:, examples.inputs.index("popularity")]
    assert (
        pairwise_auc(scores_pdf.score, y_test)
        >= pairwise_auc(popularity, y_test) - 0.05
    )


def test_failed_fit_is_reported_without_aborting_batch(noisy):
    (split,) = noisy.splits
    fits = [
        FitSpec(0, split, Logistic()),
        FitSpec(1, split, Logistic(penalty="l3")),
        FitSpec(2, split, Logistic(0.1)),
    ]
    results_df, errors = scoring.score_rows(noisy, fits)
    assert dict(results_df.groupBy("fit").count().collect()) == {0: 100, 2: 100}
    assert list(errors) == [1] and "l1 or l2" in errors[1]
