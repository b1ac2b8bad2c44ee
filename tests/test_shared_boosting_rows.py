"""Test that boosted models on the same split reuse their bins and merged training rows."""

from dataclasses import replace

import numpy as np

from hitcurve.learning import estimators, scoring
from hitcurve.learning.classifiers import BoostedTrees
from hitcurve.workspace import checkpoint
from tests.learning_support import make_examples


def fit_and_score(examples, *models):
    scores_df = scoring.score_rows(
        examples, examples.fits(*models), tolerate_failures=False
    ).results
    return (
        scores_df.toArrow()
        .to_pandas()
        .pivot(index="fit", columns="entry_id", values="score")
        .to_numpy()
    )


def test_rows_are_merged_once_per_bin_count_and_scores_match_separate_fits(
    spark, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        estimators,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or checkpoint(df),
    )
    x = np.random.default_rng(17).normal(size=(600, 2))
    examples = make_examples(spark, x, x.sum(axis=1) > 0, np.arange(600) % 2)
    models = (
        BoostedTrees(1, 0.3, 2),
        BoostedTrees(2, 0.1, 2),
        BoostedTrees(1, 0.3, 2, bins=4),
    )
    batch_scores = fit_and_score(examples, *models)
    assert len(checkpointed_dfs) == 2
    np.testing.assert_array_equal(
        batch_scores,
        np.vstack([fit_and_score(replace(examples), model) for model in models]),
    )
