"""Tree models fitted on the same split reuse a checkpointed training set."""

import numpy as np

from hitcurve.learning import estimators
from hitcurve.learning.classifiers import DecisionTree
from hitcurve.workspace import checkpoint
from tests.learning_support import HOLD_OUT, make_examples


def test_training_set_is_checkpointed_once_per_split_and_sample_size(
    spark, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        estimators,
        "checkpoint",
        lambda df: row_counts.append(df.count()) or checkpoint(df),
    )
    examples = make_examples(
        spark, np.arange(200)[:, None], np.arange(200) > 99, np.arange(200) % 2
    )
    for model in (
        DecisionTree(2),
        DecisionTree(2, min_leaf=4),
        DecisionTree(2, max_fit_rows=50),
    ):
        estimators.fit(examples, HOLD_OUT, model)
    assert len(row_counts) == 2 and row_counts[0] == 100 > row_counts[1]
