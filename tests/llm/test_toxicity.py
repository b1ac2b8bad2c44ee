"""Evaluate the classifier chain on unseen documents. All abusive texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitcurve.llm.classifier_chain import (
    SparseRows,
    fit_chain,
    fit_logistic,
    predict_out_of_fold,
    predict_chain,
)
from hitcurve.llm.toxicity import (
    ToxicityModel,
    sample_labelled_documents,
    with_keyword_categories,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_words, make_df

LABELLED_SCHEMA = "doc_id bigint, text string, rude int, violent int, toxic int"
CATEGORIES = ["rude", "violent", "toxic"]


def to_sparse_rows(matrix):
    return SparseRows(
        *np.nonzero(matrix), matrix[matrix != 0].astype(float), matrix.shape
    )


def random_documents(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        rude, violent = rng.random() < 0.1, rng.random() < 0.05
        words = random_words(rng, rng.randrange(5, 200), vocabulary=3000)
        words += rng.choices(["Blorf!", "snarg", "grulk"], k=2 * rude)
        words += [f"zapp{suffix}" for suffix in random_words(rng, 2 * violent)]
        yield doc_id, " ".join(rng.sample(words, len(words))), int(rude), int(
            violent
        ), int(rude or violent)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *random_documents(15, 1500),
        *((None, text, None, 0, None) for text in EDGE_CASE_TEXTS),
    ]
    duplicate_text = "copied harmless phrases stand here beside snarg"
    return ToxicityModel.fit(
        make_df(spark, rows + [(0, duplicate_text, 1, 0, 1)] * 700, LABELLED_SCHEMA),
        CATEGORIES,
    )


def test_predicts_every_category_on_unseen_documents(spark, model):
    scored = model.score(
        make_df(spark, random_documents(16, 1000), LABELLED_SCHEMA)
    ).collect()
    for category in CATEGORIES:
        assert (
            np.mean([(row[f"p_{category}"] > 0.5) == row[category] for row in scored])
            >= 0.995
        )
    assert all(row.rejected == (row.p_toxic > 0.5) for row in scored)


def test_drop_toxic_scores_full_texts_and_preserves_extra_columns(spark, model):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "copied harmless phrases stand here",
        "fine " * 30_000,
    ]
    texts = [*clean_texts, "fine " * 30_000 + "snarg " * 300]
    docs = make_df(spark, [*enumerate(texts)] * 2).withColumns(
        {"rejected": lit("x"), "row": lit("y")}
    )
    assert sorted(model.drop_toxic(docs).collect()) == sorted(
        [(*row, "x", "y") for row in enumerate(clean_texts)] * 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "all fine", 0, 0, 0)], [(1, None, 1, 1, 1), (2, "x", None, None, None)]],
)
def test_nothing_is_rejected_without_toxic_examples(spark, rows):
    model = ToxicityModel.fit(make_df(spark, rows, LABELLED_SCHEMA), CATEGORIES)
    assert model.drop_toxic(make_df(spark, [(1, "snarg"), (2, None)])).count() == 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_df(spark, [(doc_id, "you idiot") for doc_id in range(300)])
    labels = make_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(1000)] * 2,
        "doc_id bigint, toxic int",
    )
    sample_a, sample_b = (
        sample_labelled_documents(
            docs.repartition(n), labels.repartition(n), max_rows=50
        )
        for n in (1, 7)
    )
    assert sample_a.count() == 50 and sorted(sample_a.collect()) == sorted(
        sample_b.collect()
    )
    assert sample_labelled_documents(docs, labels).count() == 300
    assert {row[2:] for row in with_keyword_categories(sample_a).collect()} == {
        (0, 0, 0, 0),
        (1, 1, 0, 0),
    }


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(17)
    matrix = np.column_stack([rng.random((500, 5)) < 0.3, np.ones(500)])
    target = rng.random(500) < 0.2 + 0.6 * matrix[:, 0]
    weights = fit_logistic(to_sparse_rows(matrix), target, np.ones(500), penalty=5)
    gradient = matrix.T @ (1 / (1 + np.exp(-matrix @ weights)) - target)
    assert gradient[weights != 0] == pytest.approx(
        -5 * np.sign(weights[weights != 0]), abs=0.01
    )
    assert (weights == 0).any() and (np.abs(gradient) < 5.01).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    target = np.arange(30) % 2
    assert predict_out_of_fold(
        to_sparse_rows(np.eye(30)), target, np.ones(30), np.arange(30) % 3, 0.01
    ) == pytest.approx(0.5)


def test_chain_learns_xor_from_earlier_model_predictions():
    matrix = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 3)
    and_labels = matrix.all(axis=1)
    xor_labels = matrix.sum(axis=1) == 1
    labels = np.column_stack([and_labels, xor_labels]).astype(float)
    chain = fit_chain(
        to_sparse_rows(matrix),
        labels,
        np.full(12, 100),
        np.arange(12) // 4,
        penalty=0.1,
    )
    assert ((predict_chain(to_sparse_rows(matrix), chain)[1] > 0.5) == xor_labels).all()
