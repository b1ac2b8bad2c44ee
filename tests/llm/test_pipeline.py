"""Each pipeline stage affects only the test documents that target it. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from hitcurve.llm.pieces import resolve_tokenizer_path
from hitcurve.llm.queries import ENCODING_TOKENIZER
from hitcurve.llm.tables import documents
from hitcurve.sources.files import list_names
from hitcurve.workspace import new_temp_folder, materialize
from tests.llm.corpus import replace_random_words, random_words, write_corpus
from tests.llm.faults import machines_getting_lost

pytestmark = pytest.mark.slow

TOXIC, COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING, NULL, EMPTY = range(200, 208)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data folder and its texts. The first 150 documents are labelled, and every fifth of those is toxic."""
    rng = random.Random(18)
    words = {
        doc_id: random_words(rng, 150) + ["idiot"] * 3 * (doc_id % 5 == 0)
        for doc_id in range(150)
    }
    benchmark_words = random_words(rng, 25)
    words |= {
        TOXIC: random_words(rng, 50) + ["idiot"] * 3,
        COPY: words[1],
        NEAR_COPY: replace_random_words(rng, words[2], 2),
        QUOTING: ["own", "start", *words[3][40:100], "own", "end"],
        EXCERPT: words[4][:60],
        LEAKING: random_words(rng, 300) + benchmark_words,
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()} | {
        NULL: None,
        EMPTY: "",
    }
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(150)],
        benchmark=[(1, " ".join(benchmark_words))],
    )
    return folder, texts


def test_each_stage_removes_expected_documents_and_preserves_extra_columns(
    spark, planted
):
    folder, texts = planted
    conflicting_columns = (
        "row",
        "rejected",
        "component_id",
        "n_words",
        "n_removed",
        "spans",
        "containment",
    )
    docs = documents(spark, folder).withColumns(
        {name: lit(name) for name in conflicting_columns}
    )
    docs = docs.union(docs.filter("doc_id = 6"))
    removed_by_stage = [
        {TOXIC, *range(0, 150, 5)},
        {COPY, NEAR_COPY},
        {EXCERPT},
        {LEAKING},
    ]
    remaining_ids = set(texts)
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        result_df = materialize(stage(spark, docs, folder), name)
        remaining_ids -= removed_ids
        assert result_df.dtypes == docs.dtypes, name
        assert sorted(row.doc_id for row in result_df.collect()) == sorted(
            [*remaining_ids, 6]
        ), name
        assert result_df.select(*conflicting_columns).distinct().collect() == [
            conflicting_columns
        ], name
        docs = result_df


def test_run_tokenizes_remaining_documents_and_cleans_up_intermediate_data(
    spark, planted
):
    folder, texts = planted
    workspace = new_temp_folder(spark, "any").rpartition("/")[0]
    names_before = set(list_names(spark, workspace))
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(set(list_names(spark, workspace)) - names_before) == 1

    clean_texts = {
        doc_id: texts[doc_id]
        for doc_id in [*(i for i in range(150) if i % 5), NULL, EMPTY]
    }
    assert {row.doc_id: row.text for row in rows} == clean_texts | {
        QUOTING: "own start own end"
    }
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(ENCODING_TOKENIZER)))
    for row in rows:
        assert row.n_chars == (len(row.text) if row.text else None)
        assert (
            row.token_ids
            == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )


def test_executor_loss_does_not_change_results(spark, planted, many_partitions):
    folder, _ = planted
    with machines_getting_lost(spark) as retried_stages:
        recovered_rows = corpus_pipeline.run(spark, folder).collect()
    assert retried_stages
    assert sorted(recovered_rows) == sorted(
        corpus_pipeline.run(spark, folder).collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
