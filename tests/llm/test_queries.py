"""Tests for the corpus queries on generated and empty tables."""

import struct
from hashlib import sha256

import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from hitcurve.concurrency import parallel_map
from hitcurve.llm import queries, toxicity
from hitcurve.llm.__main__ import main
from hitcurve.llm.pieces import resolve_tokenizer_path
from hitcurve.llm.tables import read_corpus_table, documents
from tests.comparison import assert_matches_definition
from tests.llm.corpus import write_corpus

QUERIES_WITH_SQL = (
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.near_duplicate_links,
    queries.url_verdicts,
)
QUERIES_WITHOUT_SQL = (
    queries.document_licenses,
    queries.toxicity_scores,
    queries.token_counts,
    queries.nearest_neighbours,
    queries.benchmark_leaks,
    queries.bpe_round_trip,
)


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(documents(spark, medium_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def large_dir(generated):
    """Return a generated data folder with 10,000 documents and enough labels to evaluate a classifier."""
    return str(generated / "sf0.1")


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_definition(query(spark, medium_dir), query.__name__, medium_dir)


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["url_verdicts", small_dir, str(tmp_path)])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path)), "url_verdicts", small_dir
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write_corpus(tmp_path)
    assert not any(
        parallel_map(
            spark,
            lambda query: query(spark, folder).collect(),
            QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
        )
    )


def test_neighbours_are_exact_without_relaxation_and_have_high_recall_by_default(
    spark, large_dir
):
    exact_df = queries.nearest_neighbours(spark, large_dir, relax=1.0)
    assert_matches_definition(exact_df, "exact_nearest_neighbours", large_dir)
    expected, actual = (
        set(df.drop("rank").collect())
        for df in (exact_df, queries.nearest_neighbours(spark, large_dir))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_token_counts_and_digests_match_reference_tokenizer(spark, medium_dir, texts):
    counting_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    for doc_id, *actual in queries.token_counts(spark, medium_dir).collect():
        count = len(counting_tokenizer.encode(texts[doc_id], add_special_tokens=False))
        assert actual == [len(texts[doc_id].encode()), count, count > 1024]

    encoding_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    )
    for doc_id, *actual in queries.bpe_round_trip(spark, medium_dir).collect():
        ids = encoding_tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            encoding_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert actual == [
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        ]


def test_licenses_are_detected_and_identified(spark, medium_dir, texts):
    markers = {
        "MIT": "MIT Lic",
        "Apache-2.0": "Apache",
        "GPL-3.0": "GNU",
        "CC-BY-NC-4.0": "BY-NC",
    }
    markers["All-Rights-Reserved"] = "rights reserved"
    for row in queries.document_licenses(spark, medium_dir).collect():
        assert {match.license for match in row.matches} == {
            name for name in markers if markers[name] in texts[row.doc_id]
        }


def test_documents_that_quote_the_benchmark_are_flagged(spark, medium_dir, texts):
    items = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_dir).collect()
        if row.contaminated
    }
    assert flagged and flagged == {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_toxicity_on_held_out_labels(spark, large_dir):
    docs = documents(spark, large_dir)
    labels = read_corpus_table(spark, large_dir, "labels").select("doc_id", "toxic")
    is_holdout = col("doc_id") % 4 == 0
    train_df = toxicity.with_keyword_categories(
        toxicity.sample_labelled_documents(docs, labels.filter(~is_holdout))
    )
    model = toxicity.ToxicityModel.fit(train_df, [*toxicity.CATEGORY_KEYWORDS, "toxic"])
    scored_df = model.score(docs.join(labels.filter(is_holdout), "doc_id"))
    rejection_rates = dict(
        scored_df.groupBy("toxic").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates[1] >= 0.85 and rejection_rates[0] <= 0.01
