"""Relative Lempel-Ziv parsing removes exactly the same words as a brute-force sliding-window search."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hitcurve.llm.lempel_ziv import ReferenceIndex
from hitcurve.llm.substring_dedup import remove_duplicate_substrings
from hitcurve.llm.tables import documents
from hitcurve.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    executed_plan,
    random_words,
    make_df,
    split_words,
)


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def covered_positions(words, known_windows, size):
    starts = (
        start
        for start, window in enumerate(sliding_windows(words, size))
        if window in known_windows
    )
    return {pos for start in starts for pos in range(start, start + size)}


def brute_force(rows, size):
    def sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    for doc_id, text in rows:
        earlier_docs = (
            split_words(other)
            for other_id, other in rows
            if sort_key(other_id) < sort_key(doc_id)
        )
        words = split_words(text)
        removed = covered_positions(
            words,
            {window for doc in earlier_docs for window in sliding_windows(doc, size)},
            size,
        )
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), frozenset(removed), remaining_words


def assert_matches_brute_force(spark, rows, size=13, **options):
    def normalize_row(row):
        removed = frozenset(
            pos for start, end in row.spans for pos in range(start, end)
        )
        return (
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed,
            tuple(split_words(row.text)),
        )

    actual = remove_duplicate_substrings(
        make_df(spark, rows), size, **options
    ).collect()
    assert Counter(map(normalize_row, actual)) == Counter(brute_force(rows, size))


class CollidingReference(ReferenceIndex):
    """A reference index that forces hash collisions by giving every window the same fingerprint."""

    def _fingerprints(self, words):
        return super()._fingerprints(words) * 0


@pytest.mark.parametrize("kind", [ReferenceIndex, CollidingReference])
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_factors_are_longest_matches_and_cover_all_matching_windows(
    kind, sequences, size
):
    words, *blocks = sequences
    reference = kind(
        np.array(sum(blocks, []), int),
        np.cumsum([len(block) for block in blocks]),
        size,
    )
    factors = list(reference.long_factors(np.array(words, int)))

    def occurs_in_any_block(phrase):
        return any(
            tuple(phrase) in sliding_windows(block, len(phrase)) for block in blocks
        )

    known_windows = {
        window for block in blocks for window in sliding_windows(block, size)
    }
    assert {
        pos for start, end in factors for pos in range(start, end)
    } == covered_positions(words, known_windows, size)
    for start, end in factors:
        assert occurs_in_any_block(words[start:end]) and (
            end == len(words) or not occurs_in_any_block(words[start : end + 1])
        )


def test_finds_match_spanning_factor_boundary():
    reference = ReferenceIndex(
        np.array([*range(20), *range(10, 24)]), np.array([20, 34]), window=13
    )
    assert list(reference.long_factors(np.arange(30))) == [(0, 20), (11, 24)]


@pytest.mark.parametrize("bucket_bytes", [4000, 4_000_000])
def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, bucket_bytes
):
    rng = random.Random(1)
    passage = random_words(rng, 60)
    book = random_words(rng, 5000)
    texts = [
        random_words(rng, 20) + passage[rng.randrange(50) :] + random_words(rng, 5)
        for _ in range(40)
    ]
    texts += [
        book,
        replace_random_words(rng, book, 150),
        book[1010:1040] + book[4000:4013],
        book[:12],
        passage * 3,
    ]
    texts += [["same"] * 300, ["same"] * 14, random_words(rng, 30) * 2] + [
        random_words(rng, 40)
    ] * 20
    texts = [rng.choice([" ", "\n", " \t "]).join(words) for words in texts] + [
        *EDGE_CASE_TEXTS
    ] * 2
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (None, "only here " * 20),
        (2**62, texts[4]),
    ]
    assert_matches_brute_force(spark, rows, bucket_bytes=bucket_bytes)


def test_matches_brute_force_on_heavily_overlapping_texts(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(120), vocabulary=4)))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, rows, size=6, bucket_bytes=1000)


def test_preserves_remaining_text_and_extra_columns(spark):
    docs = make_df(
        spark, [(1, "a b c"), (2, " é\t\ta b\nc  z\n"), (3, None), (4, "A b  c ")]
    )
    docs = docs.withColumns(
        {name: lit(name) for name in ("doc", "blocks", "source", "first", "n_words")}
    )
    actual = remove_duplicate_substrings(docs, window=3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c", " é\t\tz\n", None, "A b  c "]
    assert actual[1][2:] == ("doc", "blocks", "source", "first", 5, 3, [(1, 4)])


def test_both_joins_reuse_a_single_shuffle_of_the_texts(spark, small_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(remove_duplicate_substrings(documents(spark, small_dir)))
    assert (
        len(re.findall(r"FileScan parquet \[doc_id", plan)) == 1
        and "ReusedExchange" in plan
    )
