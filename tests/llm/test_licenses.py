"""Tests for patience alignment and for detecting licenses embedded in synthetic texts."""

import random
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hitcurve.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from hitcurve.llm.licenses import scan_licenses
from hitcurve.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    make_df,
)

MIT = COMMON_LICENSES[0].text.split()


def scan(spark, texts, **kwargs):
    return (
        scan_licenses(make_df(spark, enumerate(texts)), **kwargs)
        .orderBy("doc_id")
        .collect()
    )


def names(row):
    return [match.license for match in row.matches]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    pairs = list(enumerate(values))
    subsequences = [seq for size in range(9) for seq in combinations(pairs, size)]
    increasing = [
        seq
        for seq in subsequences
        if all(prev[1] < curr[1] for prev, curr in pairwise(seq))
    ]
    assert tuple(longest_increasing_subsequence(pairs)) in [
        seq for seq in increasing if len(seq) == len(increasing[-1])
    ]


@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_pairs_equal_words_in_order(text, template):
    aligned = align(text, template)
    assert all(text[a] == template[b] for a, b in aligned)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(aligned))
    assert len(align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    assert align("x the y A x the y B".split(), "the A the B".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
    ]


def test_distinguishes_similar_licenses_embedded_in_long_text(spark):
    filler = " ".join(random_words(random.Random(9), 20_000))
    results = scan(
        spark,
        [
            f"{filler} {template.text.upper()} {filler[:99]}"
            for template in COMMON_LICENSES
        ],
    )
    assert [names(row) for row in results] == [
        [template.license] for template in COMMON_LICENSES
    ]
    assert {(row.coverage, row.matches[0].start) for row in results} == {(1.0, 20_000)}


def test_coverage_reflects_edits_but_ignores_formatting_and_insertions(spark):
    rng = random.Random(10)
    comment_block = "\n * ".join(MIT).replace('"Software"', "“Software”")
    variants = [
        MIT[:80] + random_words(rng, 30) + MIT[80:],
        replace_random_words(rng, MIT, 16),
        MIT[:100],
        MIT[::-1],
        sorted(MIT),
    ]
    reformatted, inserted, modified, *unmatched = scan(
        spark, [comment_block, *map(" ".join, variants)]
    )
    assert reformatted.coverage == inserted.coverage == 1.0
    assert modified.license == "MIT" and 0.88 < modified.coverage < 0.92
    assert [row.matches for row in unmatched] == [[], [], []]


def test_lists_all_matches_and_reports_most_restrictive_license(spark):
    mixed_text = (
        "Licensed under CC BY-NC 4.0. Some words.\nReleased under the MIT License."
    )
    mixed_row, double_mit_row, repeated_notice_row = scan(
        spark, [mixed_text, " ".join(MIT * 2), "All rights reserved. " * 500]
    )
    assert (names(mixed_row), mixed_row.license, mixed_row.category) == (
        ["CC-BY-NC-4.0", "MIT"],
        "CC-BY-NC-4.0",
        "restricted",
    )
    assert (
        names(double_mit_row) == ["MIT"] * 2 and len(repeated_notice_row.matches) == 500
    )


def test_returns_no_matches_for_texts_without_license(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Released under the usual License",
        "rights for all, seats reserved",
    ]
    assert {
        (row.license, row.category, row.coverage, len(row.matches))
        for row in scan(spark, texts)
    } == {(None, None, None, 0)}


def test_handles_custom_templates_duplicate_rows_and_column_name_collisions(spark):
    docs_df = make_df(spark, [(None, "so do as you please")] * 2).withColumns(
        {"license": lit(1), "kept": lit(2)}
    )
    result_df = scan_licenses(
        docs_df, [LicenseTemplate("Own", "informal", "Do as you please!")]
    )
    assert (
        result_df.select("doc_id", "license", "kept").collect()
        == [(None, "Own", 2)] * 2
    )
