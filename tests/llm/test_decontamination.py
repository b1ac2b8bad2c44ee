"""Tests that the MinHash search finds exactly the same document-item pairs as a brute-force comparison."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hitcurve.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from hitcurve.llm.frames import exclude_documents
from hitcurve.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    executed_plan,
    random_words,
    make_shingles,
    make_df,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(docs, items, threshold):
    def build_shingle_sets(rows):
        return [
            (key, make_shingles(re.findall(r"\w+", (text or "").lower())))
            for key, text in rows
        ]

    item_sets = build_shingle_sets(items)
    containments = (
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in build_shingle_sets(docs)
        for item_id, item_set in item_sets
        if item_set
    )
    return Counter(pair for pair in containments if pair[2] >= threshold)


@pytest.mark.parametrize("threshold, max_index_bytes", [(0.8, 1 << 20), (0.4, 20_000)])
def test_matches_brute_force_for_exact_modified_and_split_items(
    spark, threshold, max_index_bytes
):
    rng = random.Random(11)
    preamble = random_words(rng, 8)
    items = [
        random_words(rng, size) for size in (2, 5, 6, 9, 14, 20, 21, 37, 70, 300, 1500)
    ]
    items += [preamble + random_words(rng, 20) for _ in range(20)]
    texts = [
        random_words(rng, 50_000) + items[4],
        preamble,
        items[0],
        items[5] + items[6] + items[5],
    ]
    for item in items:
        split_at = rng.randrange(len(item))
        variants = (
            item,
            replace_random_words(rng, item, 1),
            item[:split_at],
            item[split_at:] + random_words(rng, 500) + item[:split_at],
        )
        texts += [
            random_words(rng, rng.randrange(200)) + words + random_words(rng, 9)
            for words in variants
        ]
    docs = [
        *enumerate(
            [rng.choice([" ", ",\n"]).join(words).upper() for words in texts]
            + [*EDGE_CASE_TEXTS]
        )
    ]
    items = [*enumerate([*map(" ".join, items), None, "", "?!"])]
    docs = docs + [docs[0], (None, docs[0][1])]
    items = items + [items[5], (None, items[6][1])]

    leaks_df = find_leaks(
        make_df(spark, docs),
        make_df(spark, items, ITEMS_SCHEMA),
        threshold,
        max_index_bytes=max_index_bytes,
    )
    assert Counter(map(tuple, leaks_df.collect())) == brute_force(
        docs, items, threshold
    )


def test_flag_and_drop_preserve_clean_documents_and_columns(spark):
    docs_df = make_df(
        spark,
        [(1, "so: a b c d e f."), (2, "a b c d e"), (3, None), (None, "a b c d e f")],
    )
    docs_df = docs_df.withColumns(
        {"containment": lit("x"), "leaks": lit("y"), "item_id": lit("z")}
    )
    leaks_df = find_leaks(docs_df, make_df(spark, [(7, "a b c d e f")], ITEMS_SCHEMA))
    assert sorted(drop_contaminated(docs_df, leaks_df).collect()) == [
        (2, "a b c d e", *"xyz"),
        (3, None, *"xyz"),
    ]
    flags = flag_contaminated(docs_df, leaks_df).orderBy("doc_id").collect()
    assert flags == [
        (None, True, 1, 1.0),
        (1, True, 1, 1.0),
        (2, False, 0, 0.0),
        (3, False, 0, 0.0),
    ]
    assert find_leaks(docs_df, make_df(spark, [], ITEMS_SCHEMA)).count() == 0


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_excluded_ids_only_within_limit(spark, limit, join):
    docs_df = make_df(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = exclude_documents(
            docs_df, docs_df.filter("doc_id < 3"), max_broadcast_ids=limit
        )
        assert join in executed_plan(filtered_df) and {
            row.text for row in filtered_df.collect()
        } == {"c", "d"}
