"""Tests that direct and relayed (two-stage) shuffles route packed records to their buckets with identical results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hitcurve.llm.adaptive_prefixes import SimilarityConfig, build_ordered_shingle_sets
from hitcurve.llm.buckets import BUCKET_BYTES, PACKED_SCHEMA, Buckets, unpack
from hitcurve.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    executed_plan,
    random_words,
    make_df,
)
from tests.llm.faults import machines_getting_lost

LAYOUTS = {"narrow": np.dtype("u2"), "wide": np.dtype("i8")}
SMALL_BUCKET_BYTES = 2000


@pytest.fixture(scope="module")
def docs(spark):
    """Build enough near-duplicate, unrelated and edge-case texts to trigger a two-stage shuffle with small buckets."""
    rng = random.Random(19)
    base_words = random_words(rng, 150)
    texts = [
        replace_random_words(rng, base_words, rng.randrange(6)) for _ in range(60)
    ] + [random_words(rng, 80) for _ in range(60)]
    df = make_df(
        spark, enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    assert (
        Buckets.for_text(df, SMALL_BUCKET_BYTES).columns
        and not Buckets.for_text(df, BUCKET_BYTES).columns
    )
    return df


@pytest.mark.parametrize(
    "buckets, shuffles", [(Buckets(24, 8), 1), (Buckets(24, 8, columns=4), 2)]
)
def test_routes_each_record_to_its_bucket_exactly_once(spark, buckets, shuffles):
    dtypes = dict(LAYOUTS)

    def pack_records(batches):
        for sender in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            for kind, dtype in dtypes.items():
                values = np.arange(sender * 7, dtype=dtype)
                packed = buckets.send(values, values % buckets.count, sender)
                yield from packed.append_column(
                    "kind", pa.repeat(kind, len(packed))
                ).to_batches()

    def unpack_records(packed):
        records_with_kind = zip(packed["records"], packed["kind"].to_pylist())
        values = [
            unpack([records], dtypes[kind]).tolist()
            for records, kind in records_with_kind
        ]
        return pa.table(
            {"bucket": packed["bucket"], "kind": packed["kind"], "values": values}
        )

    packed_df = spark.range(30, numPartitions=2).mapInArrow(
        pack_records, f"{PACKED_SCHEMA}, kind string"
    )
    received_df = buckets.receive(packed_df).applyInArrow(
        unpack_records, "bucket int, kind string, values array<bigint>"
    )
    expected = (
        (value % 24, kind, value)
        for sender in range(30)
        for kind in dtypes
        for value in range(sender * 7)
    )
    assert Counter(
        (*row[:2], value) for row in received_df.collect() for value in row[2]
    ) == Counter(expected)
    assert executed_plan(received_df).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "total_bytes", [10**9, 25 * 10**10, 3 * 10**11, 10**12, 10**14]
)
def test_packing_stays_efficient_at_any_input_size(total_bytes):
    buckets = Buckets.for_size(total_bytes, BUCKET_BYTES, min_partitions=200)
    hashes = np.random.default_rng(20).integers(0, 2**64, BUCKET_BYTES // 6, np.uint64)
    packed = buckets.send(hashes, buckets.of(hashes), sender=2**32 - 1)
    assert buckets.count * BUCKET_BYTES >= total_bytes
    assert (
        len(hashes) >= 10 * len(packed)
        and packed["bucket"].to_numpy().max() < buckets.count
    )


def test_hot_bucket_is_spread_evenly_across_relays():
    buckets = Buckets(100, 10, columns=10)
    record = np.array([37])
    relay_counts = Counter(
        buckets.send(record, record, sender)["bucket"][0].as_py()
        for sender in range(100)
    )
    assert relay_counts == dict.fromkeys(range(7, 100, 10), 10)


def test_two_stage_shuffle_preserves_substring_dedup_results(docs):
    two_stage_rows = remove_duplicate_substrings(
        docs, bucket_bytes=SMALL_BUCKET_BYTES
    ).collect()
    assert sorted(two_stage_rows) == sorted(
        remove_duplicate_substrings(docs).collect()
    ) and any(row.n_removed for row in two_stage_rows)


def test_two_stage_shuffle_recovers_from_worker_loss(spark, docs):
    with machines_getting_lost(spark):
        recovered_rows = remove_duplicate_substrings(
            docs, bucket_bytes=SMALL_BUCKET_BYTES
        ).collect()
    assert sorted(recovered_rows) == sorted(remove_duplicate_substrings(docs).collect())


def test_two_stage_shuffle_preserves_shingle_prefixes(docs):
    two_stage_rows = build_ordered_shingle_sets(
        docs, SimilarityConfig(bucket_bytes=SMALL_BUCKET_BYTES)
    ).collect()
    assert sorted(two_stage_rows) == sorted(
        build_ordered_shingle_sets(docs, SimilarityConfig()).collect()
    ) and any(row.tokens for row in two_stage_rows)
