"""Word splitting, hashing and record packing match simple reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hitcurve.llm.arrays import balanced_slices
from hitcurve.llm.buckets import pack, unpack
from hitcurve.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n", max_size=40) | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=8,
)


def decode_words(words):
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


def is_one_to_one(left, right):
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
def test_words_map_one_to_one_to_ids_and_hashes(texts):
    words = Words.spaced(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert is_one_to_one(expected, words.hashes().tolist()) and is_one_to_one(
        expected, words.numbers().tolist()
    )


@given(TEXTS)
def test_shingle_overlap_matches_reference_across_batches(texts):
    batch_shingles = Words.spaced(pa.array(texts, pa.string())).shingle_sets(3)
    for text in texts:
        (text_shingles,) = Words.spaced(pa.array([text], pa.string())).shingle_sets(3)
        expected = [
            len(
                make_shingles(split_words(text), 3)
                & make_shingles(split_words(other), 3)
            )
            for other in texts
        ]
        assert [
            len(np.intersect1d(text_shingles, other)) for other in batch_shingles
        ] == expected


def test_plain_words_are_lowercased_and_stripped_of_punctuation():
    words = Words.plain(pa.array(["“ÉTÉ”—it’s «v2.0» 東京。ok!", None]))
    assert decode_words(words) == ["été", "it", "s", "v2", "0", "東京", "ok"]


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_balanced_slices_cover_all_rows_within_the_limit(weights, limit):
    parts = [
        weights[row_slice]
        for row_slice in balanced_slices(np.array(weights, np.int64), limit)
    ]
    assert sum(parts, []) == weights
    assert all(part and sum(part) - max(part) <= limit for part in parts)


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1))))
def test_pack_and_unpack_round_trip_records_by_bucket(pairs):
    records = np.array(pairs, [("bucket", "i4"), ("value", "i8")])
    packed = pack(records, records["bucket"])
    assert packed["bucket"].to_pylist() == sorted({bucket for bucket, _ in pairs})
    assert unpack(packed["records"], records.dtype).tolist() == sorted(
        pairs, key=lambda pair: pair[0]
    )
