"""Test that a merge shuffles only duplicate or updated rows."""

import pytest

from hitcurve.operators.joins import key_hash, split_by_bloom_filter
from hitcurve.sources.tables import local_table
from tests.comparison import assert_same_rows
from tests.samples import make_input_df


@pytest.mark.parametrize("words", [1, 4096])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    keys = [(None,), (None,), *((str(i),) for i in range(300))]
    df, lookup_df = (
        local_table(spark, rows, "key string") for rows in (keys, keys[:40])
    )
    candidates, unmatched = (
        split_df.collect()
        for split_df in split_by_bloom_filter(
            df, ["key"], lookup_df.select(key_hash(["key"])), words
        )
    )
    assert_same_rows(candidates + unmatched, keys)
    assert unmatched and not set(map(tuple, unmatched)) & set(keys[:40])
