"""Vantage-point tree search is exact with a relaxation factor of 1; higher factors trade recall for speed."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitcurve.llm import vantage_tree
from hitcurve.llm.neighbours import NeighbourIndex
from tests.llm.corpus import make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(rows, queries, k):
    for query_id, query in queries:
        candidates = (
            (key, vector)
            for key, vector in rows
            if key != query_id and len(vector) == len(query)
        )
        scored = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], key)
            for key, vector in candidates
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], start=1)
        )


@pytest.mark.parametrize(
    "shard_values, leaf_size, block_queries", [(1 << 20, 1, 1024), (900, 8, 25)]
)
def test_search_is_exact_with_ties_varying_norms_and_invalid_rows(
    spark, shard_values, leaf_size, block_queries
):
    rng = np.random.default_rng(12)
    vectors = (rng.normal(size=(400, 4)) * rng.lognormal(size=(400, 1))).tolist()
    vectors += [[9.0, 9.0, 9.0, 0.1]] * 200 + rng.integers(1, 3, (100, 4)).astype(
        float
    ).tolist()
    vectors += rng.normal(size=(6, 2)).tolist() + [[1.0]]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    queries = rows[::9] + rows[-3:]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [np.nan, 1.0, 1.0, 1.0],
        [1.0, 1.0, -np.inf, 1.0],
    ]
    edge_cases = [*enumerate(edge_cases, start=1000), (None, vectors[0]), rows[0]]

    vectors_df = make_df(spark, rows + edge_cases, VECTORS_SCHEMA).withColumn(
        "shard", lit("x")
    )
    index = NeighbourIndex.of(vectors_df, shard_values, leaf_size)
    result_df = index.nearest(
        make_df(spark, queries + edge_cases, VECTORS_SCHEMA),
        10,
        block_queries=block_queries,
    )
    assert sorted(result_df.collect()) == sorted(set(brute_force(rows, queries, 10)))
    assert index.vectors.count() == len(rows)


def test_relaxed_search_prunes_more_with_high_recall():
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(20_000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    order, radii = vantage_tree.build_tree(vectors, leaf_size=32)
    vectors, queries = vectors[order], rng.normal(size=(200, 6))
    expected = {
        (row, idx)
        for row, top_k in enumerate(np.argsort(-queries @ vectors.T)[:, :10])
        for idx in top_k
    }

    exact, relaxed = (
        vantage_tree.search(vectors, radii, 32, queries, 10, relax) for relax in (1, 2)
    )
    assert set(zip(exact.queries, exact.vectors)) == expected
    assert (
        0.9
        <= len(expected & set(zip(relaxed.queries, relaxed.vectors))) / len(expected)
        < 1
    )
    assert 2 * relaxed.measured < exact.measured < len(vectors) * len(queries) / 5
