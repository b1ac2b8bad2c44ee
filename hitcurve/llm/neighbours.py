"""Nearest-neighbour search by inner product, with one vantage-point tree per shard.

Every valid vector is indexed. Each task searches one shard for one block of queries, and the results are merged.
Null, empty and zero vectors are skipped, as are vectors with a null or non-finite component and rows with a null
``vec_id``. Only vectors of the same dimension are compared. Only ``vec_id`` and ``embedding`` are read.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from hitcurve.llm.arrays import run_starts, expand_runs
from hitcurve.llm.vantage_tree import build_tree, search
from hitcurve.workspace import materialize


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized table of ``vectors``, each with its ``shard``, tree position (``place``) and ``radius``."""

    vectors: DataFrame
    shards: int
    leaf_size: int

    @classmethod
    def of(
        cls, vectors: DataFrame, shard_values: int = 1 << 20, leaf_size: int = 128
    ) -> "NeighbourIndex":
        """Deduplicate and index all valid vectors, in shards of about ``shard_values`` vector components."""
        if leaf_size < 1:
            raise ValueError("leaf_size must be positive")
        valid_vectors = _filter_valid_vectors(vectors)
        n_shards = (
            valid_vectors.agg(F.sum("length")).first()[0] or 0
        ) // shard_values + 1

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            order, radii = build_tree(_to_embedding_matrix(shard), leaf_size)
            return (
                shard.take(order)
                .append_column("place", [np.arange(len(order))])
                .append_column("radius", [radii])
            )

        sharded = valid_vectors.withColumn(
            "shard", pmod(F.hash("vec_id", "embedding"), lit(n_shards))
        )
        schema = f"{sharded.schema.toDDL()}, place bigint, radius double"
        trees = sharded.groupBy("length", "shard").applyInArrow(
            build_shard_tree, schema
        )
        return cls(materialize(trees, "vantage-trees"), n_shards, leaf_size)

    def nearest(
        self, queries: DataFrame, k: int, relax: float = 1.0, block_queries: int = 1024
    ) -> DataFrame:
        """Return the top ``k`` ``vec_id`` values per ``query_id`` with a 1-based ``rank``, excluding self-matches.

        ``score`` is the double-precision inner product of the input vectors, and ties go to the smaller id. The search
        is exact when ``relax`` is 1. Larger values prune more branches, and may miss a neighbour that is less than
        ``relax`` times closer than the last one returned. Duplicate query rows are dropped.
        """
        if k < 1 or relax < 1:
            raise ValueError("k and relax must be at least 1")
        valid_queries = _filter_valid_vectors(queries)
        leaf_size = self.leaf_size
        n_blocks = valid_queries.count() // block_queries + 1

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            columns = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            if len(shard) and len(block):
                columns = _top_k_in_shard(
                    shard.sort_by("place"), block, leaf_size, k, relax
                )
            return pa.table(list(columns), ["query_id", "vec_id", "score"])

        def replicate(df: DataFrame, index_col: str, count: int) -> DataFrame:
            return df.withColumn(index_col, explode(sequence(lit(0), lit(count - 1))))

        tile_keys = ("length", "shard", "block")
        valid_queries = replicate(
            valid_queries.withColumn("block", pmod(F.hash("vec_id"), lit(n_blocks))),
            "shard",
            self.shards,
        )
        tiles = (
            replicate(self.vectors, "block", n_blocks)
            .groupBy(*tile_keys)
            .cogroup(valid_queries.groupBy(*tile_keys))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return (
            tiles.applyInArrow(
                search_shard, "query_id bigint, vec_id bigint, score double"
            )
            .select("query_id", rank.alias("rank"), "vec_id", "score")
            .filter(col("rank") <= k)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .select(
            col("vec_id").cast("bigint"), "embedding", size("embedding").alias("length")
        )
        .distinct()
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )


def _top_k_in_shard(
    shard: pa.Table, block: pa.Table, leaf_size: int, k: int, relax: float
) -> Iterator[np.ndarray]:
    vectors = _to_embedding_matrix(shard)
    queries = _to_embedding_matrix(block)
    # Over-fetch so that self-matches, which are dropped below, don't displace other neighbours from the top k.
    max_self_matches = np.unique(shard["vec_id"].to_numpy(), return_counts=True)[
        1
    ].max()
    hits = search(
        vectors,
        shard["radius"].to_numpy(),
        leaf_size,
        queries,
        k + max_self_matches,
        relax,
    )
    query_ids = block["vec_id"].to_numpy()[hits.queries]
    vec_ids = shard["vec_id"].to_numpy()[hits.vectors]

    # Accumulate one dimension at a time, so identical vectors get identical scores regardless of their shard.
    scores = np.zeros(len(vec_ids))
    for query_values, vector_values in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_values[hits.queries] * vector_values[hits.vectors]

    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[query_ids[order] != vec_ids[order]]
    _, ranks = expand_runs(np.diff(run_starts(query_ids[order]), append=len(order)))
    return (column[order[ranks < k]] for column in (query_ids, vec_ids, scores))
