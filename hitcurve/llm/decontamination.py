"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity, however much of the item the document contains.
Items are therefore partitioned by size in powers of two, and each partition splits the documents into windows of its
maximum item size. If a document contains a fraction ``c`` of an item's shingles, contiguous or not, each MinHash of the
item matches that of some window with probability at least ``c / 3``. Candidates are verified on the full shingle sets.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, inline_outer, lit, pmod, size

from hitcurve.llm.arrays import (
    distinct,
    find_sorted,
    list_offsets,
    lengths_to_offsets,
    run_starts,
    mix64,
    expand_runs,
)
from hitcurve.llm.frames import (
    with_arrow_columns,
    broadcast,
    rebatch_by_bytes,
    exclude_documents,
)
from hitcurve.llm.words import Words
from hitcurve.workspace import materialize, scratch

_PREFILTER_BITS = 22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = 0.8,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    max_index_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``doc_id`` and ``item_id`` pairs whose containment is at least ``min_containment``.

    ``containment`` is the exact fraction of the item's shingles found in the document, ignoring case and punctuation.
    The false negative probability is at most ``miss_chance`` at the threshold, and far lower at higher containment.

    Null and empty texts match nothing. An item shorter than one shingle is insufficient evidence within a longer text,
    so it only matches a document consisting of exactly its words. Rows are matched independently, so duplicate rows
    produce duplicate pairs and null ids are passed through. Other columns are ignored.

    Documents are never shuffled. The item index is sized and broadcast in shards of about ``max_index_bytes``, with
    one scan of the documents per shard.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_chance < 1:
        raise ValueError("min_containment and miss_chance must lie between 0 and 1")
    multipliers = (
        mix64(np.arange(ceil(log(miss_chance) / log(1 - min_containment / 3))) + 1) | 1
    )

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in rebatch_by_bytes(batches):
            shingle_sets = Words.plain(texts).shingle_sets(shingle_words)
            signatures = (
                np.multiply.outer(multipliers, s).min(axis=1, initial=2**64 - 1)
                for s in shingle_sets
            )
            yield [s.view(np.int64) for s in shingle_sets], [
                signature.view(np.int64) for signature in signatures
            ]

    with scratch(docs.sparkSession) as materialize_result:
        items = benchmark.select(col("item_id").cast("bigint"), "text")
        items = with_arrow_columns(
            items,
            "text",
            sketch_batches,
            "shingles array<bigint>, signature array<bigint>",
        ).drop("text")
        items = materialize(items, "benchmark-items").filter(size("shingles") > 0)
        index_bytes = (
            items.agg(F.sum(8 * size("shingles") + 12 * size("signature"))).first()[0]
            or 0
        )
        num_shards = index_bytes // max_index_bytes + 1

        shard_results = []
        for shard_id in range(num_shards):
            shard_items = items.filter(
                pmod(F.hash("item_id", "signature"), lit(num_shards)) == shard_id
            )
            index = _Index(
                shard_items.toArrow(), multipliers, shingle_words, min_containment
            )
            broadcast_index = broadcast(docs.sparkSession, index)
            shard_results.append(
                materialize_result(_query_index(docs, broadcast_index), "leaks")
            )
            broadcast_index.unpersist()
        return reduce(DataFrame.union, shard_results)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and maximum ``containment``."""
    leak_stats = leaks.groupBy(col("doc_id").alias("leaking_id")).agg(
        count_distinct("item_id").alias("n_items"),
        F.max("containment").alias("containment"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, col("doc_id").eqNullSafe(col("leaking_id")), "left")
        .select(
            "doc_id",
            col("containment").isNotNull().alias("contaminated"),
            "n_items",
            "containment",
        )
        .fillna(0, ["n_items", "containment"])
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``leaks``, keeping all columns. Null-id rows are kept or dropped together."""
    return exclude_documents(docs, leaks)


def _query_index(docs: DataFrame, index: Broadcast["_Index"]) -> DataFrame:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return ((index.value.search(texts),) for texts in rebatch_by_bytes(batches))

    schema = "leaks array<struct<item_id: bigint, containment: double>>"
    # Use an outer explode: the filter that Spark infers from an inner explode would run the search twice.
    pairs = with_arrow_columns(
        docs.select("doc_id", "text"), "text", search_batches, schema
    ).select("doc_id", inline_outer("leaks"))
    return pairs.filter(col("containment").isNotNull())


class _SizePartition:
    """Inverted MinHash index for items with more than ``width / 2`` and at most ``width`` shingles."""

    def __init__(self, width: int, item_indices: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self.width = width
        self.minima = signatures.ravel()[order]
        self.items = item_indices[order // signatures.shape[1]].astype(np.int32)

    def holders(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the indices of items whose signatures contain any of the given MinHashes."""
        starts = np.searchsorted(self.minima, minhashes)
        query_indices, positions = expand_runs(
            np.searchsorted(self.minima, minhashes, "right") - starts
        )
        return self.items[starts[query_indices] + positions]


class _Index:
    """Search index holding the shingles of benchmark items and their MinHashes, partitioned by item size."""

    def __init__(
        self,
        items: pa.Table,
        multipliers: np.ndarray,
        shingle_words: int,
        min_containment: float,
    ):
        self.multipliers = multipliers
        self.shingle_words = shingle_words
        self.min_containment = min_containment
        shingles, signatures = (
            items["shingles"].combine_chunks(),
            items["signature"].combine_chunks(),
        )
        self.item_ids = items["item_id"].to_pylist()
        self.shingles = shingles.flatten().to_numpy().view(np.uint64)
        self.offsets = list_offsets(shingles)

        signatures = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, len(multipliers))
        )
        widths = 1 << np.ceil(np.log2(np.diff(self.offsets))).astype(int)
        self.partitions = [
            _SizePartition(
                width, np.flatnonzero(widths == width), signatures[widths == width]
            )
            for width in distinct(widths)
        ]
        # Most windows match nothing, so a single prefilter lookup lets them skip the binary search.
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[_prefilter_slots(signatures)] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """Return the ``(item_id, containment)`` matches for each text."""
        shingles, offsets = Words.plain(texts).shingles(self.shingle_words)
        leaks = [[] for _ in range(len(texts))]
        for partition, window_starts, minhashes in self._window_minima(
            shingles, offsets
        ):
            hit_indices = np.flatnonzero(self.sieve[_prefilter_slots(minhashes)])
            hit_indices = hit_indices[
                find_sorted(partition.minima, minhashes.ravel()[hit_indices]) >= 0
            ]
            rows = (
                np.searchsorted(
                    offsets,
                    window_starts[hit_indices // len(self.multipliers)],
                    "right",
                )
                - 1
            )
            row_starts = run_starts(rows)
            for row, hits in zip(
                rows[row_starts],
                np.split(minhashes.ravel()[hit_indices], row_starts[1:]),
            ):
                doc_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
                leaks[row] += self._verified(
                    distinct(partition.holders(distinct(hits))), doc_shingles
                )
        return leaks

    def _window_minima(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each partition with its window starts and MinHash signatures. Wider windows merge narrower ones."""
        prev_starts = minhashes = None
        for partition in self.partitions if len(shingles) else ():
            text_indices, window_indices = expand_runs(
                -(-np.diff(offsets) // partition.width)
            )
            starts = offsets[text_indices] + window_indices * partition.width
            if prev_starts is None:
                minhashes = np.column_stack(
                    [
                        np.minimum.reduceat(shingles * m, starts)
                        for m in self.multipliers
                    ]
                )
            else:
                minhashes = np.minimum.reduceat(
                    minhashes, np.searchsorted(prev_starts, starts)
                )
            prev_starts = starts
            yield partition, starts, minhashes

    def _verified(
        self, candidates: np.ndarray, doc_shingles: np.ndarray
    ) -> list[tuple[int, float]]:
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_indices, positions = expand_runs(sizes)
        in_doc = (
            find_sorted(
                doc_shingles,
                self.shingles[self.offsets[candidates][candidate_indices] + positions],
            )
            >= 0
        )
        containment = (
            np.diff(lengths_to_offsets(in_doc)[lengths_to_offsets(sizes)]) / sizes
        )
        is_match = containment >= self.min_containment
        return [
            (self.item_ids[i], score)
            for i, score in zip(candidates[is_match], containment[is_match].tolist())
        ]


def _prefilter_slots(minhashes: np.ndarray) -> np.ndarray:
    return minhashes.view(np.int64) & (1 << _PREFILTER_BITS) - 1
