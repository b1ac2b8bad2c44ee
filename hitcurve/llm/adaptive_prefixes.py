"""Adaptive prefix filtering: sort shingles by ascending document frequency and choose a prefix length per document.

If two sets share ``overlap`` tokens, then their first ``size - overlap + m`` tokens share at least ``m``. A larger
``m`` means more tokens to look up but fewer candidate pairs to verify, so each document uses the ``m`` with the lowest
estimated cost (Wang, Li and Feng, 2012).
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from hitcurve.llm.arrays import find_sorted, lengths_to_offsets
from hitcurve.llm.buckets import BUCKET_BYTES, PACKED_SCHEMA, Buckets, unpack
from hitcurve.llm.words import Words

# Shingle counts are keyed by bucket and the low 32 bits of the hash. Rare collisions inflate a shingle's frequency
# equally for all documents, which is safe because prefix filtering works with any consistent token order.
_COUNT_DTYPE = np.dtype([("slot", "u4"), ("documents", "u4"), ("sender", "i4")])
_TOTAL_DTYPE = np.dtype([("counter", "u8"), ("documents", "u4")])

_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "matches": pa.int32(),
        "probe_length": pa.int32(),
        "index_length": pa.int32(),
        "reach": pa.int64(),
        "family": pa.int64(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the set similarity join.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. The other settings affect only performance: ``max_matches`` caps the required prefix overlap,
    ``bucket_bytes`` is the amount of text a task processes at once, and ``block_tokens`` is the number of shingles
    per join block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    max_matches: int = 8
    bucket_bytes: int = BUCKET_BYTES
    block_tokens: int = 32_768

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.max_matches < 1
        ):
            raise ValueError(
                "threshold must lie above 0 and up to 1; shingle_words and max_matches must be positive"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, so that rounding errors can't affect whether a pair matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def build_ordered_shingle_sets(
    docs_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build a frequency-ordered shingle set for each row with a non-null ``doc_id``.

    Every row gets its set ``size``. The other fields are null if the set is empty or has too few shared shingles to
    match any document:

    - ``tokens``: hashes of the shingles that also occur in other documents, rarest first;
    - ``digest``: a hash of the full shingle set;
    - ``matches``: the prefix overlap required of a candidate;
    - ``probe_length`` and ``index_length``: prefix lengths in ``tokens``, as the larger and smaller set of a pair;
    - ``reach``: the document frequency of the most common token in the shortest sufficient prefix;
    - ``family``: a MinHash of the rarer tokens, shared by most of the document's near-duplicates.

    Document frequencies are corpus-wide. Each chunk sends one partial count per shingle and receives the global total.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    buckets = Buckets.for_text(texts_df, config.bucket_bytes)

    def extract_shingles(chunk: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        shingle_sets = Words.spaced(
            pc.ascii_lower(chunk["text"].combine_chunks())
        ).shingle_sets(config.shingle_words)
        hashes = np.concatenate(shingle_sets)
        return (
            shingle_sets,
            buckets.of(hashes).astype(np.uint64) << 32 | hashes & 0xFFFFFFFF,
        )

    def count_shingles(chunk: pa.Table) -> pa.Table:
        keys, doc_counts = np.unique(extract_shingles(chunk)[1], return_counts=True)
        chunk_id = chunk["chunk"][0].as_py()
        counts = np.rec.fromarrays(
            [keys, doc_counts, np.broadcast_to(chunk_id, keys.shape)], _COUNT_DTYPE
        )
        return buckets.send(counts, keys >> 32, chunk_id)

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts = unpack(bucket["records"], _COUNT_DTYPE)
        bucket_id = bucket["bucket"][0].as_py()
        _, slot_idx = np.unique(counts["slot"], return_inverse=True)
        totals = np.minimum(np.bincount(slot_idx, counts["documents"]), 2**32 - 1)[
            slot_idx
        ]
        is_shared = totals > 1
        keys = counts["slot"][is_shared].astype(np.uint64) | bucket_id << 32
        return buckets.send(
            np.rec.fromarrays([keys, totals[is_shared]], _TOTAL_DTYPE),
            counts["sender"][is_shared],
            bucket_id,
        )

    def order_shingles(chunk: pa.Table, packed_totals: pa.Table) -> pa.Table:
        shingle_sets, keys = extract_shingles(chunk)
        totals = unpack(packed_totals["records"], _TOTAL_DTYPE)
        totals = totals[np.argsort(totals["counter"])]
        frequencies = np.append(totals["documents"], 1)[
            find_sorted(totals["counter"].copy(), keys)
        ]
        set_frequencies = np.split(
            frequencies,
            lengths_to_offsets([len(hashes) for hashes in shingle_sets])[1:-1],
        )
        records = (
            _build_set_record(*pair, config)
            for pair in zip(shingle_sets, set_frequencies)
        )
        rows = [
            {"doc_id": doc_id, **fields}
            for doc_id, fields in zip(chunk["doc_id"].to_pylist(), records)
        ]
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    chunks = buckets.group(
        texts_df.withColumn("chunk", pmod(F.hash("doc_id"), lit(buckets.count))),
        "chunk",
    )
    totals_df = buckets.receive(
        chunks.applyInArrow(count_shingles, PACKED_SCHEMA)
    ).applyInArrow(merge_counts, PACKED_SCHEMA)
    return chunks.cogroup(buckets.receive(totals_df)).applyInArrow(
        order_shingles, from_arrow_schema(_SETS_SCHEMA)
    )


def choose_prefix_overlap(
    other_doc_counts: np.ndarray, max_missing: int, size: int, max_matches: int
) -> int:
    """Return the required prefix overlap with the lowest estimated cost.

    Token ``k`` occurs in ``other_doc_counts[k]`` other documents. Requiring an overlap of ``m`` means scanning the
    posting lists of ``max_missing + m`` tokens. A candidate must then appear in at least ``j`` of the first
    ``max_missing + j`` lists, for every ``j`` up to ``m``, which bounds the number of candidates. Verifying each
    candidate costs a comparison of ``size`` tokens.
    """
    lookup_costs = np.cumsum(other_doc_counts)[max_missing : max_missing + max_matches]
    max_candidates = np.minimum.accumulate(
        lookup_costs // np.arange(1, len(lookup_costs) + 1)
    )
    return int(np.argmin(lookup_costs + size * max_candidates)) + 1


def _build_set_record(
    hashes: np.ndarray, frequencies: np.ndarray, config: SimilarityConfig
) -> dict[str, object]:
    size, threshold = len(hashes), config.share
    shared_idx = np.flatnonzero(frequencies > 1)
    # Number of shared tokens a matching document may lack: first for any match, then for one at least as large.
    max_missing = len(shared_idx) - ceil(size * threshold)
    if max_missing < 0 or not size:
        return {"size": size}
    index_max_missing = len(shared_idx) - ceil(size * 2 * threshold / (1 + threshold))

    shared_idx = shared_idx[np.argsort(frequencies[shared_idx], kind="stable")]
    tokens = hashes[shared_idx].view(np.int64)
    prefix_overlap = choose_prefix_overlap(
        frequencies[shared_idx] - 1, max_missing, size, config.max_matches
    )
    return {
        "size": size,
        "digest": blake2b(hashes, digest_size=16).digest(),
        "tokens": tokens,
        "matches": prefix_overlap,
        "probe_length": max_missing + prefix_overlap,
        "index_length": (
            index_max_missing + prefix_overlap if index_max_missing >= 0 else 0
        ),
        "reach": frequencies[shared_idx[max_missing]],
        "family": tokens[: len(tokens) // 2 + 1].min(),
    }
