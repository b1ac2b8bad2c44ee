"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

The reference is the whole corpus, split into blocks of words.

1. Build a distributed index of every window in every block. For each window of a document, the index returns one
   earlier block that contains it, if any. Other blocks cannot contribute an additional long factor.
2. Join each document with its candidate blocks.
3. Greedily factorize the document against those blocks at word level, and remove its long factors.

Fingerprints are only used to select candidate blocks. Text is removed only when the words match exactly.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    inline,
    lit,
    regexp_extract_all,
    struct,
)

from hitcurve.llm.arrays import (
    balanced_slices,
    byte_lengths,
    list_offsets,
    lengths_to_offsets,
    run_starts,
    mix64,
)
from hitcurve.llm.buckets import BUCKET_BYTES, PACKED_SCHEMA, Buckets, unpack
from hitcurve.llm.frames import (
    BATCH_BYTES,
    with_arrow_columns,
    eager_shuffle_cleanup,
    unique_column_name,
)
from hitcurve.llm.lempel_ziv import ReferenceIndex
from hitcurve.llm.words import SECOND_BASE, WORD_PATTERN, Words, span_hashes
from hitcurve.workspace import materialize

# A block has 32 stripes of 32 windows. Only the range from the first to the last required stripe is shuffled.
_STRIPE_WINDOWS = 32
_BLOCK_STRIPES = 32

_WINDOW_DTYPE = np.dtype([("fingerprint", "u8"), ("doc", "i8"), ("stripe", "i4")])
_LINK_DTYPE = np.dtype(
    [("doc", "i8"), ("source", "i8"), ("first", "i4"), ("last", "i4")]
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and compared exactly. Each span is removed with its trailing whitespace,
    and the remaining text is preserved byte for byte. Returns every row with the deduplicated ``text``, the original
    word count ``n_words``, ``n_removed``, and the removed ``spans`` as word positions from ``start`` to ``end``
    (exclusive). Existing columns with these names are replaced; all others are preserved.

    A null text stays null and has no words. Duplicates within a document, or between rows sharing a ``doc_id``, are
    kept. A null ``doc_id`` sorts last. ``bucket_bytes`` is the amount of text that a task indexes at once.
    """
    texts = docs.withColumn("doc_id", _doc_sort_key()).select(
        col("doc_id").alias("doc"), "text"
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        links = materialize(
            _build_block_links(texts, window, bucket_bytes), "block-links"
        )

    # element_at prevents column pruning, so both joins get identical input and reuse a single shuffle of the text.
    wrapped_docs = docs.select(
        _doc_sort_key().alias("doc"), array(struct("*")).alias("row")
    )
    joined = wrapped_docs.join(
        _gather_reference_blocks(wrapped_docs, links, window), "doc", "left"
    )
    blocks_col = unique_column_name(docs, "blocks")
    return with_arrow_columns(
        joined.withColumn("row", element_at("row", 1)).select(
            "row.*", col("blocks").alias(blocks_col)
        ),
        struct("text", blocks_col),
        partial(_remove_matched_spans, window=window),
        "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>",
    ).drop(blocks_col)


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))


def _build_block_links(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return one row per ``doc`` and candidate block, with the block's ``source`` and ``first`` and ``last`` stripe.

    Each batch resolves its duplicates locally and sends only the earliest occurrence of each window to the index.
    This limits skew: a passage shared by a third of the corpus is sent once per batch, and links to many sources.
    """
    buckets = Buckets.for_text(texts, bucket_bytes)

    def bucket_by_doc(links: np.ndarray, sender_id: int) -> pa.Table:
        return buckets.send(links, buckets.of(mix64(links["doc"])), sender_id)

    def index_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(byte_lengths(batch["text"]), bucket_bytes):
                windows, bucket_hashes = _hash_windows(batch[rows], window)
                is_earliest, links = _link_duplicate_windows(windows)
                sender_id = crc32(windows)
                for is_resolved, packed in (
                    (
                        False,
                        buckets.send(
                            windows[is_earliest],
                            buckets.of(bucket_hashes[is_earliest]),
                            sender_id,
                        ),
                    ),
                    (True, bucket_by_doc(links, sender_id)),
                ):
                    yield from packed.append_column(
                        "settled", pa.repeat(is_resolved, len(packed))
                    ).to_batches()

    def resolve_links(bucket: pa.Table) -> pa.Table:
        _, links = _link_duplicate_windows(
            unpack(
                bucket["records"].filter(pc.invert(bucket["settled"])), _WINDOW_DTYPE
            )
        )
        resolved_links = unpack(
            bucket["records"].filter(bucket["settled"]), _LINK_DTYPE
        )
        return bucket_by_doc(
            np.concatenate([links, resolved_links]), bucket["bucket"][0].as_py()
        )

    def merge_links(bucket: pa.Table) -> pa.Table:
        links = unpack(bucket["records"], _LINK_DTYPE)
        return _merge_links_by_block(*(links[name] for name in _LINK_DTYPE.names))

    # A retried task must produce the same batches, or its output would be inconsistent with the parts already read.
    indexed = texts.sortWithinPartitions("doc", "text").mapInArrow(
        index_windows, f"{PACKED_SCHEMA}, settled boolean"
    )
    packed_links = buckets.receive(indexed).applyInArrow(resolve_links, PACKED_SCHEMA)
    return buckets.receive(packed_links).applyInArrow(
        merge_links, "doc bigint, source bigint, first int, last int"
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows and a second hash for bucketing, so fingerprints can only collide within a bucket."""
    words = Words.spaced(batch["text"])
    hashes = words.hashes()
    text_indices, starts = words.windows(window)
    stripes = (starts - words.offsets[text_indices]) // _STRIPE_WINDOWS
    fields = [
        span_hashes(hashes, starts, window),
        batch["doc"].to_numpy()[text_indices],
        stripes,
    ]
    return np.rec.fromarrays(fields, _WINDOW_DTYPE), span_hashes(
        hashes, starts, window, SECOND_BASE
    )


def _link_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the earliest window per fingerprint, and the links from later documents to those windows."""
    order = np.argsort(windows["fingerprint"])
    group_sizes = np.diff(run_starts(windows["fingerprint"][order]), append=len(order))
    duplicates = order[np.repeat(group_sizes > 1, group_sizes)]
    duplicates = duplicates[
        np.lexsort(
            [windows[name][duplicates] for name in ("stripe", "doc", "fingerprint")]
        )
    ]
    group_sizes = group_sizes[group_sizes > 1]
    originals = np.repeat(duplicates[lengths_to_offsets(group_sizes)[:-1]], group_sizes)

    is_earliest = np.ones(len(windows), bool)
    is_earliest[duplicates] = duplicates == originals

    is_later_doc = windows["doc"][duplicates] > windows["doc"][originals]
    doc_ids = windows["doc"][duplicates[is_later_doc]]
    sources = windows[originals[is_later_doc]]
    links = _merge_links_by_block(
        doc_ids, sources["doc"], sources["stripe"], sources["stripe"]
    )
    return is_earliest, np.rec.fromarrays(
        [column.to_numpy() for column in links.columns], _LINK_DTYPE
    )


def _merge_links_by_block(
    doc: np.ndarray, source: np.ndarray, first: np.ndarray, last: np.ndarray
) -> pa.Table:
    """Merge a document's links to the same block into one link that spans all their stripes."""
    return (
        pa.table(
            {
                "doc": doc,
                "source": source,
                "block": first // _BLOCK_STRIPES,
                "first": first,
                "last": last,
            }
        )
        .group_by(["doc", "source", "block"], use_threads=False)
        .aggregate([("first", "min"), ("last", "max")])
        .select(["doc", "source", "first_min", "last_max"])
        .rename_columns(list(_LINK_DTYPE.names))
    )


def _gather_reference_blocks(
    wrapped_docs: DataFrame, links: DataFrame, window: int
) -> DataFrame:
    """Collect the reference block texts for each ``doc``. Both collected arrays are bounded by document length."""
    stripe_ranges = links.groupBy("source").agg(
        collect_set(struct("first", "last")).alias("stripes")
    )
    start = col("first") * _STRIPE_WINDOWS
    end = (col("last") + 1) * _STRIPE_WINDOWS + window - 1
    blocks = (
        wrapped_docs.join(stripe_ranges, col("doc") == col("source"))
        .withColumn("text", element_at("row", 1)["text"])
        .select(
            "source",
            "stripes",
            regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        )
        .select("source", "words", inline("stripes"))
        .select(
            "source",
            "first",
            "last",
            concat_ws(" ", F.slice("words", start + 1, end - start)).alias("block"),
        )
    )
    doc_blocks = links.join(blocks, ["source", "first", "last"])
    return doc_blocks.groupBy("doc").agg(collect_list("block").alias("blocks"))


def _remove_matched_spans(
    batches: Iterator[pa.StructArray], window: int
) -> Iterator[tuple]:
    for batch in batches:
        texts, blocks = batch.flatten()
        block_bytes = np.diff(
            lengths_to_offsets(byte_lengths(blocks.flatten()))[list_offsets(blocks)]
        )
        for rows in balanced_slices(byte_lengths(texts) + block_bytes, BATCH_BYTES):
            yield _deduplicate_batch(texts[rows], blocks[rows], window)


def _deduplicate_batch(texts: pa.Array, blocks: pa.ListArray, window: int) -> tuple:
    words = Words.spaced(pa.concat_arrays([texts, blocks.flatten()]))
    word_ids = words.numbers()
    byte_offsets = lengths_to_offsets(byte_lengths(texts))
    block_offsets = len(texts) + list_offsets(blocks)
    deduped_texts = texts.to_pylist()
    spans = [[] for _ in deduped_texts]
    for row in np.flatnonzero(np.diff(block_offsets)):
        bounds = words.offsets[block_offsets[row] : block_offsets[row + 1] + 1]
        reference = ReferenceIndex(
            word_ids[bounds[0] : bounds[-1]], bounds[1:] - bounds[0], window
        )
        doc_slice = slice(words.offsets[row], words.offsets[row + 1])
        spans[row] = _merge_spans(reference.long_factors(word_ids[doc_slice]))

        word_starts = np.append(words.starts[doc_slice], byte_offsets[row + 1])
        splits = [
            byte_offsets[row],
            *word_starts[[pos for span in spans[row] for pos in span]],
            byte_offsets[row + 1],
        ]
        deduped_texts[row] = b"".join(
            words.data[start:end] for start, end in zip(splits[::2], splits[1::2])
        ).decode()
    removed_counts = [
        sum(end - start for start, end in doc_spans) for doc_spans in spans
    ]
    return deduped_texts, words.counts[: len(texts)], removed_counts, spans


def _merge_spans(factors: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping factors into spans."""
    spans = []
    for start, end in factors:
        should_merge = spans and start <= spans[-1][1]
        spans.append((spans.pop()[0] if should_merge else start, end))
    return spans
