"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

Identical shingle sets are deduplicated into equivalence classes, each represented by its smallest document id. The
distinct sets are packed into size-bounded blocks that co-locate near-duplicates. Spark finds the block pairs that
share enough prefix tokens, and each task applies the same filter to the documents of a block pair before verifying
their full sets. A large near-duplicate cluster is therefore spread across tasks, and is only expanded to one row per
pair if the caller asks for pairs.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle size yields a single
shingle of all its words. Null or blank text has no shingles and matches nothing. Shingles are compared by 64-bit
hash. Only ``doc_id`` and ``text`` are read. Rows with a null id are skipped; rows with a duplicate id are all
returned, and are treated as one document with the union of their links.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hitcurve.llm.adaptive_prefixes import SimilarityConfig, build_ordered_shingle_sets
from hitcurve.llm.arrays import distinct, find_sorted, expand_runs
from hitcurve.llm.components import connected_components, spanning_forest_edges
from hitcurve.llm.frames import eager_shuffle_cleanup, exclude_documents
from hitcurve.workspace import materialize, scratch

# Fixed overhead added to each set's token count, so the block size limit also bounds the number of sets per block.
_SET_WEIGHT = 128

_PAIRS_SCHEMA = "left_id bigint, right_id bigint, jaccard double"

# Maps a block pair's links (``component`` and ``copies`` of both endpoints, plus the similarity) to output columns.
LinkHandler = Callable[[pa.Table, pa.Table, np.ndarray], tuple]


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``, the smallest id with the same set.

    ``pairs`` has one row per pair of similar classes, with ``left_id`` < ``right_id`` and their ``jaccard``.
    """

    members: DataFrame
    pairs: DataFrame


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    The first pass compares each block with itself and one neighbour, which connects most of each group in linear time.
    The second compares all candidates that are still disconnected, so no link that affects the result is missed.
    """
    with scratch(docs.sparkSession) as persist, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        sets, classes = _build_sets_and_classes(docs, similarity)
        merged = _merge_components(
            _filter_joinable_classes(classes), sets, _best_block_pairs, similarity
        )
        merged = _merge_components(
            _isolate_large_components(merged, similarity),
            sets,
            _candidate_block_pairs,
            similarity,
        )

        roots = classes.join(merged.select("digest", "component"), "digest", "left")
        return persist(
            _label_documents(sets, roots, component_id=coalesce("component", "doc_id")),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or the smallest in its near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs, near_duplicate_groups(docs, similarity).filter("doc_id > component_id")
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. The output is quadratic in the size of a near-duplicate group."""

    def emit_pairs(left: pa.Table, right: pa.Table, jaccard: np.ndarray) -> tuple:
        endpoints = np.array([left["component"], right["component"]])
        return endpoints.min(axis=0), endpoints.max(axis=0), jaccard

    with scratch(docs.sparkSession) as persist, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        sets, classes = _build_sets_and_classes(docs, similarity)
        blocks = _build_blocks(_filter_joinable_classes(classes), sets, similarity)
        pairs = _compute_links(
            blocks,
            _candidate_block_pairs(blocks),
            similarity,
            emit_pairs,
            _PAIRS_SCHEMA,
        )
        return SimilarPairs(
            persist(_label_documents(sets, classes, class_id=col("doc_id")), "members"),
            persist(pairs, "pairs"),
        )


def count_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the members of :func:`similar_pairs` with ``n_links``, the number of other similar or identical rows.

    Links are aggregated per block pair rather than emitted as rows. Each must still be verified, so unlike
    :func:`near_duplicate_groups`, the cost is quadratic in the size of a near-duplicate group.
    """

    def emit_counts(left: pa.Table, right: pa.Table, _: np.ndarray) -> tuple:
        class_ids, inverse = np.unique(
            np.concatenate([left["component"], right["component"]]), return_inverse=True
        )
        return class_ids, np.bincount(
            inverse, np.concatenate([right["copies"], left["copies"]])
        ).astype(np.int64)

    with scratch(docs.sparkSession) as persist, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        sets, classes = _build_sets_and_classes(docs, similarity)
        blocks = _build_blocks(_filter_joinable_classes(classes), sets, similarity)
        counts = _compute_links(
            blocks,
            _candidate_block_pairs(blocks),
            similarity,
            emit_counts,
            "doc_id bigint, partners bigint",
        )
        totals = classes.join(
            counts.groupBy("doc_id").agg(F.sum("partners").alias("partners")),
            "doc_id",
            "left",
        )
        n_links = zeroifnull("partners") + col("copies") - 1
        return persist(
            _label_documents(
                sets, totals, class_id=col("doc_id"), n_links=n_links
            ).fillna(0),
            "link-counts",
        )


def _build_sets_and_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all documents' shingle sets, and one narrow row per distinct set that may have a match or duplicate."""
    sets = materialize(build_ordered_shingle_sets(docs, similarity), "shingle-sets")
    classes = (
        sets.filter(col("digest").isNotNull())
        .groupBy(
            "digest", "family", "reach", (col("size") + _SET_WEIGHT).alias("weight")
        )
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    return sets, materialize(classes, "classes")


def _filter_joinable_classes(classes: DataFrame) -> DataFrame:
    """Keep classes with a prefix token that also occurs outside the class, starting each as its own ``component``."""
    return classes.filter("reach > copies").withColumn("component", col("doc_id"))


def _label_documents(
    sets: DataFrame, classes: DataFrame, **labels: Column
) -> DataFrame:
    """Join each document to its class's ``labels``. Documents without a class use their own id as the first label."""
    # Materialize first so the join reads two plain shuffles, letting Spark split partitions skewed by large classes.
    class_labels = materialize(
        classes.withColumns(labels).select("digest", *labels), "labels"
    )
    documents = sets.select("doc_id", col("size").alias("n_shingles"), "digest")
    singletons = documents.filter(col("digest").isNull()).withColumn(
        next(iter(labels)), col("doc_id")
    )
    return (
        documents.join(class_labels, "digest")
        .unionByName(singletons, allowMissingColumns=True)
        .drop("digest")
    )


def _merge_components(
    classes: DataFrame,
    sets: DataFrame,
    select_pairs: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update each class's ``component`` by merging linked components, using the block pairs from ``select_pairs``."""

    def emit_edges(left: pa.Table, right: pa.Table, _: np.ndarray) -> tuple:
        return spanning_forest_edges(
            left["component"].to_numpy(), right["component"].to_numpy()
        )

    with scratch(sets.sparkSession) as persist:
        blocks = _build_blocks(classes, sets, similarity)
        roots = connected_components(
            _compute_links(
                blocks,
                select_pairs(blocks),
                similarity,
                emit_edges,
                "node bigint, root bigint",
            )
        )
        merged = classes.join(
            roots.withColumnRenamed("node", "component"), "component", "left"
        )
        return persist(
            merged.withColumn("component", coalesce("root", "component")).drop("root"),
            "classes",
        )


def _isolate_large_components(
    classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Give each multi-block component its own ``family``, so comparisons between its blocks can be skipped."""
    large_components = _block_counts(classes, "component", similarity)
    family = when(col("blocks").isNull(), col("family")).otherwise(
        xxhash64("component")
    )
    return (
        classes.join(large_components, "component", "left")
        .withColumn("family", family)
        .drop("blocks")
    )


def _block_counts(
    classes: DataFrame, key: str, similarity: SimilarityConfig
) -> DataFrame:
    """Count ``blocks`` for each ``key`` value that needs more than one. Materialized so Spark can split skewed joins."""
    counts = classes.groupBy(key).agg(
        ceil(F.sum("weight") / similarity.block_tokens).alias("blocks")
    )
    return materialize(counts.filter("blocks > 1"), "block-counts")


def _build_blocks(
    classes: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one row per ``block`` with its ``members``, their prefix tokens and their minimum required ``matches``.

    Single-component blocks use the component id as their ``side``. A ``mixed`` block uses its own block id.
    """
    block_id = xxhash64("family", pmod(xxhash64("digest"), coalesce("blocks", lit(1))))
    with_counts = classes.join(
        _block_counts(classes, "family", similarity), "family", "left"
    )

    def prefix_tokens(length_field: str) -> Column:
        return array_distinct(
            flatten(
                transform("members", lambda m: F.slice(m["tokens"], 1, m[length_field]))
            )
        )

    member = struct(
        "component",
        "copies",
        "size",
        "matches",
        "probe_length",
        "index_length",
        "tokens",
    )
    is_mixed = array_min("members.component") != array_max("members.component")
    blocks = (
        sets.join(
            with_counts.select(
                "doc_id", "digest", "component", "copies", block_id.alias("block")
            ),
            ["doc_id", "digest"],
        )
        .groupBy("block")
        .agg(collect_set(member).alias("members"), F.min("matches").alias("matches"))
        .withColumns(
            {
                "probed": prefix_tokens("probe_length"),
                "indexed": prefix_tokens("index_length"),
                "mixed": is_mixed,
                "side": when(is_mixed, col("block")).otherwise(
                    array_min("members.component")
                ),
            }
        )
    )
    return materialize(blocks, "blocks")


def _build_postings(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the inverted index of prefix tokens and the probe tokens to look up in it."""
    index = blocks.select(explode("indexed").alias("token"), "block", "side", "matches")
    probes = blocks.select(explode("probed"), "block", "side", "matches")
    return index, probes.toDF("token", "other", "other_side", "other_matches")


def _best_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with at most one other: the most frequent minimum block id in its prefix tokens' postings."""
    index, probes = _build_postings(blocks)
    hits = (
        index.groupBy("token")
        .agg(F.min("block").alias("block"))
        .join(probes, "token")
        .filter("block != other")
    )
    return (
        hits.groupBy("other", "block")
        .count()
        .groupBy("other")
        .agg(max_by("block", struct("count", "block")))
    )


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the block pairs that share enough prefix tokens. Pairs with the same ``side`` are never generated."""
    index, probes = _build_postings(blocks)
    return (
        index.select("token", "side")
        .distinct()
        .join(probes, "token")
        .filter("side != other_side")
        .join(index, ["token", "side"])
        .groupBy("block", "other", least("matches", "other_matches").alias("needed"))
        .count()
        .filter("count >= needed")
        .select("block", "other")
    )


def _compute_links(
    blocks: DataFrame,
    block_pairs: DataFrame,
    similarity: SimilarityConfig,
    handler: LinkHandler,
    schema: str,
) -> DataFrame:
    """Find links between components, within each block and across ``block_pairs``, and apply ``handler`` to them."""
    column_names = StructType.fromDDL(schema).names

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                *endpoints, jaccard = _compare_blocks(
                    left.values, right.values, similarity
                )
                if len(jaccard):
                    yield pa.record_batch(
                        list(handler(*endpoints, jaccard)), column_names
                    )

    members = blocks.select("block", "members")
    inter_block = (
        block_pairs.toDF("one", "other")
        .select(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .distinct()
        .join(members.toDF("high", "right"), "high")
        .join(members.toDF("low", "left"), "low")
        .select("left", "right")
    )
    intra_block = blocks.filter("mixed").select(col("members").alias("left"))
    tiles = inter_block.unionByName(intra_block, allowMissingColumns=True)
    return tiles.mapInArrow(verify, schema)


def _compare_blocks(
    left: pa.StructArray, other: pa.StructArray | None, similarity: SimilarityConfig
) -> tuple:
    """Return the links between two blocks, or within ``left`` if ``other`` is None, as :data:`LinkHandler` arguments."""
    right = left if other is None else other

    def field_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return left.field(name).to_numpy(), right.field(name).to_numpy()

    threshold = similarity.share
    sizes = field_pair("size")
    tokens = [
        [member.values.to_numpy() for member in side.field("tokens")]
        for side in (left, right)
    ]
    prefixes = [
        [token_set[:length] for token_set, length in zip(*side)]
        for side in zip(tokens, field_pair("probe_length"))
    ]
    candidates = (
        (_intersection_sizes(*prefixes) >= np.minimum.outer(*field_pair("matches")))
        & (
            np.minimum.outer(*sizes) * threshold.denominator
            >= np.maximum.outer(*sizes) * threshold.numerator
        )
        & (np.less if other is None else np.not_equal).outer(*field_pair("component"))
    )

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlap = np.zeros(candidates.shape, np.int64)
    if len(rows):
        overlap[np.ix_(rows, columns)] = _intersection_sizes(
            [tokens[0][k] for k in rows], [tokens[1][k] for k in columns]
        )
    union = np.add.outer(*sizes) - overlap
    link_indices = np.nonzero(
        candidates & (overlap * threshold.denominator >= union * threshold.numerator)
    )
    endpoints = (
        pa.table({name: side.field(name) for name in ("component", "copies")})
        for side in (left, right)
    )
    return (
        *map(pa.Table.take, endpoints, link_indices),
        overlap[link_indices] / union[link_indices],
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets by multiplying their incidence matrices."""
    tokens = np.intersect1d(
        distinct(np.concatenate(left)),
        distinct(np.concatenate(right)),
        assume_unique=True,
    )

    def build_incidence_matrix(sets: list[np.ndarray]) -> np.ndarray:
        matrix = np.zeros((len(sets), len(tokens) + 1))
        matrix[
            expand_runs([len(token_set) for token_set in sets])[0],
            find_sorted(tokens, np.concatenate(sets)),
        ] = 1
        return matrix[:, :-1]

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T
