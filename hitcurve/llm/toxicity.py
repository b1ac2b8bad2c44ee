"""Toxicity scoring with a classifier chain trained on labelled documents.

Features are words and word prefixes, which serve as language-independent stems. Spark takes a bounded sample of
labelled documents, selects the features that predict a category, and vectorizes the documents with those features.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hitcurve.llm.arrays import (
    to_list_array,
    balanced_slices,
    byte_lengths,
    find_sorted,
    list_offsets,
    run_starts,
    expand_runs,
)
from hitcurve.llm.classifier_chain import SparseRows, fit_chain, predict_chain
from hitcurve.llm.frames import (
    BATCH_BYTES,
    with_arrow_columns,
    eager_shuffle_cleanup,
    rebatch_by_bytes,
)
from hitcurve.llm.words import Words
from hitcurve.workspace import materialize, scratch

# English keywords used to assign abuse categories to texts that an annotator has labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

_STEM_BYTES = (4, 6)
# Words in longer texts are down-weighted, so that a single word doesn't get a long document flagged.
_FULL_WEIGHT_WORDS = 500
# Feature selection thresholds: the minimum likelihood-ratio (G-test) statistic and odds ratio for a category.
_MIN_G_STATISTIC = 10.83
_MIN_ODDS_RATIO = 3


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the label columns for at most ``max_rows`` labelled documents.

    Documents are sampled by a hash of their id, so the sample doesn't depend on partitioning. If a document has
    conflicting labels, 1 takes precedence over 0, and 0 over null.
    """
    categories = [name for name in labels.columns if name != "doc_id"]
    sampled_labels = (
        labels.dropna("all", subset=categories)
        .groupBy("doc_id")
        .agg(*(F.max(name).alias(name) for name in categories))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def with_keyword_categories(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Derive a label per category from ``toxic``, set to 1 for toxic texts that contain one of its keywords."""

    def category_label(words: Sequence[str]) -> Column:
        has_keyword = col("text").rlike(
            rf"(?i)\b(?:{'|'.join(map(re.escape, words))})\b"
        )
        return when(col("toxic") == 1, has_keyword.cast("int")).otherwise(col("toxic"))

    return examples.withColumns(
        {category: category_label(words) for category, words in keywords.items()}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A ``chain`` of linear models that predicts ``categories`` from the hashed features in ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    chain: list[np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        folds: int = 3,
        max_features: int = 4096,
        penalty: float = 0.3,
    ) -> "ToxicityModel":
        """Fit the categories in order, overall label last, on the output of :func:`sample_labelled_documents`.

        Each category is a column of 0, 1, or null for unknown. Exact and most near duplicates are removed, so they
        neither outweigh other texts nor leak across folds. Texts without words are dropped. With no examples, every
        probability is 0.5; a category with no positive examples stays below 0.5.
        """
        with scratch(examples.sparkSession), eager_shuffle_cleanup(
            examples.sparkSession
        ):
            labels = array(*(col(name).cast("double") for name in categories)).alias(
                "labels"
            )
            deduped = materialize(
                _drop_near_duplicates(examples.select("text", labels)),
                "toxicity-examples",
            )
            deduped = deduped.filter(col("signature").isNotNull())
            vocabulary = _select_features(deduped, len(categories), max_features)

            def vectorize(batches: Iterator[pa.Array]) -> Iterator[tuple]:
                for texts in rebatch_by_bytes(batches):
                    features = _build_feature_matrix(texts, vocabulary)
                    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
                    yield to_list_array(offsets, features.columns), to_list_array(
                        offsets, features.values
                    )

            vectorized = with_arrow_columns(
                deduped, "text", vectorize, "columns array<int>, values array<double>"
            )
            fold = pmod("signature", lit(folds)).alias("fold")
            rows = (
                vectorized.groupBy(fold, "labels", "columns", "values")
                .count()
                .toArrow()
            )

        columns, values, labels = (
            rows[name].combine_chunks() for name in ("columns", "values", "labels")
        )
        row_indices, _ = expand_runs(np.diff(list_offsets(columns)))
        shape = len(rows), len(vocabulary)
        features = SparseRows(
            row_indices,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
            shape,
        )
        labels = _label_matrix(labels, len(categories))
        chain = fit_chain(
            features, labels, rows["count"].to_numpy(), rows["fold"].to_numpy(), penalty
        )
        return cls(tuple(categories), vocabulary, chain)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` for the full ``text``, and ``rejected`` if the last probability exceeds ``threshold``.

        Rows are scored independently. Existing columns with these names are replaced; all others are preserved. A
        null or empty text scores the same as one with no features in the vocabulary.
        """
        vocabulary, chain = self.vocabulary, self.chain

        def predict(batches: Iterator[pa.Array]) -> Iterator[tuple]:
            for texts in rebatch_by_bytes(batches):
                probabilities = predict_chain(
                    _build_feature_matrix(texts, vocabulary), chain
                )
                yield *probabilities, probabilities[-1] > threshold

        schema = "".join(f"`p_{category}` double, " for category in self.categories)
        return with_arrow_columns(docs, "text", predict, f"{schema}rejected boolean")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that :meth:`score` rejects, preserving the input columns."""
        scored = self.score(docs.select("text", struct("*").alias("row")), threshold)
        return scored.filter(~col("rejected")).select("row.*")


def _hash_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and prefix feature."""
    hashes = [
        words.hashes(),
        *(words.hashes(length) + length for length in _STEM_BYTES),
    ]
    return np.tile(expand_runs(words.counts)[0], len(hashes)), np.concatenate(
        hashes
    ).view(np.int64)


def _build_feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Build a sparse text-by-feature matrix of square-rooted counts, length-normalized for long texts."""
    words = Words.plain(texts)
    text_indices, hashes = _hash_features(words)
    prefilter = np.zeros(1 << 18, bool)
    prefilter[vocabulary & len(prefilter) - 1] = True
    candidates = np.flatnonzero(prefilter[hashes & len(prefilter) - 1])
    columns = find_sorted(vocabulary, hashes[candidates])
    cells, counts = np.unique(
        (text_indices[candidates] << 32 | columns)[columns >= 0], return_counts=True
    )
    length_norm = np.maximum(words.counts[cells >> 32] / _FULL_WEIGHT_WORDS, 1)
    return SparseRows(
        cells >> 32,
        cells & 0xFFFFFFFF,
        np.sqrt(counts / length_norm),
        (len(texts), len(vocabulary)),
    )


def _label_matrix(labels: pa.Array, n_categories: int) -> np.ndarray:
    return labels.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_categories)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate texts by ``labels`` and ``signature``, a MinHash of the text's shingles."""

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in rebatch_by_bytes(batches):
            yield (
                [
                    hashes.view(np.int64)[0] if len(hashes) else None
                    for hashes in Words.plain(texts).shingle_sets(5)
                ],
            )

    with_signatures = with_arrow_columns(
        examples, "text", compute_signatures, "signature bigint"
    )
    return with_signatures.groupBy("signature", "labels").agg(
        F.min("text").alias("text")
    )


def _select_features(
    examples: DataFrame, n_categories: int, max_features: int
) -> np.ndarray:
    """Return the hashes of the features that most significantly predict any category, in ascending order."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in balanced_slices(byte_lengths(batch["text"]), BATCH_BYTES):
                text_indices, hashes = _hash_features(Words.plain(batch["text"][rows]))
                order = np.argsort(hashes, kind="stable")
                order = order[run_starts(hashes[order] + text_indices[order])]
                starts = run_starts(hashes[order])
                is_positive = _label_matrix(batch["labels"][rows], n_categories) == 1
                sums = (
                    np.add.reduceat(mask[text_indices[order]], starts, dtype=np.int64)
                    for mask in is_positive.T
                )
                yield pa.record_batch(
                    [hashes[order[starts]], np.diff(starts, append=len(order)), *sums],
                    output_cols,
                )

    hit_cols = [f"hits_{i}" for i in range(n_categories)]
    output_cols = ["feature", "texts", *hit_cols]
    positives = (count_if(col("labels")[i] == 1) for i in range(n_categories))
    total, *positives = examples.agg(count("*"), *positives).first()
    feature_counts = examples.mapInArrow(
        count_features, ", ".join(f"{name} bigint" for name in output_cols)
    )
    g_stats = (
        _g_statistic(F.sum(name), F.sum("texts"), (n + 1) / (total + 2))
        for name, n in zip(hit_cols, positives)
    )
    top_features = (
        feature_counts.groupBy("feature")
        .agg(greatest(lit(0.0), *g_stats).alias("evidence"))
        .filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _g_statistic(hits: Column, total: Column, base_rate: float) -> Column:
    """Return the G statistic of ``hits`` out of ``total`` against the base rate; null if the odds ratio is too low."""
    misses = total - hits
    log_ratio = hits * log(hits / total / base_rate) + zeroifnull(
        misses * log(misses / total / (1 - base_rate))
    )
    return when(
        hits * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * misses, 2 * log_ratio
    )
