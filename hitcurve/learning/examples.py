"""Encoded examples in numbered blocks, and train/test splits over those blocks.

All classifiers read the same schema, for both evaluation and grid search. Because a split is only a list of
blocks, many fits can share each pass over the data.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from hitcurve.concurrency import run_concurrently
from hitcurve.learning import folds
from hitcurve.learning.classifiers import Classifier
from hitcurve.learning.encoding import FeatureEncoder
from hitcurve.learning.schemes import NUMERIC_FEATURES, FeatureScheme
from hitcurve.workspace import zstd_compression, materialize

Shared = TypeVar("Shared")


class Split(NamedTuple):
    """The blocks to ``train`` on and the block to ``test`` on, within an outer ``fold``."""

    fold: int
    train: tuple[int, ...]
    test: int
    inner_fold: int | None = None


class FitSpec(NamedTuple):
    """One model to fit on one split. Its ``number`` identifies it in the ``fit`` column of results."""

    number: int
    split: Split
    model: Classifier


@dataclass(frozen=True)
class Examples:
    """Rows of ``entry_id``, ``block``, ``target`` and ``features``, an array in the order of ``inputs``."""

    rows: DataFrame
    inputs: list[str]
    splits: list[Split]
    sizes: Counter[tuple[int, int]]
    _shared: dict[Hashable, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _locks: dict[Hashable, Lock] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def encode(
        cls,
        rows: DataFrame,
        inputs: Mapping[str, Column],
        block: Column,
        splits: list[Split],
        written: bool = False,
    ) -> "Examples":
        """Encode the examples and count them per block and class.

        The result is materialized, since fitting reads it many times. Set ``written`` if the input is already
        materialized, to skip the copy and encode the rows on each read instead.
        """
        features = array(*inputs.values()).alias("features")
        encoded = rows.select("entry_id", block.alias("block"), "target", features)
        encoded = encoded if written else materialize(encoded, "examples")
        counts = encoded.groupBy("block", "target").count().collect()
        return cls(
            encoded,
            list(inputs),
            splits,
            Counter({(block, target): size for block, target, size in counts}),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    def shared(self, key: Hashable, compute: Callable[[], Shared]) -> Shared:
        """Memoize a value shared by fits, such as a training set. The first caller computes it while others wait."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._shared:
                self._shared[key] = compute()
            return self._shared[key]

    def in_blocks(self, blocks: Iterable[int]) -> DataFrame:
        """Return the rows of the given blocks."""
        return self.rows.filter(col("block").isin(sorted(set(blocks))))

    def class_sizes(self, blocks: Sequence[int]) -> tuple[int, int]:
        """Return the counts of negative and positive examples in the given blocks."""
        return sum(self.sizes[block, 0] for block in blocks), sum(
            self.sizes[block, 1] for block in blocks
        )

    def fits(self, *models: Classifier) -> list[FitSpec]:
        """Return a fit spec for every combination of model and split."""
        pairs = ((split, model) for model in models for split in self.splits)
        return [
            FitSpec(fit_id, split, model) for fit_id, (split, model) in enumerate(pairs)
        ]

    def score_tests(
        self, scorers: Mapping[FitSpec, Callable[[np.ndarray], np.ndarray]]
    ) -> DataFrame:
        """Score the test rows of all fits in one pass, applying each fit's scorer to their feature matrix."""
        scorers_by_block = defaultdict(list)
        for spec, scorer in scorers.items():
            scorers_by_block[spec.split.test].append((spec.number, scorer))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, batch in split_batches_by_block(batches):
                features = feature_matrix(batch)
                for fit_id, scorer in scorers_by_block[block]:
                    fit_ids = np.full(batch.num_rows, fit_id, np.int32)
                    columns = [
                        fit_ids,
                        batch["entry_id"],
                        batch["target"],
                        scorer(features),
                    ]
                    yield pa.record_batch(
                        columns, names=["fit", "entry_id", "target", "score"]
                    )

        return self.in_blocks(scorers_by_block).mapInArrow(
            score, "fit int, entry_id bigint, target int, score double"
        )


def split_batches_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches of examples by block, yielding ``(block, batch)`` pairs."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for block in np.unique(blocks).tolist():
            yield block, batch.filter(blocks == block)


def feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's ``features`` as a matrix with one row per example."""
    return batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)


def materialize_features(
    prepared: DataFrame, *extra: str, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Materialize the modelling table's training columns, plus any ``extra`` ones, for repeated reads."""
    columns = ("entry_id", "chart_date", "target", "continent", *features, *extra)
    with zstd_compression(prepared.sparkSession):
        return materialize(prepared.select(*columns), "features")


@dataclass(frozen=True)
class FoldedTable:
    """The materialized modelling table split into expanding-window folds, with an encoder fitted on all its rows."""

    rows: DataFrame
    encoder: FeatureEncoder

    @classmethod
    def of(
        cls,
        prepared: DataFrame,
        by_days: bool = False,
        features: Sequence[str] = NUMERIC_FEATURES,
    ) -> "FoldedTable":
        """Materialize the features once for all schemes, and split them into folds by row count or ``by_days``."""
        spark = prepared.sparkSession
        rows = materialize_features(prepared, features=features)
        split = folds.split_by_days if by_days else folds.split_by_rows
        return cls(
            *run_concurrently(
                spark, lambda: split(rows), lambda: FeatureEncoder.fit(rows, features)
            )
        )

    def outer(
        self, scheme: FeatureScheme, chosen: Sequence[int] = folds.FOLDS
    ) -> Examples:
        """Build examples for testing on the ``chosen`` expanding-window folds."""
        splits = [Split(fold, tuple(range(fold)), fold) for fold in chosen]
        return Examples.encode(
            self.rows,
            self.encoder.inputs(scheme),
            col("test_fold"),
            splits,
            written=True,
        )

    def inner(
        self,
        scheme: FeatureScheme,
        chosen: Sequence[int] = folds.FOLDS,
        time_ordered: bool = False,
    ) -> Examples:
        """Build examples for nested cross-validation within the training rows of the ``chosen`` folds.

        Each inner fold is held out while training on the other four or, if ``time_ordered``, on the rows before it.
        """

        def build_split(fold: int, inner_fold: int) -> Split:
            train_folds = (
                range(inner_fold)
                if time_ordered
                else (other for other in folds.FOLDS if other != inner_fold)
            )
            offset = fold * folds.BLOCK_COUNT
            return Split(
                fold,
                tuple(offset + other for other in train_folds),
                offset + inner_fold,
                inner_fold,
            )

        assign_inner_folds = (
            folds.time_ordered_inner_folds
            if time_ordered
            else folds.stratified_inner_folds
        )
        return Examples.encode(
            assign_inner_folds(self.rows, chosen),
            self.encoder.inputs(scheme),
            col("fold") * folds.BLOCK_COUNT + col("inner_fold"),
            [
                build_split(fold, inner_fold)
                for fold in chosen
                for inner_fold in folds.FOLDS
            ],
            written=True,
        )
