"""Dispatch fits to the scoring method for their model type, isolating failures so the remaining fits still run."""

import logging
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hitcurve.concurrency import parallel_map
from hitcurve.functions.numeric import indicator
from hitcurve.learning import estimators, logistic, naive_bayes
from hitcurve.learning.classifiers import (
    LinearSvm,
    Logistic,
    NaiveBayes,
    TreeClassifier,
    tree_count,
)
from hitcurve.learning.examples import Examples, FitSpec
from hitcurve.learning.trees import sweep
from hitcurve.sources.tables import local_table
from hitcurve.workspace import checkpoint

log = logging.getLogger(__name__)

ScoringMethod = Callable[[Examples, Sequence[FitSpec]], DataFrame]


class FitResults(NamedTuple):
    """Results of the successful fits, and error messages for the failed ones keyed by fit number."""

    results: DataFrame
    errors: dict[int, str]


def check_training_data(examples: Examples, fit: FitSpec) -> str | None:
    """Return an error message if the training data is insufficient for the fit, otherwise None."""
    class_counts = examples.class_sizes(fit.split.train)
    if not any(class_counts):
        return "there are no training rows"
    if not all(class_counts) and isinstance(fit.model, Logistic | LinearSvm):
        return "the training rows hold only one class"
    return None


def score_rows(
    examples: Examples, fits: Sequence[FitSpec], tolerate_failures: bool = True
) -> FitResults:
    """Return the ``entry_id``, ``target``, ``score`` and ``predicted`` class for each ``fit`` and test row."""

    def with_predictions(method: ScoringMethod, batch: Sequence[FitSpec]) -> DataFrame:
        return method(examples, batch).withColumn(
            "predicted", indicator(_predicts_positive(fits))
        )

    schema = "fit int, entry_id bigint, target int, score double, predicted int"
    return _run_fits(examples, fits, with_predictions, schema, tolerate_failures)


def compute_accuracies(examples: Examples, fits: Sequence[FitSpec]) -> FitResults:
    """Compute the test ``accuracy`` of each ``fit``."""

    def aggregate_accuracy(
        method: ScoringMethod, batch: Sequence[FitSpec]
    ) -> DataFrame:
        scored_df = (
            sweep.scores(examples, batch, counted=True)
            if method is sweep.scores
            else method(examples, batch)
        )
        row_count = col("rows") if "rows" in scored_df.columns else lit(1)
        is_correct = indicator(_predicts_positive(fits)) == col("target")
        return scored_df.groupBy("fit").agg(
            (F.sum(indicator(is_correct) * row_count) / F.sum(row_count)).alias(
                "accuracy"
            )
        )

    return _run_fits(
        examples,
        fits,
        aggregate_accuracy,
        "fit int, accuracy double",
        tolerate_failures=True,
    )


def _select_method(fit: FitSpec) -> tuple[ScoringMethod, Hashable]:
    """Return a fit's scoring method and batch key. Fits that share both can run in one batch."""
    match fit.model:
        case NaiveBayes():
            return naive_bayes.scores, None
        case Logistic():
            return logistic.scores, None
        case LinearSvm():
            return estimators.scores, fit.number
    return sweep.scores, (fit.split, sweep.model_family_key(fit.model))


def _estimate_cost(batch: Sequence[FitSpec]) -> int:
    return max(
        tree_count(fit.model) if isinstance(fit.model, TreeClassifier) else 1
        for fit in batch
    )


def _predicts_positive(fits: Sequence[FitSpec]) -> Column:
    svm_fit_ids = [fit.number for fit in fits if isinstance(fit.model, LinearSvm)]
    return col("score") > when(col("fit").isin(svm_fit_ids), 0.0).otherwise(0.5)


def _run_fits(
    examples: Examples,
    fits: Sequence[FitSpec],
    compute_results: Callable[[ScoringMethod, Sequence[FitSpec]], DataFrame],
    schema: str,
    tolerate_failures: bool,
) -> FitResults:
    errors, batches = {}, defaultdict(list)
    for fit in fits:
        is_test_empty = not any(examples.class_sizes([fit.split.test]))
        if reason := check_training_data(examples, fit) or (
            is_test_empty and "there are no test rows"
        ):
            errors[fit.number] = reason
        else:
            batches[_select_method(fit)].append(fit)

    def run_batch(batch: Sequence[FitSpec]) -> list[DataFrame]:
        """Run a batch of fits. On failure, bisect it and retry each half to isolate the failing fits."""
        method, _ = _select_method(batch[0])
        try:
            return [checkpoint(compute_results(method, batch))]
        except Exception as exc:
            if not tolerate_failures or _is_cancellation(exc):
                raise
            if len(batch) > 1:
                return run_batch(batch[: len(batch) // 2]) + run_batch(
                    batch[len(batch) // 2 :]
                )
            log.exception("%s failed in fold %d", batch[0].model, batch[0].split.fold)
            errors[batch[0].number] = _format_error(exc)
            return []

    # Start the most expensive batches first to avoid stragglers.
    queue = sorted(batches.values(), key=_estimate_cost, reverse=True)
    result_dfs = [
        df
        for batch_dfs in parallel_map(examples.spark, run_batch, queue, 8)
        for df in batch_dfs
    ]
    return FitResults(
        reduce(
            DataFrame.unionByName, result_dfs, local_table(examples.spark, [], schema)
        ),
        errors,
    )


def _format_error(exc: Exception) -> str:
    """Format the exception type and message, without the stack trace that Spark appends."""
    return f"{type(exc).__name__}: {exc}".split("\n\tat ")[0].strip()


def _is_cancellation(exc: Exception) -> bool:
    """Return whether the job was cancelled or Spark was stopped. These are not fit failures and must not be retried."""
    return any(
        marker in _format_error(exc)
        for marker in ("cancelled", "stopped SparkContext", "has been shutdown")
    )
