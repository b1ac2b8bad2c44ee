"""Classifiers trained with Spark ML: decision trees, random forests, boosted trees and the linear SVM."""

from collections.abc import Sequence
from dataclasses import replace
from math import ceil

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from hitcurve.concurrency import parallel_map
from hitcurve.learning.classifiers import (
    MAX_DEPTH,
    SEED,
    BoostedTrees,
    DecisionTree,
    LinearSvm,
    RandomForest,
    TreeClassifier,
)
from hitcurve.learning.examples import Examples, FitSpec, Split
from hitcurve.learning.trees.leaves import estimate_margin_shift
from hitcurve.operators.clustering import small_scan_partitions
from hitcurve.workspace import checkpoint

# Declaring both classes saves Spark ML a pass, and yields two probabilities even for single-class training data.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# At each tree level, every task sends a histogram per active node. With fewer rows, that overhead dominates.
_MIN_ROWS_PER_TASK = 100_000

# Boosting runs thousands of short jobs, each of which incurs startup overhead for every task.
_BOOSTED_ROWS_PER_TASK = 500_000

# Boosted trees have mostly stopped splitting once their learning rates sum to this. It affects only training time.
_EARLY_STEPS = 45

# Cap on the total possible leaves across the trees of one fit, as its tasks hold a histogram per active node.
_LEAVES_PER_GROVE = 2_500_000

# Spark ML adds the partition index to the seed, so the gap between subforest seeds must exceed the task count.
_SEED_STEP = 2**20


def fit(examples: Examples, split: Split, model: TreeClassifier | LinearSvm) -> Model:
    """Fit the model on the rows that :func:`sample_training_rows` returns for the split.

    Rows are repartitioned and sorted first, so that random sampling doesn't depend on the storage layout. All trees
    and forests of a split share this training set, so the examples are read once for them. Boosting collapses
    duplicate rows into one weighted by their count, which gives the same sums from shorter passes.
    """
    rows, count = sample_training_rows(examples, split, model)
    if isinstance(model, BoostedTrees):
        return _build_estimator(model, count).fit(
            _build_weighted_training_set(rows, count)
        )
    if isinstance(model, LinearSvm):
        # LinearSVC does no random sampling and caches its own copy, so skip the shuffle and the checkpoint.
        coalesced = rows.coalesce(
            ceil(count / _MIN_ROWS_PER_TASK)
        ).sortWithinPartitions("entry_id")
        with small_scan_partitions(examples.spark):
            return _build_estimator(model, count).fit(_to_labelled_vectors(coalesced))
    return _build_estimator(model, count).fit(
        _get_shared_training_set(examples, split, rows, count)
    )


def fit_subforests(
    examples: Examples, split: Split, model: RandomForest
) -> list[Model]:
    """Fit a forest like :func:`fit`, but divide its trees among subforests trained on the same rows.

    The cost of deep trees is dominated by their nodes, which every task of a fit has to process, so more tasks don't
    help. Trees are independent, however, so subforests train concurrently. A small forest is a single subforest.
    """
    rows, count = sample_training_rows(examples, split, model)
    train_df = _get_shared_training_set(examples, split, rows, count)
    subforest_size = max(
        _LEAVES_PER_GROVE // min(count, 2 ** (model.depth or MAX_DEPTH)), 1
    )

    def fit_subforest(first_tree: int) -> Model:
        subforest = replace(model, trees=min(subforest_size, model.trees - first_tree))
        return (
            _build_estimator(subforest, count)
            .setSeed(SEED + first_tree * _SEED_STEP)
            .fit(train_df)
        )

    # Run one more fit than is needed to saturate the cores, as each one idles between tree levels.
    max_workers = (
        ceil(
            examples.spark.sparkContext.defaultParallelism
            / ceil(count / _MIN_ROWS_PER_TASK)
        )
        + 1
    )
    return parallel_map(
        examples.spark,
        fit_subforest,
        range(0, model.trees, subforest_size),
        max_workers,
    )


def fit_boosted(
    examples: Examples, split: Split, model: BoostedTrees
) -> tuple[Model, float]:
    """Fit boosted trees on binned examples, returning the model and the constant margin shift of any skipped rounds.

    A long run fits its early rounds first, and falls back to a full fit unless all remaining trees are guaranteed
    to be single leaves.
    """
    rows, count = sample_training_rows(examples, split, model)
    train_df = examples.shared(
        ("merged", split.train), lambda: _build_weighted_training_set(rows, count)
    )
    early_rounds = ceil(_EARLY_STEPS / model.rate)
    if model.min_gain and 2 * early_rounds <= model.rounds:
        early_model = _build_estimator(replace(model, rounds=early_rounds), count).fit(
            train_df
        )
        if (shift := estimate_margin_shift(train_df, early_model, model)) is not None:
            return early_model, shift
    return _build_estimator(model, count).fit(train_df), 0.0


def sample_training_rows(
    examples: Examples, split: Split, model: TreeClassifier | LinearSvm
) -> tuple[DataFrame, int]:
    """Return the training rows and their count.

    For a decision tree or random forest, larger inputs are downsampled by id hash to about ``max_fit_rows``.
    """
    rows = examples.in_blocks(split.train)
    count = sum(examples.class_sizes(split.train))
    if isinstance(model, DecisionTree | RandomForest) and count > model.max_fit_rows:
        return (
            rows.filter(pmod(xxhash64("entry_id"), lit(count)) < model.max_fit_rows),
            model.max_fit_rows,
        )
    return rows, count


def scores(examples: Examples, fits: Sequence[FitSpec]) -> DataFrame:
    """Return a single fit's test rows with their ``score``: the probability of target 1, or the SVM's margin."""
    ((fit_id, split, model),) = fits
    test_df = examples.in_blocks([split.test]).withColumn(
        "features", array_to_vector("features")
    )
    if isinstance(model, RandomForest):
        scored = _with_ensemble_score(test_df, fit_subforests(examples, split, model))
    elif isinstance(model, BoostedTrees):
        fitted, shift = fit_boosted(examples, split, model)
        log_odds = 2 * (vector_to_array("rawPrediction")[1] + shift)
        scored = fitted.transform(test_df).withColumn("score", 1 / (1 + exp(-log_odds)))
    else:
        class_scores = vector_to_array(
            "rawPrediction" if isinstance(model, LinearSvm) else "probability"
        )
        scored = (
            fit(examples, split, model)
            .transform(test_df)
            .withColumn("score", class_scores[1])
        )
    return scored.select(lit(fit_id).alias("fit"), "entry_id", "target", "score")


def _with_ensemble_score(test_df: DataFrame, subforests: Sequence[Model]) -> DataFrame:
    vote_columns = [f"_votes_{index}" for index in range(len(subforests))]
    for subforest, name in zip(subforests, vote_columns):
        test_df = (
            subforest.setRawPredictionCol(name)
            .transform(test_df)
            .drop("probability", "prediction")
        )
    votes = test_df.withColumns({name: vector_to_array(name) for name in vote_columns})
    negative_votes, positive_votes = (
        sum(col(name)[target] for name in vote_columns) for target in (0, 1)
    )
    return votes.withColumn("score", positive_votes / (negative_votes + positive_votes))


def _get_shared_training_set(
    examples: Examples, split: Split, rows: DataFrame, count: int
) -> DataFrame:
    return examples.shared(
        ("drawn", split.train, count), lambda: _build_training_set(rows, count)
    )


def _build_training_set(rows: DataFrame, count: int) -> DataFrame:
    partitions = min(
        ceil(count / _MIN_ROWS_PER_TASK),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = rows.repartition(partitions, "entry_id").sortWithinPartitions(
        "entry_id"
    )
    return checkpoint(_to_labelled_vectors(repartitioned))


def _build_weighted_training_set(rows: DataFrame, count: int) -> DataFrame:
    weighted = rows.groupBy("features", "target").agg(F.count("*").alias("weight"))
    partitioned = weighted.repartition(ceil(count / _BOOSTED_ROWS_PER_TASK), "features")
    return checkpoint(partitioned.sortWithinPartitions("features", "target")).transform(
        _to_labelled_vectors, "weight"
    )


def _to_labelled_vectors(rows: DataFrame, *extra: str) -> DataFrame:
    label = col("target").cast("double").alias("label", metadata=_BINARY_LABEL)
    return rows.select(array_to_vector("features").alias("features"), label, *extra)


def _build_estimator(model: TreeClassifier | LinearSvm, rows: int) -> Estimator:
    if isinstance(model, LinearSvm):
        # Spark ML uses the mean loss, whereas c weights the summed loss.
        return LinearSVC(regParam=1 / (model.c * rows), standardization=False, tol=1e-4)
    params = {
        "maxDepth": model.depth or MAX_DEPTH,
        "minInstancesPerNode": model.min_leaf,
        "maxBins": model.bins,
    }
    match model:
        case RandomForest(trees=trees):
            return RandomForestClassifier(
                numTrees=trees, cacheNodeIds=True, seed=SEED, **params
            )
        case BoostedTrees(rounds=rounds, rate=rate, min_gain=min_gain):
            gbt_params = {"minInfoGain": min_gain, "featureSubsetStrategy": "sqrt"}
            if rows >= 2 * model.min_leaf:
                # Leaf size is measured by weight. Subtract half a row so rounding can't reject a minimum-size leaf.
                params |= {
                    "minInstancesPerNode": 1,
                    "minWeightFractionPerNode": (model.min_leaf - 0.5) / rows,
                }
            return GBTClassifier(
                maxIter=rounds,
                stepSize=rate,
                weightCol="weight",
                seed=SEED,
                **gbt_params,
                **params,
            )
    return DecisionTreeClassifier(seed=SEED, **params)
