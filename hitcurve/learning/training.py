"""Evaluate classifiers on expanding-window folds and extract their coefficients and feature importances."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when, zeroifnull

from hitcurve.concurrency import parallel_map
from hitcurve.evaluation.summary import measure
from hitcurve.learning import estimators, folds, logistic, scoring
from hitcurve.learning.classifiers import (
    STANDARD_MODELS,
    Classifier,
    Logistic,
    Models,
    RandomForest,
)
from hitcurve.learning.encoding import FeatureEncoder
from hitcurve.learning.examples import Examples, FitSpec, FoldedTable
from hitcurve.learning.schemes import FEATURE_GROUPS, FeatureScheme
from hitcurve.operators.joins import join_lookup
from hitcurve.sources.tables import local_table


def score_holdout(examples: Examples, model: Classifier) -> DataFrame:
    """Return each test row's ``fold``, ``score`` and ``predicted`` class, skipping folds that can't be fitted."""
    fits = examples.fits(model)
    scored_df = scoring.score_rows(examples, fits, tolerate_failures=False).results
    fold_col = lit([fit.split.fold for fit in fits])[col("fit")]
    return scored_df.select(
        "entry_id", fold_col.alias("fold"), "target", "score", "predicted"
    )


def compute_fit_metrics(
    examples: Examples, fits: Sequence[FitSpec], model_names: Sequence[str | None]
) -> DataFrame:
    """Return each fit's ``fold``, its ``model_name`` from ``model_names``, and its test metrics or ``error``."""
    scored_df, errors = scoring.score_rows(examples, fits)
    predictions_df = scored_df.select(
        "fit",
        "score",
        (col("target") == 1).alias("actual"),
        col("predicted").cast("boolean"),
    )
    fits_df = local_table(
        examples.spark,
        [
            (fit.number, fit.split.fold, name, errors.get(fit.number))
            for fit, name in zip(fits, model_names)
        ],
        "fit int, fold int, model_name string, error string",
    )
    return join_lookup(fits_df, measure(predictions_df, ["fit"]), ["fit"]).drop("fit")


def evaluate(
    table: FoldedTable, scheme: FeatureScheme, models: Models = STANDARD_MODELS
) -> DataFrame:
    """Return the date ranges, class counts and test metrics (or ``error``) for each fold and model."""
    return _evaluate(table, table.outer(scheme), models)


def evaluate_point_in_time(
    features_df: DataFrame, scheme: FeatureScheme, models: Models = STANDARD_MODELS
) -> DataFrame:
    """Like :func:`evaluate`, but for a materialized point-in-time feature table and without look-ahead leakage.

    Each fold fits its models and encoder on the rows whose ``target_known_on`` precedes its first test date.
    Rows whose target isn't known yet are excluded from the test set.
    """
    folds_df = folds.split_by_rows(features_df)
    test_start_dates = dict(
        folds_df.groupBy("test_fold").agg(F.min("chart_date")).collect()
    )

    def evaluate_fold(fold: int) -> DataFrame:
        is_train = (col("test_fold") < fold) & (
            col("target_known_on") < lit(test_start_dates.get(fold))
        )
        is_test = (col("test_fold") == fold) & col("target").isNotNull()
        table = FoldedTable(
            folds_df.filter(is_train | is_test),
            FeatureEncoder.fit(folds_df.filter(is_train), scheme.numeric),
        )
        return _evaluate(table, table.outer(scheme, [fold]), models)

    return reduce(
        DataFrame.unionByName,
        parallel_map(features_df.sparkSession, evaluate_fold, folds.FOLDS),
    )


def _evaluate(table: FoldedTable, examples: Examples, models: Models) -> DataFrame:
    model_names = [name for name in models for _ in examples.splits]
    metrics_df = compute_fit_metrics(
        examples, examples.fits(*models.values()), model_names
    )
    is_fitted = col("error").isNull()
    return join_lookup(
        metrics_df, folds.summarize_fold_periods(table.rows), ["fold"]
    ).withColumns(
        {
            "positives": col("test_positives"),
            "negatives": col("test_rows") - col("test_positives"),
            "tp": when(is_fitted, zeroifnull("tp")),
            "fp": when(is_fitted, zeroifnull("fp")),
        }
    )


def compare_schemes(fold_metrics_df: DataFrame) -> DataFrame:
    """Average the metrics per ``scheme`` over the fitted folds, and compute the AUC loss relative to scheme 1."""
    means_df = fold_metrics_df.groupBy("scheme", "features").agg(
        count_if(col("error").isNull()).cast("int").alias("folds_used"),
        avg("accuracy").alias("mean_accuracy"),
        avg("auc").alias("mean_auc"),
        avg("weighted_f1").alias("mean_f1"),
    )
    # An unpartitioned window is safe here: there is only one row per scheme.
    baseline_auc = F.max(when(col("scheme") == 1, col("mean_auc"))).over(
        Window.partitionBy()
    )
    return means_df.withColumn("auc_loss", baseline_auc - col("mean_auc"))


def logistic_coefficients(
    examples: Examples, model: Logistic = Logistic()
) -> DataFrame:
    """Return the coefficients, intercept and final objective for each fold whose training set has both classes."""
    fits = [
        fit
        for fit in examples.fits(model)
        if not scoring.check_training_data(examples, fit)
    ]
    rows = (
        (
            fit.split.fold,
            feature,
            weight,
            sum(examples.class_sizes(fit.split.train)),
            fitted_model.objective,
        )
        for fit, fitted_model in zip(fits, logistic.fit(examples, fits))
        for feature, weight in zip(
            [*examples.inputs, "intercept"],
            [*fitted_model.weights, fitted_model.intercept],
        )
    )
    schema = "fold int, feature string, coefficient double, train_rows bigint, objective double"
    return local_table(examples.spark, rows, schema)


def forest_importance(
    examples: Examples, model: RandomForest = RandomForest()
) -> DataFrame:
    """Rank features by normalized impurity decrease in a random forest fitted on the last split.

    The one-hot continent columns are summed into a single feature.
    """
    fit = examples.fits(model)[-1]
    importances = dict.fromkeys(FEATURE_GROUPS, 0.0)
    if not scoring.check_training_data(examples, fit):
        subforests = estimators.fit_subforests(examples, fit.split, model)
        totals = sum(
            tree.featureImportances.toArray()
            for subforest in subforests
            for tree in subforest.trees
        )
        for name, importance in zip(
            examples.inputs, (totals / (totals.sum() or 1)).tolist()
        ):
            importances[name if name in FEATURE_GROUPS else "continent"] += importance
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    rows = (
        (name, FEATURE_GROUPS[name], importances[name], rank)
        for rank, name in enumerate(ranking, start=1)
    )
    return local_table(
        examples.spark,
        rows,
        "feature string, feature_group string, importance double, place int",
    )
