"""Queries that build folds and model inputs and run individual classifiers on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.features.credits import build_song_days
from hitcurve.features.modelling_table import prepare, prepare_targets
from hitcurve.learning import folds, forecast, training
from hitcurve.learning.classifiers import STANDARD_GRIDS, STANDARD_MODELS, LinearSvm
from hitcurve.learning.encoding import FeatureEncoder
from hitcurve.learning.examples import FoldedTable, materialize_features
from hitcurve.learning.schemes import ALL_FEATURES, NUMERIC_FEATURES, SCHEMES
from hitcurve.sources.tables import chart_entries, write_table
from hitcurve.workspace import cleans_up, materialize, resolve_output_folder, scratch

_LAST_FOLD = folds.FOLDS[-1:]

# A song's vectors change little from day to day. Bit-packed dictionary encoding would hide that redundancy from zstd.
_VECTOR_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the modelling table's standardized numeric features and encoded continent.

    Also writes ``feature_vectors``: each row's ``label`` and one Spark ML vector per feature scheme.
    """
    features_df = materialize_features(_load_prepared_rows(spark, data_dir))
    encoder = FeatureEncoder.fit(features_df)
    vector_cols = (
        encoder.vector(scheme).alias(f"scheme_{number}")
        for number, scheme in SCHEMES.items()
    )
    labelled_df = features_df.select(
        "entry_id", features_df["target"].alias("label"), *vector_cols
    )
    write_table(
        labelled_df,
        f"{resolve_output_folder(spark, output)}/feature_vectors",
        **_VECTOR_WRITE_OPTIONS,
    )
    standardized_cols = (
        encoder.standardized(name).alias(name) for name in NUMERIC_FEATURES
    )
    return features_df.select(
        "entry_id",
        "target",
        *standardized_cols,
        encoder.continent_code().alias("continent_code"),
    )


def train_only_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's scaling statistics from its training rows only, and measure the drift of its test rows."""
    features_df = materialize_features(_load_prepared_rows(spark, data_dir))
    return folds.train_only_scaling(folds.split_by_rows(features_df), NUMERIC_FEATURES)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prepared row a chronological row number and a test fold."""
    song_days_df = build_song_days(chart_entries(spark, data_dir)).select(
        "entry_id", "chart_date"
    )
    return folds.numbered_split_by_rows(song_days_df)


def fold_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date ranges, row counts and class counts of each fold's training and test sets."""
    return folds.summarize_fold_periods(
        folds.split_by_rows(_load_targets(spark, data_dir))
    )


def expanding_folds_by_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the date ranges, row counts and class counts of folds built from equal-length date intervals.

    Also writes ``fold_rows``: every row once per fold that uses it, with its role in that fold.
    """
    blocks_df = folds.split_by_days(_load_targets(spark, data_dir))
    write_table(
        folds.with_roles(blocks_df).drop("test_fold"),
        f"{resolve_output_folder(spark, output)}/fold_rows",
    )
    return folds.role_summary(blocks_df)


def stratified_inner_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each fold's training rows into five stratified inner folds, without random shuffling."""
    inner_folds_df = folds.stratified_inner_folds(
        folds.split_by_rows(_load_targets(spark, data_dir))
    )
    return inner_folds_df.select("fold", "entry_id", "target", "inner_fold")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with Gaussian naive Bayes."""
    return _score_standard_model(spark, data_dir, "naive_bayes")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with logistic regression."""
    return _score_standard_model(spark, data_dir, "logistic")


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with a single unpruned decision tree."""
    return _score_standard_model(spark, data_dir, "decision_tree")


def boosted_trees_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test row with 100 gradient-boosted trees."""
    return _score_standard_model(spark, data_dir, "boosted_short")


@cleans_up
def linear_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear SVM margin for each test row in the last fold."""
    examples = _load_folded_table(spark, data_dir).outer(ALL_FEATURES, _LAST_FOLD)
    return (
        training.score_holdout(examples, LinearSvm())
        .drop("fold")
        .withColumnRenamed("score", "margin")
    )


@cleans_up
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's logistic regression coefficients, which show what drives next month's popularity."""
    return training.logistic_coefficients(
        _load_folded_table(spark, data_dir).outer(ALL_FEATURES)
    )


@cleans_up
def random_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest importance and label each with its feature group."""
    return training.forest_importance(
        _load_folded_table(spark, data_dir).outer(ALL_FEATURES, _LAST_FOLD)
    )


@cleans_up
def forecast_next_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict how likely each currently charting song is to be popular next month. Writes ``model`` and ``forecasts``."""
    output = resolve_output_folder(spark, output)
    features_df = materialize_features(_load_prepared_rows(spark, data_dir), "song_id")
    forecast.PopularityModel.fit(features_df, ALL_FEATURES, written=True).save(
        spark, f"{output}/model"
    )
    model = forecast.PopularityModel.load(spark, f"{output}/model")
    return write_table(
        forecast.next_month(forecast.current_songs(features_df), model),
        f"{output}/forecasts",
    )


def forecast_months_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currently charting song's popularity 30, 60 and 90 days ahead."""
    with scratch(spark) as materialize_result:
        features_df = materialize_features(
            _load_prepared_rows(spark, data_dir), "song_id"
        )
        model = forecast.PopularityModel.fit(features_df, ALL_FEATURES, written=True)
        return materialize_result(
            forecast.forecast_recursive(forecast.current_songs(features_df), model),
            "forecasts",
        )


def _load_prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(chart_entries(spark, data_dir)).rows


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(prepare_targets(chart_entries(spark, data_dir)), "targets")


def _load_folded_table(spark: SparkSession, data_dir: str) -> FoldedTable:
    return FoldedTable.of(_load_prepared_rows(spark, data_dir))


@cleans_up
def _score_standard_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DataFrame:
    return training.score_holdout(
        _load_folded_table(spark, data_dir).outer(ALL_FEATURES),
        STANDARD_MODELS[model_name],
    )
