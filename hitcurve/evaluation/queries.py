"""Evaluation queries over the holdout scores in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.evaluation import decisions, roc
from hitcurve.sources.tables import holdout_scores, write_table
from hitcurve.workspace import resolve_output_folder

GROUP_COLUMNS = ("scheme", "model_name", "fold")


def holdout_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each scheme, model and fold."""
    return roc.roc_curve(_load_examples(spark, data_dir, "score"), GROUP_COLUMNS)


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed positive rate in ten equal-width score bins for each scheme, model and fold."""
    return decisions.calibration(
        _load_examples(spark, data_dir, "score"), GROUP_COLUMNS
    )


def holdout_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best separates popular songs from the rest for each scheme, model and fold."""
    return decisions.best_threshold(
        _load_examples(spark, data_dir, "score"), GROUP_COLUMNS
    )


def approx_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under each ROC curve to within 0.005, for test sets too large to sort."""
    return roc.approximate_auc(_load_examples(spark, data_dir, "score"), GROUP_COLUMNS)


def _load_examples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load and deduplicate the holdout examples. Rows that share a ``score_id`` are exact duplicates."""
    return (
        holdout_scores(spark, data_dir)
        .select("score_id", *GROUP_COLUMNS, "actual", *columns)
        .distinct()
    )
