"""Score calibration and decision threshold selection.

Examples have a boolean ``actual`` label and a ``score``. Rows where either is null are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, least, lit, struct

from hitcurve.evaluation.roc import roc_curve


def calibration(
    examples: DataFrame, group_cols: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean score, positive rate and Brier score for each group and non-empty score bin.

    Bins have equal width and are numbered from 0. Scores at or beyond 0 and 1 are clamped to the first and last bins.
    """
    label = col("actual").cast("int")
    score = col("score")
    bin_index = floor(greatest(least(score * bins, lit(bins - 1)), lit(0))).cast("int")
    return (
        examples.dropna(subset=["actual", "score"])
        .groupBy(*group_cols, bin_index.alias("score_bin"))
        .agg(
            count("*").alias("examples"),
            avg(score).alias("mean_score"),
            avg(label).alias("positive_share"),
            avg((score - label) ** 2).alias("brier_score"),
        )
    )


def best_threshold(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Find the ``threshold`` that maximizes Youden's index (``tpr - fpr``) for each group that has both classes.

    Ties are broken by the highest threshold.
    """
    point = struct(
        (col("tpr") - col("fpr")).alias("youden_index"), "threshold", "tpr", "fpr"
    )
    curve = roc_curve(examples, group_cols).dropna(subset=["tpr", "fpr"])
    return (
        curve.groupBy(*group_cols)
        .agg(F.max(point).alias("best"))
        .select(*group_cols, "best.*")
    )
