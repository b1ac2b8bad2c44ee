"""ROC curves and the area under them (AUC).

Examples have a boolean ``actual`` label and a ``score``. They are aggregated by distinct score before sorting,
so tied scores collapse to one row, and running totals are computed over range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    inline_outer,
    lit,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from hitcurve.functions.numeric import array_literal
from hitcurve.operators.ordering import with_running_totals


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives`` among examples with a non-null score."""
    actual = col("actual")
    has_score = col("score").isNotNull()
    return [
        count_if(has_score & actual).alias("positives"),
        count_if(has_score & ~actual).alias("negatives"),
    ]


def counts_by_threshold(
    examples: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts and ``extra_aggs`` per group and score, with running counts in descending score order."""
    counts = examples.groupBy(*group_cols, "score").agg(
        *class_count_aggs(), *extra_aggs
    )
    increments = {
        "points": lit(1),
        "positives": col("positives"),
        "negatives": col("negatives"),
    }
    return with_running_totals(counts, group_cols, [desc("score")], increments)


def area_under_curve() -> Column:
    """Return an aggregate expression for the AUC over :func:`counts_by_threshold`. Tied pairs count as half."""
    concordant_pairs = F.sum(
        col("negatives") * (col("running_positives") - col("positives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_curve(examples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ROC curve: true and false positive counts and rates at every distinct score."""
    valid_examples = examples.filter(
        col("actual").isNotNull() & col("score").isNotNull()
    )
    return counts_by_threshold(valid_examples, group_cols).select(
        *group_cols,
        col("running_points").alias("point_no"),
        col("score").alias("threshold"),
        col("running_positives").alias("tp"),
        col("running_negatives").alias("fp"),
        try_divide("running_positives", "total_positives").alias("tpr"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def approximate_auc(
    examples: DataFrame, group_cols: Sequence[str], error: float = 0.005
) -> DataFrame:
    """Compute exact class counts and estimate ``auc`` to within ``error`` per group, without sorting the examples.

    Each class is approximated by k evenly spaced quantiles of its scores, which adapt to ties and dense regions.
    This shifts its CDF by at most 1 / 2k plus the sketch's rank error, and the AUC by no more than that.
    """
    num_quantiles = round(2 / error)
    midpoints = array_literal(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )

    def class_quantiles(actual: bool) -> Column:
        scores = percentile_approx(
            when(col("actual") == actual, col("score")), midpoints, round(10 / error)
        )
        return transform(
            scores,
            lambda score: struct(score.alias("score"), lit(actual).alias("actual")),
        )

    score_window = Window.partitionBy(*group_cols).orderBy(desc("score"))
    return (
        examples.groupBy(*group_cols)
        .agg(
            struct(*class_count_aggs()).alias("exact"),
            concat(class_quantiles(True), class_quantiles(False)).alias("points"),
        )
        .select(*group_cols, "exact", inline_outer("points"))
        .groupBy(*group_cols, "exact", "score")
        .agg(*class_count_aggs())
        .withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*group_cols, "exact")
        .agg(area_under_curve().alias("auc"))
        .select(*group_cols, "exact.*", "auc")
    )
