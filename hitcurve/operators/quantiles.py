"""Exact order statistics from a table of value frequencies.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module range-partitions
the values and uses cumulative counts instead, so it scales to groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from hitcurve.operators.joins import join_lookup
from hitcurve.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_TOLERANCE = 1e-12


def ranked_values(freq_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the running totals required by :func:`quantile` to (``value``, ``frequency``) rows."""
    amounts = {"rows": col("frequency"), "sum": col("frequency") * col("value")}
    return with_running_totals(freq_df, group_cols, ["value"], amounts)


def quantile(probability: float) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile of a group of :func:`ranked_values`."""
    position = probability * (col("total_rows") - 1)
    lower = F.min(when(col("running_rows") > floor(position), col("value")))
    upper = F.min(when(col("running_rows") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def describe(freq_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute n, mean, sample std, min, max and interpolated quartiles per group of (``value``, ``frequency``) rows."""
    return _describe_ranked(ranked_values(freq_df, group_cols), group_cols)


def box_stats(
    freq_df: DataFrame, group_cols: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per group.

    Whiskers are the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    ranked_df = ranked_values(freq_df, group_cols)
    quartiles_df = _describe_ranked(ranked_df, group_cols).select(
        *group_cols, *QUARTILES
    )
    value = col("value")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_low_outlier = value < col("q1") - margin - FENCE_TOLERANCE
    is_high_outlier = value > col("q3") + margin + FENCE_TOLERANCE
    return (
        join_lookup(
            ranked_df.select(*group_cols, "value", "frequency"),
            quartiles_df,
            group_cols,
        )
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.min(when(~is_low_outlier & ~is_high_outlier, value)).alias("whisker_low"),
            F.max(when(~is_low_outlier & ~is_high_outlier, value)).alias(
                "whisker_high"
            ),
            F.sum(when(is_low_outlier, col("frequency")).otherwise(0)).alias(
                "outliers_low"
            ),
            F.sum(when(is_high_outlier, col("frequency")).otherwise(0)).alias(
                "outliers_high"
            ),
        )
    )


def _describe_ranked(ranked_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    n = F.sum("frequency")
    low = F.min("value")
    high = F.max("value")
    mean = col("total_sum") / col("total_rows")
    sum_of_squares = when(
        high > low, F.sum(col("frequency") * (col("value") - mean) ** 2)
    ).otherwise(0.0)
    return ranked_df.groupBy(*group_cols).agg(
        n.alias("n"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, n - 1)).alias("std"),
        low.alias("minimum"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        high.alias("maximum"),
    )
