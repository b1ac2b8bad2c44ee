"""Means and variances that are computed per block of rows and then pooled, so overlapping sets share one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop, when


def moments(column: Column | str) -> list[Column]:
    """Return aggregates over non-null values: ``n``, ``mean``, population ``variance``, ``low`` and ``high``."""
    return [
        count(column).alias("n"),
        avg(column).alias("mean"),
        var_pop(column).alias("variance"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
    ]


def pool_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge per-block :func:`moments` into ``n``, ``mean`` and ``variance`` per group. Assumes few blocks per group.

    A constant group yields its exact value as the mean and a variance of exactly 0.
    """
    n = col("n")
    mean = col("mean")
    group_window = Window.partitionBy(*group_cols)
    is_constant = F.max("high") == F.min("low")
    combined_variance = F.sum(
        n * (col("variance") + (mean - col("pooled_mean")) ** 2)
    ) / F.sum(n)
    return (
        moments_df.filter(n > 0)
        .withColumn(
            "pooled_mean",
            F.sum(n * mean).over(group_window) / F.sum(n).over(group_window),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n"),
            when(is_constant, F.min("low"))
            .otherwise(F.max("pooled_mean"))
            .alias("mean"),
            when(is_constant, 0.0).otherwise(combined_variance).alias("variance"),
        )
    )
