"""Gaussian kernel density estimates on a regular grid."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from hitcurve.functions.numeric import zero_below
from hitcurve.operators.joins import join_lookup, join_on_keys
from hitcurve.workspace import checkpoint

MIN_DENSITY = 1e-12

# At 14 bandwidths the kernel is 3e-43, far below the rounding error of the smallest density reported.
_KERNEL_RADIUS = 14


def kernel_density(
    freq_df: DataFrame,
    group_cols: Sequence[str],
    num_points: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Estimate ``density`` at ``num_points`` evenly spaced grid points per group of (``value``, ``frequency``) rows.

    The bandwidth follows Scott's rule, and the grid extends ``cut`` bandwidths past the minimum and maximum. Each
    distinct value contributes to the grid points within the kernel radius, and contributions are partially aggregated
    before the shuffle. Groups with fewer than two distinct values produce no rows.
    """
    freq_df = checkpoint(freq_df)
    grids_df = checkpoint(_build_grids(freq_df, group_cols, num_points, cut))
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")
    grid_value = start + col("point_no") * step

    first_point = greatest(
        floor((col("value") - _KERNEL_RADIUS * bandwidth - start) / step), lit(0)
    )
    last_point = least(
        ceil((col("value") + _KERNEL_RADIUS * bandwidth - start) / step),
        lit(num_points - 1),
    )
    distance = (grid_value - col("value")) / bandwidth
    masses_df = (
        join_on_keys(freq_df, grids_df, group_cols, "inner")
        .withColumn(
            "point_no",
            explode(sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(col("frequency") * exp(-distance * distance / 2)).alias("mass"))
    )

    grid_points_df = grids_df.withColumn(
        "point_no", explode(sequence(lit(0), lit(num_points - 1)))
    )
    density = col("mass") / (col("n") * bandwidth * math.sqrt(2 * math.pi))
    return join_lookup(
        grid_points_df, masses_df, [*group_cols, "point_no"], mass=0.0
    ).select(
        *group_cols,
        "point_no",
        grid_value.alias("grid_value"),
        zero_below(density, MIN_DENSITY).alias("density")
    )


def _build_grids(
    freq_df: DataFrame, group_cols: Sequence[str], num_points: int, cut: float
) -> DataFrame:
    value = col("value")
    frequency = col("frequency")
    n = F.sum(frequency)
    low = F.min(value)
    high = F.max(value)
    means_df = freq_df.groupBy(*group_cols).agg(
        (F.sum(frequency * value) / n).alias("mean")
    )
    bandwidth = sqrt(
        try_divide(F.sum(frequency * (value - col("mean")) ** 2), n - 1)
    ) * F.pow(n, -0.2)
    return (
        join_lookup(freq_df, means_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            bandwidth.alias("bandwidth"),
            (low - cut * bandwidth).alias("start"),
            when(
                high > low, (high - low + 2 * cut * bandwidth) / (num_points - 1)
            ).alias("step"),
        )
        .filter(col("step").isNotNull())
    )
