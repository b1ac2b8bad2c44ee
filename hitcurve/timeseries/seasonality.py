"""Additive decomposition into trend, seasonal and residual components."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, row_number, when

from hitcurve.timeseries.series import Series


def decompose(series: Series, period: int = 12) -> DataFrame:
    """Decompose each series with at least two full periods into ``trend``, ``seasonal`` and ``residual`` columns.

    The trend is a centred moving average over one period, so it is null for half a period at both ends.
    Seasonal effects sum to 0 over one period. All windows share a single shuffle on the series keys.
    """
    value = col(series.value)
    half_period = period // 2
    series_window = Window.partitionBy(*series.keys)
    phase_window = Window.partitionBy(*series.keys, "phase")

    # An even period has no centre row, so the average spans period + 1 values and gives each endpoint half weight.
    endpoint_sum = lag(value, half_period).over(series.timeline) + lead(
        value, half_period
    ).over(series.timeline)
    inner_sum = F.sum(value).over(
        series.timeline.rowsBetween(1 - half_period, half_period - 1)
    )
    trend = (inner_sum + endpoint_sum * (1.0 if period % 2 else 0.5)) / period
    mean_effect = avg(when(col("place") < period, col("effect"))).over(series_window)
    return (
        series.rows.withColumns(
            {
                "n": count("*").over(series_window),
                "place": row_number().over(series.timeline) - 1,
                "trend": trend,
            }
        )
        .filter(col("n") >= 2 * period)
        .withColumn("phase", col("place") % period)
        .withColumn("effect", avg(value - col("trend")).over(phase_window))
        .withColumn("seasonal", col("effect") - mean_effect)
        .withColumn("residual", value - col("trend") - col("seasonal"))
        .select(
            *series.keys, series.time, series.value, "trend", "seasonal", "residual"
        )
    )
