"""Resampling of chart entries into time series, and differencing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lag,
    last_day,
    lit,
    sort_array,
    struct,
)

from hitcurve.functions.numeric import is_non_constant


@dataclass(frozen=True)
class Series:
    """Time series data with one ``value`` per ``keys`` and ``time``. Missing periods are skipped, not filled."""

    rows: DataFrame
    keys: tuple[str, ...] = ("scope", "series_key")
    time: str = "month_end"
    value: str = "mean_rank"

    @property
    def timeline(self) -> WindowSpec:
        """Window partitioned by the series keys and ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def as_arrays(self) -> DataFrame:
        """Return one row per series: time-ordered ``values``, count ``n``, ``mean`` and a ``varies`` flag."""
        points = sort_array(collect_list(struct(self.time, self.value)))
        return self.rows.groupBy(*self.keys).agg(
            points[self.value].alias("values"),
            count("*").cast("int").alias("n"),
            avg(self.value).alias("mean"),
            is_non_constant(self.value).alias("varies"),
        )


def monthly_mean_rank(chart_df: DataFrame) -> Series:
    """Compute the monthly mean rank overall, per continent and per artist in a single scan."""
    scopes = [lit("all").alias("chart"), "continent", "artist"]
    with_month_df = chart_df.withColumn("month_end", last_day("chart_date"))
    return Series(
        with_month_df.unpivot(
            ["month_end", "chart_rank"], scopes, "scope", "series_key"
        )
        .filter(col("series_key").isNotNull())
        .groupBy("scope", "series_key", "month_end")
        .agg(count("*").alias("chart_rows"), avg("chart_rank").alias("mean_rank"))
    )


def differences(series: Series) -> DataFrame:
    """Compute first differences to remove the trend. The first row of each series is dropped."""
    previous_time_col = f"previous_{series.time}"
    return series.rows.select(
        *series.keys,
        series.time,
        lag(series.time).over(series.timeline).alias(previous_time_col),
        (col(series.value) - lag(series.value).over(series.timeline)).alias(
            "difference"
        ),
    ).filter(col(previous_time_col).isNotNull())
