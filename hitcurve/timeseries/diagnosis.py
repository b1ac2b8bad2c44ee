"""Aggregation of the detailed diagnostics into one summary row per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when


def summarize_diagnostics(
    keys: Sequence[str],
    acf: DataFrame,
    pacf: DataFrame,
    tests: DataFrame,
    parts: DataFrame,
) -> DataFrame:
    """Summarize autocorrelation, stationarity and seasonality for each series long enough to test and decompose.

    ``ar_order`` is the number of consecutive significant partial autocorrelations starting at lag 1.
    """
    keys, lag = list(keys), col("lag_no")
    acf_summary_df = acf.groupBy(keys).agg(
        F.max(when(lag == 1, col("acf"))).alias("acf_1"),
        count_if((lag >= 1) & (F.abs("acf") > col("band")))
        .cast("int")
        .alias("significant_lags"),
    )
    first_insignificant_lag = F.min(
        when(F.abs("pacf") > col("band"), None).otherwise(lag)
    )
    ar_order_df = pacf.groupBy(keys).agg(
        coalesce(first_insignificant_lag - 1, F.max(lag)).alias("ar_order")
    )
    stationarity_df = tests.select(
        *keys, (col("statistic") < col("critical_5")).alias("stationary")
    )
    seasonality_df = parts.groupBy(keys).agg(
        count("*").cast("int").alias("months"),
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
    )
    return (
        seasonality_df.join(acf_summary_df, keys)
        .join(ar_order_df, keys)
        .join(stationarity_df, keys)
        .select(
            *keys,
            "months",
            "acf_1",
            "significant_lags",
            "ar_order",
            "stationary",
            "seasonal_range"
        )
    )
