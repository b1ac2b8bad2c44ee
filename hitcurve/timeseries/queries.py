"""Diagnostic queries on the monthly mean-rank series, built from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.sources.tables import chart_entries
from hitcurve.timeseries import autocorrelation, seasonality, series, stationarity


def monthly_mean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean rank overall, per continent and per artist."""
    return _rank_series(spark, data_dir).rows


def monthly_rank_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' first differences between consecutive charted months."""
    return series.differences(_rank_series(spark, data_dir))


def rank_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' autocorrelation up to lag 40, with its confidence band."""
    return autocorrelation.autocorrelation(_rank_series(spark, data_dir))


def rank_partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' partial autocorrelation, which indicates the AR order a model needs."""
    return autocorrelation.partial_autocorrelation(_rank_series(spark, data_dir))


def rank_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on each series with at least 24 months."""
    return stationarity.dickey_fuller(_rank_series(spark, data_dir))


def rank_difference_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF test on each series' first differences to check whether differencing once makes it stationary."""
    differences_df = series.differences(_rank_series(spark, data_dir))
    return stationarity.dickey_fuller(
        series.Series(differences_df, value="difference"), stationarity.MIN_PERIODS - 1
    )


def rank_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series with at least 24 months into trend, yearly seasonality and residual."""
    return seasonality.decompose(_rank_series(spark, data_dir))


def rank_ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series and forecast its next value."""
    return autocorrelation.ar1_forecast(_rank_series(spark, data_dir))


def _rank_series(spark: SparkSession, data_dir: str) -> series.Series:
    return series.monthly_mean_rank(chart_entries(spark, data_dir))
