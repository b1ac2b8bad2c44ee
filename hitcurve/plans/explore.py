"""Jobs that write the source tables for the exploratory analysis figures."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from hitcurve.concurrency import run_concurrently
from hitcurve.explore import acoustics, longevity, profile, relations, titles
from hitcurve.plans.prepare import prepare_into
from hitcurve.sources.prepared import read_continents, read_prepared
from hitcurve.sources.schemas import NUMERIC_COLUMNS
from hitcurve.sources.tables import (
    chart_entries,
    read_chart,
    table_path,
    write_table,
    write_tables,
)
from hitcurve.timeseries import autocorrelation, diagnosis, seasonality, stationarity
from hitcurve.timeseries.series import Series, differences, monthly_mean_rank
from hitcurve.workspace import checkpoint, cleans_up, materialize, resolve_output_folder

_HEADLINE_CORRELATIONS = {
    "corr_danceability_valence": ("danceability", "valence"),
    "corr_acousticness_energy": ("acousticness", "energy"),
    "corr_lag_popularity": ("popularity_lag_1", "popularity"),
}


@cleans_up
def run_exploration(
    spark: SparkSession, chart_path: str, prepared_path: str, output: str
) -> DataFrame:
    """Write all exploratory analysis tables to ``output`` and return the headline metrics.

    Value frequencies, quarter and title summaries, top-50 spans and monthly series are computed once and reused by
    most of the tables.
    """
    chart_df = read_chart(spark, chart_path)
    prepared_df = read_prepared(spark, prepared_path)
    freq_df, quarterly_df, titles_df, spans_df, monthly_df = run_concurrently(
        spark,
        lambda: acoustics.band_frequencies(chart_df, NUMERIC_COLUMNS),
        lambda: checkpoint(acoustics.quarter_summary(chart_df)),
        lambda: materialize(titles.title_summary(chart_df), "titles"),
        lambda: checkpoint(longevity.top_band_spans(chart_df)),
        lambda: checkpoint(monthly_mean_rank(chart_df).rows),
    )
    builders = {
        "feature_correlation": lambda: relations.feature_correlation(
            prepared_df, read_continents(spark, prepared_path)
        ),
        "column_profile": partial(profile.column_profile, chart_df),
        "describe_numeric": partial(profile.summarize_counts, freq_df, NUMERIC_COLUMNS),
        "acoustic_box_stats": partial(acoustics.box_stats, freq_df),
        "acoustic_density_by_band": partial(acoustics.density_by_band, freq_df),
        "quarterly_band_trends": partial(acoustics.quarterly_band_trends, quarterly_df),
        "seasonal_acoustic_trends": partial(acoustics.seasonal_trends, quarterly_df),
        "scaled_quarterly_trends": partial(
            acoustics.scaled_quarterly_trends, quarterly_df
        ),
        "debut_points_distribution": partial(
            titles.debut_points_distribution, titles_df
        ),
        "debut_rank_histogram": partial(titles.debut_rank_histogram, titles_df),
        "debut_rank_summary": partial(titles.debut_rank_summary, titles_df),
        "last_and_peak_points_distribution": partial(
            titles.last_and_peak_points_distribution, titles_df
        ),
        "mean_rank_distribution": partial(titles.mean_rank_distribution, titles_df),
        "top_appearances": partial(titles.top_appearances, titles_df),
        "appearance_histogram": partial(titles.appearance_histogram, titles_df),
        "appearance_bins": partial(titles.appearance_bins, titles_df),
        "appearance_bins_by_year": partial(titles.appearance_bins_by_year, chart_df),
        "chart_length_in_year": partial(longevity.chart_length_in_year, chart_df),
        "top_band_length_by_year": partial(longevity.span_distribution, spans_df),
        "top_band_length_shares": partial(longevity.span_shares, spans_df),
        "longest_stay": partial(longevity.longest_stay, chart_df),
    }
    tables = write_tables(
        spark, output, builders | _series_table_builders(Series(monthly_df))
    )
    return write_table(
        _headline_metrics(chart_df, tables), f"{output}/headline_figures"
    )


def explore_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, write each figure's source table and return the headline metrics.

    The modelling table is written to ``prepared`` with gzip. Uncompressed, it would be larger than all other tables.
    """
    output = resolve_output_folder(spark, output)
    prepared_path = prepare_into(spark, data_dir, output, compression="gzip")
    return run_exploration(
        spark, table_path(data_dir, "chart_entries"), prepared_path, output
    )


def diagnose_rank_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all monthly mean-rank diagnostics and return one summary row per sufficiently long series."""
    output = resolve_output_folder(spark, output)
    series = Series(checkpoint(monthly_mean_rank(chart_entries(spark, data_dir)).rows))
    tables = write_tables(spark, output, _series_table_builders(series))
    summary_df = diagnosis.summarize_diagnostics(
        series.keys,
        acf=tables["rank_autocorrelation"],
        pacf=tables["rank_partial_autocorrelation"],
        tests=tables["rank_stationarity_test"],
        parts=tables["rank_seasonal_decomposition"],
    )
    return write_table(summary_df, f"{output}/rank_diagnosis")


def _series_table_builders(series: Series) -> dict[str, Callable[[], DataFrame]]:
    return {
        "monthly_mean_rank": lambda: series.rows,
        "monthly_rank_difference": partial(differences, series),
        "rank_autocorrelation": partial(autocorrelation.autocorrelation, series),
        "rank_partial_autocorrelation": partial(
            autocorrelation.partial_autocorrelation, series
        ),
        "rank_stationarity_test": partial(stationarity.dickey_fuller, series),
        "rank_seasonal_decomposition": partial(seasonality.decompose, series),
    }


def _headline_metrics(
    chart_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per metric. Each source is aggregated to exactly one row, so undefined metrics are null."""
    is_chart_lag_1 = (col("scope") == "chart") & (col("lag_no") == 1)
    correlations = (
        F.max(
            when((col("feature_a") == a) & (col("feature_b") == b), col("correlation"))
        ).alias(metric)
        for metric, (a, b) in _HEADLINE_CORRELATIONS.items()
    )
    debuts_df = tables["debut_rank_summary"]
    source_dfs = [
        chart_df.agg(
            count("*").alias("rows"), count_distinct("song_id").alias("songs")
        ),
        debuts_df.withColumnsRenamed(
            {name: f"debut_{name}" for name in debuts_df.columns if name != "titles"}
        ),
        tables["top_band_length_shares"]
        .filter(col("period") == "all")
        .drop("period", "spans"),
        tables["longest_stay"].agg(F.max("stay_days").alias("longest_stay_days")),
        tables["rank_autocorrelation"]
        .filter(is_chart_lag_1)
        .agg(F.max("acf").alias("rank_acf_1")),
        tables["feature_correlation"].agg(*correlations),
    ]
    metric_dfs = (
        source_df.unpivot(
            [],
            [col(name).cast("double") for name in source_df.columns],
            "figure",
            "value",
        )
        for source_df in source_dfs
    )
    return reduce(DataFrame.union, metric_dfs)
