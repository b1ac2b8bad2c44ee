"""Individual exploratory analysis queries over the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.explore import acoustics, longevity, profile, retention, sketches, titles
from hitcurve.features.modelling_table import prepare
from hitcurve.functions.ranks import is_hit
from hitcurve.sources.schemas import NUMERIC_COLUMNS
from hitcurve.sources.tables import chart_entries


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart column's data type and its non-null and null counts."""
    return profile.column_profile(chart_entries(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric chart column."""
    return profile.numeric_summary(chart_entries(spark, data_dir), NUMERIC_COLUMNS)


def acoustic_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each acoustic feature."""
    return acoustics.box_stats(
        acoustics.band_frequencies(chart_entries(spark, data_dir))
    )


def acoustic_density_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of each acoustic feature, inside and outside the top 50."""
    return acoustics.density_by_band(
        acoustics.band_frequencies(chart_entries(spark, data_dir))
    )


def quarterly_band_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly mean of each acoustic feature, inside and outside the top 50."""
    return acoustics.quarterly_band_trends(
        acoustics.quarter_summary(chart_entries(spark, data_dir))
    )


def seasonal_acoustic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 50's acoustic feature means for each year's summer and winter."""
    return acoustics.seasonal_trends(
        acoustics.quarter_summary(chart_entries(spark, data_dir).filter(is_hit()))
    )


def scaled_quarterly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly mean of each acoustic feature, min-max scaled to [0, 1]."""
    return acoustics.scaled_quarterly_trends(
        acoustics.quarter_summary(chart_entries(spark, data_dir))
    )


def hit_acoustic_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare acoustic features between songs that reached the top 50 and songs that never did."""
    return acoustics.compare_hit_acoustics(chart_entries(spark, data_dir))


def debut_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of titles' points on their first chart day."""
    return titles.debut_points_distribution(_load_title_summary(spark, data_dir))


def debut_rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of titles' debut ranks."""
    return titles.debut_rank_histogram(_load_title_summary(spark, data_dir))


def debut_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize debut ranks, including how often titles debut in the top 50 and at number one."""
    return titles.debut_rank_summary(_load_title_summary(spark, data_dir))


def last_and_peak_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of titles' points on their latest chart day and at their peak."""
    return titles.last_and_peak_points_distribution(
        _load_title_summary(spark, data_dir)
    )


def mean_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of titles' mean rank."""
    return titles.mean_rank_distribution(_load_title_summary(spark, data_dir))


def top_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 titles with the most chart appearances."""
    return titles.top_appearances(_load_title_summary(spark, data_dir))


def appearance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of chart appearances per title, with a bin width of one."""
    return titles.appearance_histogram(_load_title_summary(spark, data_dir))


def appearance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles in coarse appearance bins, and low-frequency titles by exact appearance count."""
    return titles.appearance_bins(_load_title_summary(spark, data_dir))


def appearance_bins_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each year's titles by number of appearances, with a bin width of ten."""
    return titles.appearance_bins_by_year(chart_entries(spark, data_dir))


def chart_length_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of songs' time on the chart within 2022."""
    return longevity.chart_length_in_year(chart_entries(spark, data_dir))


def top_band_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of songs' time in the top 50 for each year from 2017 to 2022."""
    return longevity.span_distribution(
        longevity.top_band_spans(chart_entries(spark, data_dir))
    )


def top_band_length_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of very short and very long top-50 stays, per year and overall."""
    return longevity.span_shares(
        longevity.top_band_spans(chart_entries(spark, data_dir))
    )


def longest_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs with the longest time between their first and last chart day."""
    return longevity.longest_stay(chart_entries(spark, data_dir))


def song_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each song's debut, peak, last chart date, length of stay and mean rank."""
    return longevity.song_lifecycle(chart_entries(spark, data_dir))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's runs of consecutive chart days, with the gap in days before each re-entry."""
    return retention.chart_runs(chart_entries(spark, data_dir))


def song_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves by debut rank band, treating songs that still chart as censored."""
    return retention.survival_curve(chart_entries(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric chart column."""
    return sketches.approx_quartiles(chart_entries(spark, data_dir), NUMERIC_COLUMNS)


def approx_chart_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct songs, titles and artists per month, per year and overall."""
    return sketches.approx_distinct_counts(chart_entries(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent titles and artists on the chart, with estimated counts."""
    return sketches.approx_frequent_items(chart_entries(spark, data_dir))


def _load_title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_summary(chart_entries(spark, data_dir))
