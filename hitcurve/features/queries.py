"""Queries that run individual feature preparation steps on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.features import artists, popularity
from hitcurve.features.credits import build_song_days
from hitcurve.features.modelling_table import song_month_popularity
from hitcurve.features.timing import with_calendar_features
from hitcurve.functions.dates import month_label
from hitcurve.sources.tables import chart_entries
from hitcurve.workspace import materialize


def song_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the chart's credits and keep the first row per title, song and day."""
    song_days = build_song_days(
        chart_entries(spark, data_dir), "continent", "chart_rank", "points_total"
    )
    return song_days.select(
        "entry_id",
        "title",
        "song_id",
        "chart_date",
        "artist",
        "continent",
        "chart_rank",
        "points_total",
        "credits",
    )


def superstar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each chart row's artist reached the top five before the cutoff."""
    chart = chart_entries(spark, data_dir)
    return artists.with_artist_stats(chart, chart, counts=()).select(
        "entry_id", "artist", "superstar"
    )


def artist_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's top-50 rows and distinct top-50 songs before the cutoff."""
    return artists.hit_counts(chart_entries(spark, data_dir))


def song_artist_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each song by summing its artist line-up's mean points over its credits."""
    return artists.song_artist_points(chart_entries(spark, data_dir))


def artist_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time stats per artist and chart date, using only earlier dates."""
    return artists.compute_artist_stats_as_of(chart_entries(spark, data_dir))


def artist_fame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's total share of chart points."""
    return artists.compute_artist_fame(chart_entries(spark, data_dir))


def title_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each title as popular if it ever reached top-50 points."""
    return popularity.title_popularity(_daily_points(spark, data_dir))


def popularity_month_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity per song and month, with three monthly lags and next month's target."""
    lags = song_month_popularity(chart_entries(spark, data_dir))
    return lags.select(
        "song_id",
        month_label("month").alias("month_label"),
        "popularity",
        *popularity.MONTH_OFFSETS
    )


def popularity_day_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-50 status per song and day, with its 30-day lag and lead."""
    return popularity.day_lags(_daily_points(spark, data_dir))


def popularity_row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three row-based popularity lags per song-day row, each limited to its lookback window."""
    song_days = materialize(_daily_points(spark, data_dir), "song-days")
    return popularity.row_lags(popularity.with_popularity(song_days))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar features and time since release for each chart row."""
    dates = chart_entries(spark, data_dir).select(
        "entry_id", "chart_date", "release_date"
    )
    return with_calendar_features(dates).drop("chart_date", "release_date")


def _daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_song_days(chart_entries(spark, data_dir), "points_total").drop(
        "artist", "credits"
    )
