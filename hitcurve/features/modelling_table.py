"""The modelling table: one row per title, song and day, with all features and next month's target."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from hitcurve.concurrency import run_concurrently
from hitcurve.features import artists, popularity
from hitcurve.features.credits import flag_first_daily_credits, build_song_days
from hitcurve.features.rules import STANDARD_RULES, TOP_TEN_RULES, FeatureRules
from hitcurve.features.sound import (
    encode_acoustic_features,
    split_by_songs,
    find_invalid_loudness_songs,
)
from hitcurve.features.timing import with_calendar_features
from hitcurve.operators.clustering import join_lookup_clustered, small_scan_partitions
from hitcurve.operators.joins import join_lookup
from hitcurve.operators.scaling import category_levels, one_hot
from hitcurve.sources.prepared import PREPARED_WITH_FLAGS
from hitcurve.sources.schemas import ACOUSTIC_FEATURES, CREDIT_KEY
from hitcurve.workspace import checkpoint, zstd_compression, materialize

_PASSTHROUGH_COLUMNS = (
    "chart_rank",
    "points_total",
    "continent",
    "release_date",
    *ACOUSTIC_FEATURES,
    "artists",
)

# The raw chart columns required for feature preparation.
SOURCE_COLUMNS = (
    "entry_id",
    *CREDIT_KEY,
    "title",
    *_PASSTHROUGH_COLUMNS,
    "points_share",
)


class PreparedTable(NamedTuple):
    """The modelling table and the category levels of its one-hot encoded ``continent_flags``."""

    rows: DataFrame
    continents: list[str]


def deduplicate_chart(chart: DataFrame, has_repeats: bool = True) -> DataFrame:
    """Keep each credit's first row and passthrough columns. ``leads_day`` flags the first per title, song and day."""
    return flag_first_daily_credits(
        chart, *_PASSTHROUGH_COLUMNS, has_repeats=has_repeats
    )


def prepare(
    chart: DataFrame, rules: FeatureRules = STANDARD_RULES, has_repeats: bool = True
) -> PreparedTable:
    """Build the modelling table from a chart. If credits are already unique, ``has_repeats=False`` skips a sort.

    The wide rows are deduplicated in one shuffle and materialized. Labels, lags and artist features are computed
    on one monthly aggregate of that table, then joined back in a single join.
    """
    with small_scan_partitions(chart.sparkSession), zstd_compression(
        chart.sparkSession
    ):
        credits = materialize(deduplicate_chart(chart, has_repeats), "credits")
    song_days = credits.filter("leads_day")

    def build_monthly_features() -> DataFrame:
        months = popularity.flag_popular(
            popularity.last_monthly_entries(song_days),
            popularity.popular_titles(song_days, rules),
        )
        months_with_stats, song_points = run_concurrently(
            chart.sparkSession,
            lambda: artists.with_artist_stats(months, chart, rules, ["top50_rows"]),
            lambda: materialize(
                artists.song_artist_points(chart, credits).drop("credits"),
                "song-points",
            ),
        )
        with zstd_compression(chart.sparkSession):
            return materialize(
                popularity.with_song_history(months_with_stats, song_points),
                "song-months",
            )

    monthly_features, encoded, continents, row_count = run_concurrently(
        chart.sparkSession,
        build_monthly_features,
        lambda: encode_acoustic_features(song_days),
        lambda: category_levels(song_days, "continent"),
        song_days.count,
    )
    joined = join_lookup_clustered(
        encoded, monthly_features, popularity.ARTIST_MONTH_KEY, row_count
    )
    features = with_calendar_features(joined).withColumns(
        {
            "top50_counts": col("top50_rows"),
            "continent_flags": array(*one_hot("continent", continents)).cast(
                "array<boolean>"
            ),
        }
    )
    return PreparedTable(features.select(*PREPARED_WITH_FLAGS.names), continents)


def prepare_targets(
    chart: DataFrame, rules: FeatureRules = STANDARD_RULES
) -> DataFrame:
    """Build only the modelling table columns needed for folds: ``entry_id``, ``chart_date`` and ``target``."""
    song_days = materialize(
        build_song_days(chart, "points_total").drop("artist", "credits"), "song-days"
    )
    labels = popularity.monthly_labels(
        checkpoint(popularity.aggregate_song_months(song_days)), rules
    )
    return popularity.with_labels(song_days, labels).select(
        "entry_id", "chart_date", "target"
    )


def song_month_popularity(
    chart: DataFrame, rules: FeatureRules = STANDARD_RULES
) -> DataFrame:
    """Compute popularity, lags and target per song and ``month``, as defined in the modelling table."""
    months = checkpoint(
        popularity.aggregate_song_months(
            flag_first_daily_credits(chart, "points_total").filter("leads_day")
        )
    )
    return popularity.month_lags(popularity.with_popularity(months, rules))


def prepare_by_month(
    chart: DataFrame, rules: FeatureRules = TOP_TEN_RULES
) -> DataFrame:
    """Build the stricter modelling table, in which popularity is evaluated separately for each month.

    Artist hits are counted as distinct songs rather than rows, and time since release is a feature.
    The latest month is excluded because its target isn't known yet.
    """
    days_with_stats = artists.with_artist_stats(
        build_song_days(chart, "points_total", "release_date"),
        chart,
        rules,
        ["top50_songs"],
    )
    song_days = materialize(days_with_stats.drop("artist", "credits"), "song-days")
    months = checkpoint(popularity.aggregate_song_months(song_days))
    days_with_known_target = song_days.filter(
        col("chart_date") < months.agg(F.max("month")).scalar()
    )
    labelled = popularity.with_labels(
        days_with_known_target, popularity.monthly_labels(months, rules, monthly=True)
    )
    return with_calendar_features(labelled).select(
        "entry_id",
        "title",
        "song_id",
        "chart_date",
        "superstar",
        "top50_songs",
        "popularity",
        "popularity_lag_1",
        "target",
        "time_gap_days",
    )


def prepare_days_ahead(chart: DataFrame) -> DataFrame:
    """Build the 30-day forecast table from :func:`prepare_by_month`, excluding songs with invalid loudness.

    Joins the acoustic features, points and continent from the full modelling table, and adds each song's top-50
    status exactly 30 days earlier and later as ``lag_30`` and ``target_30``.
    """
    _, valid_chart = split_by_songs(chart, find_invalid_loudness_songs(chart))
    strict_table, (full_table, _) = run_concurrently(
        chart.sparkSession,
        lambda: prepare_by_month(valid_chart),
        lambda: prepare(chart),
    )
    acoustic_columns = (
        name for name in full_table.columns if name.startswith(ACOUSTIC_FEATURES)
    )
    extra_features = full_table.select(
        "entry_id",
        *acoustic_columns,
        "points_total",
        "artist_points",
        "chart_epoch",
        "continent"
    )
    base_features = strict_table.drop("popularity_lag_1", "target").withColumn(
        "superstar", col("superstar").cast("int")
    )
    lagged = join_lookup(
        base_features,
        popularity.day_lags(full_table).drop("popularity"),
        ["song_id", "chart_date"],
    )
    return lagged.join(extra_features, "entry_id")
