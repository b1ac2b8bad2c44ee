"""Artist-level chart performance features.

The chart can be heavily skewed towards a single artist, so every feature is aggregated first and joined back.
No window runs over an artist's unaggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    when,
)

from hitcurve.features.credits import deduplicate_credits
from hitcurve.features.rules import STANDARD_RULES, FeatureRules
from hitcurve.functions.ranks import is_hit
from hitcurve.operators.joins import join_lookup
from hitcurve.workspace import checkpoint

NAME_SEPARATOR = ", "
HIT_COUNT_COLUMNS = ("top50_rows", "top50_songs")


def _ranked_before_cutoff(max_rank: int, rules: FeatureRules) -> Column:
    return is_hit(max_rank) & (col("chart_date") < rules.cutoff)


def _drop_null_artists(chart: DataFrame) -> DataFrame:
    return chart.filter(col("artist").isNotNull())


def hit_counts(chart: DataFrame, rules: FeatureRules = STANDARD_RULES) -> DataFrame:
    """Count each artist's ``top50_rows`` (including duplicates) and distinct ``top50_songs`` before the cutoff."""
    return _aggregate_artist_hits(chart, rules).drop("is_star")


def _aggregate_artist_hits(chart: DataFrame, rules: FeatureRules) -> DataFrame:
    is_hit_before_cutoff = _ranked_before_cutoff(rules.hit_rank, rules)
    return (
        _drop_null_artists(chart)
        .groupBy("artist")
        .agg(
            count_if(is_hit_before_cutoff).alias("top50_rows"),
            count_distinct(when(is_hit_before_cutoff, col("song_id"))).alias(
                "top50_songs"
            ),
            bool_or(_ranked_before_cutoff(rules.star_rank, rules)).alias("is_star"),
        )
    )


def compute_artist_stats(
    chart: DataFrame,
    rules: FeatureRules = STANDARD_RULES,
    counts: Sequence[str] = HIT_COUNT_COLUMNS,
) -> DataFrame:
    """Compute each artist's ``superstar`` flag and the requested ``counts`` from :func:`hit_counts` in one scan.

    An ``artist`` value can list several names. It is flagged as a superstar if any of them reached the star rank
    before the cutoff as a standalone ``artist`` value.
    """
    artist_hits = checkpoint(
        _aggregate_artist_hits(chart, rules).select("artist", *counts, "is_star")
    )
    stars = artist_hits.filter("is_star").select(col("artist").alias("name"), "is_star")
    names = artist_hits.select(
        "artist", *counts, explode(split("artist", NAME_SEPARATOR)).alias("name")
    )
    return (
        join_lookup(names, stars, ["name"], is_star=False)
        .groupBy("artist")
        .agg(
            bool_or("is_star").alias("superstar"),
            *(F.max(name).alias(name) for name in counts)
        )
    )


def with_artist_stats(
    df: DataFrame,
    chart: DataFrame,
    rules: FeatureRules = STANDARD_RULES,
    counts: Sequence[str] = HIT_COUNT_COLUMNS,
) -> DataFrame:
    """Join :func:`compute_artist_stats` for ``chart`` onto ``df``. Missing artists default to false and zero counts."""
    return join_lookup(
        df,
        compute_artist_stats(chart, rules, counts),
        ["artist"],
        superstar=False,
        **dict.fromkeys(counts, 0)
    )


def with_line_up_points(df: DataFrame, chart: DataFrame) -> DataFrame:
    """Replace ``artists`` with ``line_up_points``, that exact line-up's mean points share in ``chart`` (default 0)."""
    line_ups = (
        chart.filter(col("artists").isNotNull())
        .groupBy("artists")
        .agg(avg("points_share").alias("line_up_points"))
    )
    return join_lookup(df, line_ups, ["artists"], line_up_points=0.0).drop("artists")


def song_artist_points(chart: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """Count each song's ``credits`` and sum their mean line-up points as ``artist_points``.

    Pass the chart's deduplicated ``credits``, if already available, to avoid a shuffle.
    """
    credits = deduplicate_credits(chart, "artists") if credits is None else credits
    line_ups = credits.groupBy("song_id", "artists").agg(count("*").alias("credits"))
    points = F.sum(col("credits") * col("line_up_points"))
    return (
        with_line_up_points(line_ups, chart)
        .groupBy("song_id")
        .agg(F.sum("credits").alias("credits"), points.alias("artist_points"))
    )


def compute_artist_stats_as_of(
    chart: DataFrame, rules: FeatureRules = STANDARD_RULES
) -> DataFrame:
    """Compute point-in-time stats per artist and chart date, using only earlier dates to avoid data leakage.

    The window runs over one row per artist and date, so its partition size is bounded by the number of dates.
    """
    artist_rows = _drop_null_artists(chart)
    row_events = artist_rows.select(
        "artist",
        "chart_date",
        is_hit(rules.hit_rank).alias("hit"),
        is_hit(rules.star_rank).alias("star"),
    )
    song_events = (
        artist_rows.filter(is_hit(rules.hit_rank))
        .groupBy("artist", "song_id")
        .agg(F.min("chart_date").alias("chart_date"))
        .select("artist", "chart_date", lit(True).alias("new_hit_song"))
    )
    daily_counts = (
        row_events.unionByName(song_events, allowMissingColumns=True)
        .groupBy("artist", "chart_date")
        .agg(
            *(count_if(event).alias(event) for event in ("hit", "star", "new_hit_song"))
        )
    )
    cumulative_window = (
        Window.partitionBy("artist")
        .orderBy("chart_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def count_prior_events(event: str) -> Column:
        return F.sum(event).over(cumulative_window) - col(event)

    return daily_counts.select(
        "artist",
        "chart_date",
        count_prior_events("hit").alias("top50_rows_before"),
        count_prior_events("new_hit_song").alias("top50_songs_before"),
        (count_prior_events("star") > 0).alias("top5_before"),
    )


def compute_artist_fame(chart: DataFrame) -> DataFrame:
    """Aggregate each artist's credit count, song count, best rank and points share over deduplicated credits."""
    return (
        deduplicate_credits(_drop_null_artists(chart), "chart_rank", "points_share")
        .groupBy("artist")
        .agg(
            count("*").alias("credits"),
            count_distinct("song_id").alias("songs"),
            F.min("chart_rank").alias("best_rank"),
            coalesce(F.sum("points_share"), lit(0.0)).alias("total_points"),
            avg("points_share").alias("mean_points"),
        )
    )
