"""Streaming jobs that maintain chart summaries by month, title and artist, as well as monthly labels.

Each is a streaming aggregation, so it partially aggregates rows in each task before the shuffle, and touches only the
state of the keys in the current batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    inline,
    last_day,
    struct,
    trunc,
    when,
)

from hitcurve.explore.acoustics import acoustic_mean_aggs, with_rank_band
from hitcurve.explore.titles import title_summary
from hitcurve.functions.dates import month_index, month_label
from hitcurve.functions.ranks import STAR_RANK, is_hit, popularity_label
from hitcurve.operators.lags import with_period_offsets
from hitcurve.sources.keyed_table import hash_partitioning
from hitcurve.streaming.jobs import StreamJob, upsert_job


def monthly_band_trends(entries: DataFrame, output: str) -> StreamJob:
    """Maintain ``monthly_band_trends``: the means of rank and acoustic features per month and rank band."""
    trends = (
        with_rank_band(entries)
        .groupBy(last_day("chart_date").alias("month_end"), "band")
        .agg(
            count("*").alias("chart_rows"),
            avg("chart_rank").alias("mean_rank"),
            *acoustic_mean_aggs(),
        )
    )
    return upsert_job(
        trends,
        f"{output}/monthly_band_trends",
        ["month_end", "band"],
        "year(month_end)",
    )


def title_lifecycle(entries: DataFrame, output: str) -> StreamJob:
    """Maintain ``title_lifecycle``: each title's debut, latest and peak points, and appearance count."""
    title_stats = title_summary(entries).select(
        "title",
        "first_date",
        "last_date",
        datediff("last_date", "first_date").alias("stay_days"),
        "debut_rank",
        "last_points",
        "peak_points",
        "appearances",
    )
    return upsert_job(
        title_stats, f"{output}/title_lifecycle", ["title"], hash_partitioning("title")
    )


def artist_standing(entries: DataFrame, output: str) -> StreamJob:
    """Maintain ``artist_standing``: each artist's top-50 row and song counts, first top-five date and mean points.

    Hits are deduplicated by artist and song in the state store, so the distinct song count is exact.
    """
    artist_entries = entries.filter(col("artist").isNotNull())
    distinct_hits = (
        artist_entries.filter(is_hit()).select("artist", "song_id").dropDuplicates()
    )
    artist_stats = (
        artist_entries.select("artist", "chart_rank", "chart_date", "points_share")
        .unionByName(distinct_hits, allowMissingColumns=True)
        .groupBy("artist")
        .agg(
            count("chart_rank").alias("chart_rows"),
            count_if(is_hit()).alias("top50_rows"),
            count("song_id").alias("top50_songs"),
            F.min(when(is_hit(STAR_RANK), col("chart_date"))).alias("top5_since"),
            avg("points_share").alias("mean_points"),
        )
    )
    return upsert_job(
        artist_stats,
        f"{output}/artist_standing",
        ["artist"],
        hash_partitioning("artist"),
    )


def monthly_labels(entries: DataFrame, output: str) -> StreamJob:
    """Maintain ``monthly_labels``: the current, previous and next month's popularity per song and month.

    A late row can affect its own month and both adjacent months, so each song's state holds all its months and is
    bounded by the number of calendar months. Each batch rewrites every month of the songs it contains.
    """
    observation = struct(
        trunc("chart_date", "month").alias("month"),
        popularity_label(col("points_total")).alias("hit"),
    )
    song_history = entries.groupBy("song_id").agg(
        collect_set(observation).alias("seen")
    )

    def build_labels(batch_df: DataFrame) -> DataFrame:
        song_months = batch_df.select("song_id", inline("seen")).groupBy(
            "song_id", "month"
        )
        song_months = song_months.agg(F.max("hit").alias("popularity"))
        offsets = {"popularity_lag_1": -1, "target": 1}
        lagged = with_period_offsets(
            song_months, "song_id", month_index("month"), "popularity", offsets
        )
        return lagged.select(
            "song_id", month_label("month").alias("month_label"), "popularity", *offsets
        )

    return upsert_job(
        song_history,
        f"{output}/monthly_labels",
        ["song_id", "month_label"],
        hash_partitioning("song_id"),
        build_labels,
    )
