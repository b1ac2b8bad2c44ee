"""Distributions of acoustic features and their trends over time.

Unless noted otherwise, statistics cover every chart row, so songs are weighted by their time on the chart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    struct,
    try_divide,
    when,
    year,
)

from hitcurve.functions.dates import quarter_start
from hitcurve.functions.numeric import min_max_scaled
from hitcurve.functions.ranks import is_hit, rank_band
from hitcurve.operators import quantiles
from hitcurve.operators.dedup import keep_first
from hitcurve.operators.density import kernel_density
from hitcurve.operators.distributions import (
    label_combinations,
    merge_counts,
    value_counts,
)
from hitcurve.operators.joins import join_lookup
from hitcurve.sources.schemas import ACOUSTIC_FEATURES
from hitcurve.workspace import checkpoint

# The calendar quarter that represents each season.
SEASON_QUARTERS = {"summer": 2, "winter": 4}


def acoustic_mean_aggs() -> list[Column]:
    """Return aggregate expressions for the mean of each acoustic feature, aliased to the feature name."""
    return [avg(feature).alias(feature) for feature in ACOUSTIC_FEATURES]


def with_rank_band(chart: DataFrame) -> DataFrame:
    """Add the rank ``band`` column and drop rows that fall outside every band."""
    return chart.withColumn("band", rank_band()).filter(col("band").isNotNull())


def band_frequencies(
    chart: DataFrame, columns: Sequence[str] = ACOUSTIC_FEATURES
) -> DataFrame:
    """Compute ``frequency`` per rank ``band``, ``feature`` and ``value``, checkpointed so callers share one scan."""
    return checkpoint(
        value_counts(
            chart.withColumn("band", rank_band()), columns, "feature", ["band"]
        )
    )


def box_stats(frequencies: DataFrame) -> DataFrame:
    """Compute each feature's quartiles, whiskers and outlier counts across all bands of :func:`band_frequencies`.

    Loudness is min-max scaled to [0, 1] so that it can be plotted on the same axis as the other features.
    """
    names = [
        "loudness_normalized" if name == "loudness" else name
        for name in ACOUSTIC_FEATURES
    ]
    scaled = _scale_frequencies(frequencies, ["loudness"]).replace(
        "loudness", "loudness_normalized", "feature"
    )
    stats = quantiles.box_stats(merge_counts(scaled, ["feature"]), ["feature"])
    return join_lookup(
        label_combinations(frequencies.sparkSession, feature=names),
        stats,
        ["feature"],
        outliers_low=0,
        outliers_high=0,
    )


def density_by_band(frequencies: DataFrame, points: int = 200) -> DataFrame:
    """Estimate the kernel density of min-max scaled values for each feature and band in :func:`band_frequencies`."""
    scaled = _scale_frequencies(frequencies, ACOUSTIC_FEATURES).filter(
        col("band").isNotNull()
    )
    return kernel_density(scaled, ["feature", "band"], points)


def quarter_summary(chart: DataFrame) -> DataFrame:
    """Compute the row count and each feature's mean, count, min and max per quarter and (nullable) rank ``band``.

    All trend queries can share this single scan. A query run on its own reads only the aggregates it needs.
    """
    agg_funcs = {"count": count, "low": F.min, "high": F.max}
    return chart.groupBy(
        quarter_start("chart_date").alias("quarter_start"), rank_band().alias("band")
    ).agg(
        count("*").alias("chart_rows"),
        *acoustic_mean_aggs(),
        *(
            agg(name).alias(f"{name}_{suffix}")
            for name in ACOUSTIC_FEATURES
            for suffix, agg in agg_funcs.items()
        ),
    )


def quarterly_band_trends(summary: DataFrame) -> DataFrame:
    """Return the mean of each feature per quarter and rank band from a :func:`quarter_summary`."""
    return summary.filter(col("band").isNotNull()).select(
        "quarter_start", "band", "chart_rows", *ACOUSTIC_FEATURES
    )


def seasonal_trends(
    summary: DataFrame, seasons: Mapping[str, int] = SEASON_QUARTERS
) -> DataFrame:
    """Return top-50 means per year and season from a :func:`quarter_summary`. ``seasons`` maps names to quarters."""
    season = coalesce(
        *(
            when(F.quarter("quarter_start") == quarter, name)
            for name, quarter in seasons.items()
        )
    )
    return summary.filter((col("band") == "top50") & season.isNotNull()).select(
        year("quarter_start").alias("chart_year"),
        season.alias("season"),
        "chart_rows",
        *ACOUSTIC_FEATURES,
    )


def scaled_quarterly_trends(summary: DataFrame) -> DataFrame:
    """Compute each feature's quarterly mean from a :func:`quarter_summary`, scaled by its global min and max.

    Scaling is linear, so it is applied to the quarterly means and the chart is scanned only once.
    """

    def merge_band_stats(name: str) -> Column:
        mean = try_divide(
            F.sum(col(name) * col(f"{name}_count")), F.sum(f"{name}_count")
        )
        return struct(
            F.min(f"{name}_low").alias("low"),
            mean.alias("mean"),
            F.max(f"{name}_high").alias("high"),
        )

    quarterly_stats = summary.groupBy("quarter_start").agg(
        F.sum("chart_rows").alias("chart_rows"),
        *(merge_band_stats(name).alias(name) for name in ACOUSTIC_FEATURES),
    )
    # An unpartitioned window is safe here because there are only four rows per year.
    global_window = Window.partitionBy()

    def scaled_mean(name: str) -> Column:
        low, mean, high = (col(name)[field] for field in ("low", "mean", "high"))
        clamped_mean = greatest(low, least(mean, high))
        return min_max_scaled(
            clamped_mean,
            F.min(low).over(global_window),
            F.max(high).over(global_window),
        )

    return quarterly_stats.withColumns(
        {name: scaled_mean(name) for name in ACOUSTIC_FEATURES}
    )


def compare_hit_acoustics(chart: DataFrame) -> DataFrame:
    """Compare each feature between songs that ever reached the top 50 and the rest, using one debut row per song."""
    songs = keep_first(
        chart.select(
            "song_id", "chart_date", "entry_id", "chart_rank", *ACOUSTIC_FEATURES
        ),
        ["song_id"],
        struct("chart_date", "entry_id"),
        when(bool_or(is_hit()), "hit").otherwise("other").alias("song_group"),
    )
    keys = ["feature", "song_group"]
    summaries = quantiles.describe(
        value_counts(songs, ACOUSTIC_FEATURES, "feature", ["song_group"]), keys
    )
    groups = label_combinations(
        chart.sparkSession, feature=ACOUSTIC_FEATURES, song_group=["hit", "other"]
    )
    return join_lookup(groups, summaries, keys, n=0).select(
        *keys, col("n").alias("songs"), "mean", "std", "median"
    )


def _scale_frequencies(frequencies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter ``frequencies`` to the acoustic features and min-max scale the values of those in ``features``."""
    acoustic_counts = frequencies.filter(col("feature").isin(*ACOUSTIC_FEATURES))
    value = col("value")
    bounds = acoustic_counts.groupBy("feature").agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    scaled = when(
        col("feature").isin(*features), min_max_scaled(value, col("low"), col("high"))
    )
    # The bounds have one row per feature, so they are small enough to broadcast.
    with_bounds = acoustic_counts.join(broadcast(bounds), "feature")
    return with_bounds.withColumn("value", scaled.otherwise(value)).drop("low", "high")
