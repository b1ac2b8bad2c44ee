"""Popularity labels, their lags and the next-period target.

The functions take deduplicated song-day rows, or their much smaller summary from :func:`aggregate_song_months`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    last_day,
    lit,
    max_by,
    struct,
    trunc,
    unix_date,
    when,
)

from hitcurve.features.rules import STANDARD_RULES, FeatureRules
from hitcurve.functions.dates import month_index
from hitcurve.functions.ranks import popularity_label
from hitcurve.operators.joins import join_lookup
from hitcurve.operators.lags import with_period_offsets, with_previous_rows

# Each label's offset in calendar months: negative for lags, positive for leads.
MONTH_OFFSETS = {
    "popularity_lag_1": -1,
    "popularity_lag_2": -2,
    "popularity_lag_3": -3,
    "target": 1,
}
SONG_MONTH_KEY = ("song_id", "month", "title")
ARTIST_MONTH_KEY = (*SONG_MONTH_KEY, "artist")


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the chart date's month."""
    return rows.withColumn("month", trunc("chart_date", "month"))


def aggregate_song_months(song_days: DataFrame) -> DataFrame:
    """Return the maximum points and last entry ID per song, month and title."""
    return (
        with_month(song_days)
        .groupBy(*SONG_MONTH_KEY)
        .agg(
            F.max("points_total").alias("points_total"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )


def distinct_artist_months(song_days: DataFrame) -> DataFrame:
    """Return distinct song, month, title and artist keys. Features at this grain need one join back to daily rows."""
    return with_month(song_days).select(*ARTIST_MONTH_KEY).distinct()


def last_monthly_entries(song_days: DataFrame) -> DataFrame:
    """Return the ``last_entry_id`` for each key in :func:`distinct_artist_months`."""
    return (
        with_month(song_days)
        .groupBy(*ARTIST_MONTH_KEY)
        .agg(F.max("entry_id").alias("last_entry_id"))
    )


def title_popularity(
    song_days: DataFrame, rules: FeatureRules = STANDARD_RULES
) -> DataFrame:
    """Compute each title's maximum points, popularity label, and counts of charted and popular months."""
    months = (
        with_month(song_days.filter(col("title").isNotNull()))
        .groupBy("title", "month")
        .agg(F.max("points_total").alias("points"))
    )
    return months.groupBy("title").agg(
        F.max("points").alias("max_points"),
        popularity_label(F.max("points"), rules.popular_points).alias("popularity"),
        count("*").alias("months_charted"),
        F.sum(popularity_label(col("points"), rules.popular_points)).alias(
            "months_popular"
        ),
    )


def popular_titles(
    rows: DataFrame, rules: FeatureRules = STANDARD_RULES, monthly: bool = False
) -> DataFrame:
    """Return the distinct titles, or title-month pairs if ``monthly``, that ever reached top-50 points."""
    popular_rows = rows.filter(
        col("title").isNotNull() & (col("points_total") >= rules.popular_points)
    )
    return popular_rows.select("title", *(["month"] if monthly else [])).distinct()


def with_popularity(
    rows: DataFrame, rules: FeatureRules = STANDARD_RULES, monthly: bool = False
) -> DataFrame:
    """Add ``popularity``: 1 for rows matching :func:`popular_titles`, 0 for all others, including null titles."""
    return flag_popular(rows, popular_titles(rows, rules, monthly))


def flag_popular(rows: DataFrame, popular_keys: DataFrame) -> DataFrame:
    """Add ``popularity`` like :func:`with_popularity`, using :func:`popular_titles` computed from other rows."""
    return join_lookup(
        rows,
        popular_keys.withColumn("popularity", lit(1)),
        popular_keys.columns,
        popularity=0,
    )


def month_lags(labelled_months: DataFrame) -> DataFrame:
    """Compute popularity per song and month, with three monthly lags and next month's value as ``target``.

    If a song charts under several titles in a month, the label of its last entry is used.
    """
    months = labelled_months.groupBy("song_id", "month").agg(
        max_by("popularity", "last_entry_id").alias("popularity")
    )
    return with_period_offsets(
        months, "song_id", month_index("month"), "popularity", MONTH_OFFSETS
    )


def with_song_history(
    labelled_months: DataFrame, song_features: DataFrame
) -> DataFrame:
    """Add ``song_features`` and the lags and target of :func:`month_lags` to labelled :func:`last_monthly_entries`.

    The join and window share one shuffle by song, with a row per month for each of its few titles and lead artists.
    """
    # A struct join key is never null, so an equi-join also matches null song IDs and the window can reuse its shuffle.
    months, songs = (
        df.withColumn("song_id", struct("song_id"))
        for df in (labelled_months, song_features)
    )
    joined = months.join(songs, "song_id", "left")
    period = month_index("month")
    lagged = with_period_offsets(
        joined, "song_id", period, "popularity", MONTH_OFFSETS, last_by="last_entry_id"
    )
    return lagged.withColumn("song_id", col("song_id.song_id")).drop("last_entry_id")


def monthly_labels(
    months: DataFrame, rules: FeatureRules = STANDARD_RULES, monthly: bool = False
) -> DataFrame:
    """Compute the title's popularity and the song's lags and target for each row of :func:`aggregate_song_months`."""
    labelled = with_popularity(months, rules, monthly)
    lags = month_lags(labelled).drop("popularity")
    return join_lookup(
        labelled.select(*SONG_MONTH_KEY, "popularity"), lags, ["song_id", "month"]
    )


def with_labels(song_days: DataFrame, labels: DataFrame) -> DataFrame:
    """Join :func:`monthly_labels` back onto the source song-day rows."""
    return with_month_labels(with_month(song_days), labels)


def with_month_labels(months: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels like :func:`with_labels`, onto rows that already have a ``month`` column."""
    return join_lookup(months, labels, SONG_MONTH_KEY)


def day_lags(
    song_days: DataFrame, rules: FeatureRules = STANDARD_RULES, days: int = 30
) -> DataFrame:
    """Compute the top-50 label per song and day, with its values exactly ``days`` earlier and later."""
    daily = song_days.groupBy("song_id", "chart_date").agg(
        popularity_label(F.max("points_total"), rules.popular_points).alias(
            "popularity"
        )
    )
    offsets = {f"lag_{days}": -days, f"target_{days}": days}
    return with_period_offsets(
        daily, "song_id", unix_date("chart_date"), "popularity", offsets
    )


def row_lags(
    labelled_days: DataFrame, num_lags: int = 3, window_days: int = 30
) -> DataFrame:
    """Compute row-based popularity lags from each song's previous ``num_lags`` rows.

    Lag k is 0 unless its row falls in the k-th interval of ``window_days`` days before the current row's month end.
    """
    lagged = with_previous_rows(
        labelled_days.select("entry_id", "song_id", "chart_date", "popularity"),
        "song_id",
        ["chart_date", "entry_id"],
        struct("chart_date", "popularity"),
        num_lags,
    )
    month_end = last_day("chart_date")

    def build_row_lag(offset: int) -> Column:
        previous_row = col(f"previous_{offset}")
        age_days = datediff(month_end, previous_row["chart_date"])
        in_window = age_days.between(window_days * (offset - 1), window_days * offset)
        return (
            when(in_window, previous_row["popularity"])
            .otherwise(0)
            .alias(f"row_lag_{offset}")
        )

    return lagged.select(
        "entry_id",
        "song_id",
        "chart_date",
        month_end.alias("month_end"),
        *map(build_row_lag, range(1, num_lags + 1)),
    )
