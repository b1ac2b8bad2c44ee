"""Chart longevity metrics. A song's stay runs from its first to its last chart date, including any gaps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from hitcurve.functions.dates import span_weeks
from hitcurve.functions.numeric import percent_if
from hitcurve.functions.ranks import HIT_RANK, is_hit
from hitcurve.operators.dedup import rows_at_maximum
from hitcurve.operators.distributions import aggregate_with_total, value_shares

# The first and last year that the chart covers completely.
FULL_YEARS = (2017, 2022)


def chart_length_in_year(chart: DataFrame, year: int = FULL_YEARS[-1]) -> DataFrame:
    """Count songs by length of stay, clipped to ``year``. Stays that overlap it by only one day are excluded."""
    start_date = greatest(F.min("chart_date"), lit(date(year, 1, 1)))
    end_date = least(F.max("chart_date"), lit(date(year, 12, 31)))
    lengths = chart.groupBy("song_id").agg(
        datediff(end_date, start_date).alias("length_days")
    )
    return value_shares(
        lengths.filter(col("length_days") > 0), "length_days", "songs"
    ).select(
        "length_days",
        span_weeks(col("length_days")).alias("length_weeks"),
        "songs",
        "share",
    )


def top_band_spans(
    chart: DataFrame, years: tuple[int, int] = FULL_YEARS, max_rank: int = HIT_RANK
) -> DataFrame:
    """Compute the days between each song's first and last top-band date per year, over the inclusive ``years`` range."""
    in_year_range = col("chart_date").between(
        date(years[0], 1, 1), date(years[1], 12, 31)
    )
    return (
        chart.filter(is_hit(max_rank) & in_year_range)
        .groupBy(F.year("chart_date").alias("chart_year"), "song_id")
        .agg(datediff(F.max("chart_date"), F.min("chart_date")).alias("span_days"))
    )


def span_distribution(spans: DataFrame) -> DataFrame:
    """Compute the distribution of :func:`top_band_spans` lengths for each year."""
    weeks = span_weeks(col("span_days"), inclusive=True)
    return value_shares(spans, "span_days", "songs", ["chart_year"]).select(
        "chart_year", "span_days", weeks.alias("length_weeks"), "songs", "share"
    )


def span_shares(spans: DataFrame, long_weeks: int = 48) -> DataFrame:
    """Compute the yearly and overall percentages of :func:`top_band_spans` lasting one week and over ``long_weeks``."""
    weeks = span_weeks(col("span_days"), inclusive=True)
    return aggregate_with_total(
        spans,
        col("chart_year"),
        count("*").alias("spans"),
        percent_if(weeks == 1).alias("one_week_percent"),
        percent_if(weeks > long_weeks).alias(f"over_{long_weeks}_weeks_percent"),
    )


def longest_stay(chart: DataFrame) -> DataFrame:
    """Return the ``(title, artists)`` pair with the longest stay, including ties."""
    stays = (
        chart.filter(col("title").isNotNull() & col("artists").isNotNull())
        .groupBy("title", "artists")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
        )
        .withColumn("stay_days", datediff("last_date", "first_date"))
    )
    return rows_at_maximum(stays, "stay_days")


def song_lifecycle(chart: DataFrame) -> DataFrame:
    """Summarize each song's debut, peak, last chart date, length of stay and mean rank."""
    daily_stats = chart.groupBy("song_id", "chart_date").agg(
        min_by(struct("title", "chart_rank"), "entry_id").alias("first_row"),
        F.min("chart_rank").alias("chart_rank"),
        F.sum("chart_rank").alias("rank_sum"),
        count("*").alias("rows"),
    )
    debut = min_by("first_row", "chart_date")
    peak = F.min(struct("chart_rank", "chart_date"))
    return daily_stats.groupBy("song_id").agg(
        debut["title"].alias("title"),
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        datediff(F.max("chart_date"), F.min("chart_date")).alias("stay_days"),
        debut["chart_rank"].alias("debut_rank"),
        max_by("first_row.chart_rank", "chart_date").alias("last_rank"),
        peak["chart_rank"].alias("peak_rank"),
        peak["chart_date"].alias("peak_date"),
        count("*").alias("days_charted"),
        count_if(is_hit()).alias("top50_days"),
        (F.sum("rank_sum") / F.sum("rows")).alias("mean_rank"),
    )
