"""Deduplication of the raw chart, which has one row per credited artist and contains some duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, count, row_number, trunc

from hitcurve.operators.clustering import cluster_by_keys
from hitcurve.operators.dedup import keep_first
from hitcurve.sources.schemas import CREDIT_KEY, SONG_DAY_KEY


def deduplicate_credits(chart: DataFrame, *columns: str) -> DataFrame:
    """Keep the first row per credit, selecting ``entry_id``, the credit key and the given ``columns``."""
    return keep_first(
        chart.select("entry_id", *CREDIT_KEY, *columns), CREDIT_KEY, "entry_id"
    )


def deduplicate_song_days(credits: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Keep the first credit per title, song and day, and compute ``agg_exprs`` over all credits in each group."""
    return keep_first(credits, SONG_DAY_KEY, "entry_id", *agg_exprs)


def build_song_days(chart: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by credit, then by title, song and day, adding the number of ``credits`` in each group.

    The order of the steps matters: a title that appears only on duplicate credits is dropped.
    """
    return deduplicate_song_days(
        deduplicate_credits(chart, "title", *columns), count("*").alias("credits")
    )


def flag_first_daily_credits(
    chart: DataFrame, *columns: str, has_repeats: bool = True
) -> DataFrame:
    """Deduplicate credits, with title, ``month`` and a ``leads_day`` flag for the rows :func:`build_song_days` keeps.

    Deduplication and flagging share one shuffle, by song and month, so this is the cheaper option for wide rows.
    """
    month = trunc("chart_date", "month").alias("month")
    df = chart.select("entry_id", *CREDIT_KEY, "title", *columns, month)
    df = cluster_by_keys(
        df, ["song_id", "month"], chart.count(), ["artist", "chart_date"]
    )
    credits = keep_first(df, [*CREDIT_KEY, "month"], "entry_id") if has_repeats else df
    song_day_window = Window.partitionBy(*SONG_DAY_KEY, "month").orderBy(
        asc_nulls_last("entry_id")
    )
    return credits.withColumn("leads_day", row_number().over(song_day_window) == 1)
