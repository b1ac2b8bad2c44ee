"""Chart exits, re-entries and survival analysis. Each window partition holds at most one row per calendar day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    min_by,
    product,
)

from hitcurve.functions.ranks import HIT_RANK, on_first_day


def chart_runs(chart: DataFrame) -> DataFrame:
    """Return each song's runs of consecutive chart days, with their dates, length, peak rank and preceding gap.

    ``run_no`` starts at 1, so any later run is a re-entry. The gap, ``days_away``, is null for the first run.
    """
    song_window = Window.partitionBy("song_id").orderBy("chart_date")
    return (
        chart.groupBy("song_id", "chart_date")
        .agg(F.min("chart_rank").alias("chart_rank"))
        .withColumn(
            "days_away", datediff("chart_date", lag("chart_date").over(song_window)) - 1
        )
        .withColumn("run_no", count_if(col("days_away") > 0).over(song_window) + 1)
        .groupBy("song_id", "run_no")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").alias("days_charted"),
            F.min("chart_rank").alias("peak_rank"),
            min_by("days_away", "chart_date").alias("days_away"),
        )
    )


def survival_curve(chart: DataFrame, absent_days: int = 30) -> DataFrame:
    """Estimate the probability of charting longer than ``stay_days``, for songs with and without a top-50 debut.

    Uses the Kaplan-Meier estimator, since the data ends while songs are still charting and raw proportions would
    underestimate their stays. A song has ``departed`` if it is missing from the chart's last ``absent_days`` days.
    Any other song is ``ongoing`` (right-censored) and only counts as ``at_risk`` for as long as it was observed.
    """
    latest_date = lit(chart.agg(F.max("chart_date")).first()[0]).cast("date")
    songs = chart.groupBy("song_id").agg(
        (on_first_day("chart_rank") <= HIT_RANK).alias("top50_debut"),
        datediff(F.max("chart_date"), F.min("chart_date")).alias("stay_days"),
        (datediff(latest_date, F.max("chart_date")) >= absent_days).alias("gone"),
    )
    event_counts = songs.groupBy("top50_debut", "stay_days").agg(
        count_if("gone").alias("departed"), count_if(~col("gone")).alias("ongoing")
    )
    cohort_window = Window.partitionBy("top50_debut")
    at_risk = F.sum(col("departed") + col("ongoing")).over(
        cohort_window.orderBy(desc("stay_days"))
    )
    survival = product(1 - col("departed") / col("at_risk")).over(
        cohort_window.orderBy("stay_days")
    )
    return event_counts.withColumn("at_risk", at_risk).withColumn("survival", survival)
