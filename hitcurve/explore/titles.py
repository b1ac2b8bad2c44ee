"""Title-level statistics on chart debuts, peaks and appearance counts.

Songs that share a title are grouped together. :func:`title_summary` aggregates the chart to one row per title, and
the distributions are computed from that summary, so several of them can share one scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
    year,
)

from hitcurve.functions.ranks import HIT_RANK, on_first_day, on_last_day
from hitcurve.operators import distributions
from hitcurve.operators.dedup import top_k
from hitcurve.operators.quantiles import quantile, ranked_values

# Bin edges for appearance counts: one set for all titles, and a finer one for titles that rarely chart.
APPEARANCE_EDGES = {"broad": (0, 10, 50, 100, 500, 1000, 3500), "rare": (1, 2, 3, 4, 5)}


def title_summary(chart: DataFrame) -> DataFrame:
    """Aggregate each title's debut, latest and peak points, mean rank and appearances. Supports streaming input."""
    return (
        chart.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            on_first_day("chart_rank").alias("debut_rank"),
            on_first_day("points_total").alias("debut_points"),
            on_last_day("points_total").alias("last_points"),
            F.max("points_total").alias("peak_points"),
            avg("chart_rank").alias("mean_rank"),
            count("*").alias("appearances"),
        )
    )


def debut_points_distribution(titles: DataFrame) -> DataFrame:
    """Return the distribution of titles by points on their first chart date."""
    return distributions.value_shares(titles, "debut_points", "titles")


def debut_rank_histogram(titles: DataFrame, bins: int = 100) -> DataFrame:
    """Return the density histogram of debut ranks."""
    return distributions.density_histogram(titles, "debut_rank", bins, "titles")


def debut_rank_summary(titles: DataFrame) -> DataFrame:
    """Return one row with the mean and median debut rank and the percentages of top-50 and number-one debuts."""
    ranks = ranked_values(
        distributions.value_counts(titles, ["debut_rank"], "measure"), ["measure"]
    )
    rank = col("value")
    frequency = col("frequency")
    total = F.sum(frequency)
    return ranks.agg(
        coalesce(total, lit(0)).alias("titles"),
        (F.sum(frequency * rank) / total).alias("mean_rank"),
        quantile(0.5).alias("median_rank"),
        (100 * F.sum(when(rank <= HIT_RANK, frequency).otherwise(0)) / total).alias(
            "top50_percent"
        ),
        (100 * F.sum(when(rank == 1, frequency).otherwise(0)) / total).alias(
            "top1_percent"
        ),
    )


def last_and_peak_points_distribution(titles: DataFrame) -> DataFrame:
    """Return the distributions of titles by latest points and by peak points."""
    measures = [col("last_points").alias("last"), col("peak_points").alias("peak")]
    return distributions.value_shares(
        titles.unpivot([], measures, "measure", "points"),
        "points",
        "titles",
        ["measure"],
    )


def mean_rank_distribution(titles: DataFrame) -> DataFrame:
    """Return the distribution of titles by mean rank, rounded half to even."""
    rounded = titles.select(bround("mean_rank").cast("int").alias("rounded_rank"))
    return distributions.value_shares(rounded, "rounded_rank", "titles")


def top_appearances(titles: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` titles with the most chart rows."""
    return top_k(titles.select("title", "appearances"), k, desc("appearances"), "title")


def appearance_histogram(titles: DataFrame) -> DataFrame:
    """Count titles by their exact number of appearances."""
    return distributions.unit_histogram(titles, "appearances", "titles")


def appearance_bins(
    titles: DataFrame, edge_sets: Mapping[str, Sequence[int]] = APPEARANCE_EDGES
) -> DataFrame:
    """Bin titles by appearance count, once for each named set of bin edges."""
    return distributions.bin_counts(titles, "appearances", edge_sets, "titles")


def appearance_bins_by_year(
    chart: DataFrame, width: int = 10, bins: int = 36
) -> DataFrame:
    """Bin titles by appearance count within each year. Expects chart rows, not the title summary."""
    yearly = chart.groupBy(year("chart_date").alias("chart_year"), "title").agg(
        count("title").alias("appearances")
    )
    return distributions.regular_bin_counts(
        yearly, "appearances", ["chart_year"], width, bins, "titles"
    )
