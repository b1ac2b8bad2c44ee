"""Thresholds and column expressions for ranks and points on a daily top-200 chart."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, min_by, unix_date, when

from hitcurve.functions.numeric import indicator

# Inclusive rank limits for the chart, hits and stars, and the points awarded at the hit limit.
CHART_SIZE = 200
HIT_RANK = 50
STAR_RANK = 5
POPULAR_POINTS = CHART_SIZE + 1 - HIT_RANK


def is_hit(max_rank: int = HIT_RANK) -> Column:
    """Check whether a chart row ranks in the top ``max_rank``."""
    return col("chart_rank") <= max_rank


def rank_band() -> Column:
    """Categorize the rank as ``top50`` or ``rest``, or return null if it exceeds the chart size."""
    return when(is_hit(), "top50").when(col("chart_rank") <= CHART_SIZE, "rest")


def popularity_label(points: Column, threshold: int = POPULAR_POINTS) -> Column:
    """Return 1 if ``points`` reaches ``threshold`` (top-50 points by default), otherwise 0."""
    return indicator(points >= threshold)


def on_first_day(value: Column | str) -> Column:
    """Aggregate function: return the value on the earliest chart date, breaking ties by lowest ``entry_id``."""
    return min_by(value, _day_entry_sort_key(unix_date("chart_date")))


def on_last_day(value: Column | str) -> Column:
    """Aggregate function: return the value on the latest chart date, breaking ties by lowest ``entry_id``."""
    return min_by(value, _day_entry_sort_key(-unix_date("chart_date")))


def _day_entry_sort_key(day: Column) -> Column:
    # Pack (day, entry_id) into one decimal with the same sort order. Unlike a struct it is fixed-width,
    # so Spark can use hash aggregation instead of sort aggregation.
    return day.cast("decimal(10,0)") * lit(str(2**64)).cast("decimal(20,0)") + col(
        "entry_id"
    )
