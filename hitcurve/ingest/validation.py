"""Data quality checks for completeness and validity of the raw chart."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from hitcurve.functions.ranks import CHART_SIZE
from hitcurve.operators.distributions import label_combinations
from hitcurve.operators.joins import join_lookup
from hitcurve.sources.schemas import ACOUSTIC_FEATURES, CHART_ENTRIES, CREDIT_KEY


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to its failure condition. Range checks evaluate to null on null values and do not fail."""
    rank = col("chart_rank").cast("bigint")
    unit_interval_features = (
        col(name) for name in ACOUSTIC_FEATURES if name != "loudness"
    )
    return {
        "missing_value": reduce(
            or_, (col(name).isNull() for name in CHART_ENTRIES.names)
        ),
        "positive_loudness": col("loudness") > 0,
        "rank_out_of_range": ~rank.between(1, CHART_SIZE),
        "points_mismatch": col("points_total") != CHART_SIZE + 1 - rank,
        "feature_out_of_range": reduce(
            or_, (~feature.between(0, 1) for feature in unit_interval_features)
        ),
        "released_after_charting": col("release_date") > col("chart_date"),
        "repeated_credit": col("entry_id") > col("first_of_credit"),
    }


def find_invalid_rows(chart: DataFrame) -> DataFrame:
    """Return the chart rows that fail any check, with the check names in ``failed_checks``."""
    duplicate_credits = (
        chart.groupBy(*CREDIT_KEY)
        .agg(F.min("entry_id").alias("first_of_credit"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    checks = _failure_conditions()
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        join_lookup(chart, duplicate_credits, CREDIT_KEY)
        .filter(reduce(or_, checks.values()))
        .select(*chart.columns, failed_checks.alias("failed_checks"))
    )


def summarize_failures(failures: DataFrame) -> DataFrame:
    """Return failing row and song counts and the first failing entry per check, including checks with no failures."""
    failure_stats = (
        failures.select(
            "entry_id", "song_id", explode("failed_checks").alias("check_name")
        )
        .groupBy("check_name")
        .agg(
            count("*").alias("bad_rows"),
            count_distinct("song_id").alias("bad_songs"),
            F.min("entry_id").alias("first_entry_id"),
        )
    )
    checks = label_combinations(
        failures.sparkSession, check_name=list(_failure_conditions())
    )
    return join_lookup(checks, failure_stats, ["check_name"], bad_rows=0, bad_songs=0)
