"""Test physical plans for column pruning, predicate pushdown, shuffle counts and skew handling."""

import re

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from hitcurve.catalog import build_catalog
from hitcurve.explore import longevity
from hitcurve.features import artists, popularity
from hitcurve.features.modelling_table import deduplicate_chart
from hitcurve.ingest import validation
from hitcurve.operators.ordering import with_running_totals
from hitcurve.session import session_settings
from hitcurve.sources.tables import chart_entries
from tests import samples

SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with session_settings(spark, full_plan_conf):
        yield


@pytest.fixture
def hot_chart(spark):
    """A skewed chart where one artist, one line-up and one title each account for a third of the rows."""
    skewed_key = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 5000).cast("string")
    )
    return spark.range(120_000, numPartitions=12).select(
        xxhash64("id").alias("entry_id"),
        *(
            skewed_key.alias(column)
            for column in ("song_id", "title", "artist", "artists")
        ),
        lit("2020-01-01").cast("date").alias("chart_date"),
        lit(1).alias("chart_rank"),
        lit(200).alias("points_total"),
        lit(200.0).alias("points_share"),
    )


@pytest.mark.parametrize(
    "add_feature",
    [
        lambda chart_df: artists.with_artist_stats(chart_df, chart_df),
        lambda chart_df: artists.with_line_up_points(chart_df, chart_df),
        popularity.with_popularity,
    ],
    ids=["standing", "line_up_points", "popularity"],
)
def test_uses_skew_join_when_feature_table_is_too_large_to_broadcast(
    spark, hot_chart, add_feature
):
    with session_settings(spark, SMALL_SKEW_LIMITS):
        joined_df = add_feature(hot_chart)
        assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in executed_plan(joined_df)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "calendar_features": 0,
        "column_profile": 1,
        "quarterly_band_trends": 1,
        "seasonal_acoustic_trends": 1,
        "monthly_mean_rank": 1,
        "approx_frequent_names": 1,
        "top_appearances": 1,
        "song_day_rows": 2,
        "song_lifecycle": 2,
        "rank_autocorrelation": 2,
        "rank_seasonal_decomposition": 2,
        "rank_ar1_forecast": 2,
    }.items(),
)
def test_queries_scan_once_with_expected_shuffle_count(
    spark, small_dir, name, shuffles
):
    plan = executed_plan(build_catalog()[name](spark, small_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "Python" not in plan and "Join" not in plan


def test_deduplication_shuffles_wide_rows_once_and_artist_points_prune_columns(
    spark, small_dir
):
    chart_df = chart_entries(spark, small_dir)
    with session_settings(spark, SMALL_SKEW_LIMITS):
        dedup_plan = executed_plan(deduplicate_chart(chart_df))
        points_plan = executed_plan(artists.song_artist_points(chart_df))
    # Credits, song days and line-ups share one shuffle, partitioned by song and month.
    assert (dedup_plan.count("FileScan"), dedup_plan.count("Exchange")) == (1, 1)
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)#\d+, \d+\)", dedup_plan) == [
        ("song_id", "month")
    ]
    assert (points_plan.count("FileScan"), points_plan.count("Exchange")) == (
        2,
        6,
    ) and "danceability" not in points_plan


def test_validation_uses_skew_join_for_hot_credit_key(spark, hot_chart):
    defaults = {
        name: lit(value)
        for name, value in samples.make_entry(0).items()
        if name not in hot_chart.columns
    }
    with session_settings(spark, SMALL_SKEW_LIMITS):
        invalid_df = validation.find_invalid_rows(hot_chart.withColumns(defaults))
        assert invalid_df.toArrow().num_rows == 120_000 - 5001
    assert "skew=true" in executed_plan(invalid_df)


def test_deduplication_uses_partial_aggregation_before_each_shuffle(spark, small_dir):
    plan = executed_plan(build_catalog()["song_day_rows"](spark, small_dir))
    assert len(re.findall(r"Exchange .*\n.*partial_min_by", plan)) == 2


def test_running_totals_shuffle_input_rows_once(spark, hot_chart):
    with session_settings(spark, SMALL_SKEW_LIMITS):
        plan = executed_plan(
            with_running_totals(hot_chart, ["artist"], ["entry_id"], {"rows": lit(1)})
        )
    # One exchange for the input rows and three for the small table of per-slice totals.
    assert plan.count("Exchange") == 4 and "SinglePartition" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(longevity.top_band_spans(chart_entries(spark, small_dir)))
    assert (
        "LessThanOrEqual(chart_rank,50)" in plan
        and "GreaterThanOrEqual(chart_date,2017-01-01)" in plan
    )
    assert "ReadSchema: struct<chart_rank:int,chart_date:date,song_id:string>" in plan


def test_single_trend_query_prunes_unused_aggregates_from_shared_summary(
    spark, small_dir
):
    plan = executed_plan(build_catalog()["seasonal_acoustic_trends"](spark, small_dir))
    assert (
        "LessThanOrEqual(chart_rank,50)" in plan
        and "partial_avg" in plan
        and "partial_min" not in plan
    )
