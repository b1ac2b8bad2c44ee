"""Test that estimates stay within their error bounds on inputs that exceed sketch capacity."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, lit, pmod, when, xxhash64
from hitcurve.evaluation.roc import approximate_auc
from hitcurve.explore import queries, sketches


@pytest.fixture(scope="module")
def wide_chart(spark):
    """A long-tailed chart with cardinality far above sketch capacity and one title on a third of the rows."""
    row_id = col("id")
    uniform = pmod(xxhash64("id"), lit(10**6)) / 10**6
    return spark.range(300_000, numPartitions=7).select(
        date_add(lit("2021-11-15"), (row_id % 90).cast("int")).alias("chart_date"),
        (row_id % 170_001).cast("string").alias("song_id"),
        when(row_id % 3 == 0, "")
        .otherwise(floor(F.pow(10**7, uniform)).cast("string"))
        .alias("title"),
        when(row_id % 50 == 0, floor(F.pow(5000, uniform)).cast("string")).alias(
            "artist"
        ),
        (uniform**3).alias("energy"),
    )


@pytest.fixture(params=["odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_quartiles(estimates, pdf, columns):
    assert sorted(row[:2] for row in estimates) == sorted(
        (name, k) for name in columns for k in (1, 2, 3)
    )
    for name, quartile, n, estimate in estimates:
        values = pdf[name].dropna().to_numpy()
        assert n == len(values) and (estimate is None) == (n == 0)
        if n:
            assert estimate in values
            assert (values < estimate).sum() <= (quartile / 4 + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * n - 1


def check_distinct_counts(estimates, pdf):
    months = pdf.chart_date.astype(str).str[:7]
    groupings = months, months.str[:4], np.full(len(pdf), "all")
    groups_by_period = {
        period: group
        for grouping in groupings
        for period, group in pdf.groupby(grouping)
    }
    assert sorted(row.period for row in estimates) == sorted(groups_by_period)
    for period, chart_rows, *counts in estimates:
        exact = (
            groups_by_period[period][["song_id", "title", "artist"]].nunique().tolist()
        )
        assert chart_rows == len(groups_by_period[period]) and counts == pytest.approx(
            exact, rel=0.05, abs=3
        )


def check_frequent_names(estimates, pdf):
    for kind in ("title", "artist"):
        exact, total = pdf[kind].value_counts(), pdf[kind].count()
        approx = {row.name: row.appearances for row in estimates if row.kind == kind}
        assert (
            set(exact[exact >= 0.002 * total].index)
            <= set(approx)
            <= set(exact[exact >= 0.001 * total].index)
        )
        assert all(
            abs(appearances - exact[name]) <= 0.001 * total
            for name, appearances in approx.items()
        )


def check_auc_estimates(estimates_df, exact_df):
    keys = estimates_df.columns[:-1]
    expected = {row[:-1]: row.auc for row in exact_df.select(*keys, "auc").collect()}
    assert {row[:-1]: row.auc for row in estimates_df.collect()} == pytest.approx(
        expected, abs=0.005
    )


def test_estimates_meet_error_bounds_on_high_cardinality_data(wide_chart):
    pdf = wide_chart.toArrow().to_pandas()
    check_quartiles(
        sketches.approx_quartiles(wide_chart, ["energy"]).collect(), pdf, ["energy"]
    )
    check_distinct_counts(sketches.approx_distinct_counts(wide_chart).collect(), pdf)
    check_frequent_names(sketches.approx_frequent_items(wide_chart).collect(), pdf)


def test_distinct_counts_ignore_duplicates_and_row_order(wide_chart):
    duplicated_df = wide_chart.union(wide_chart.where("energy < 0.1")).repartition(
        3, "energy"
    )
    expected_df, actual_df = (
        sketches.approx_distinct_counts(df).drop("chart_rows")
        for df in (wide_chart, duplicated_df)
    )
    assert sorted(expected_df.collect()) == sorted(actual_df.collect())
