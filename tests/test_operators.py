"""Test the generic operators against NumPy and pandas, with hot keys that span many partitions."""

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, desc, lit

from hitcurve.operators import distributions, quantiles
from hitcurve.operators.dedup import keep_first, keep_last, rows_at_maximum, top_k
from hitcurve.operators.density import kernel_density
from hitcurve.operators.joins import join_lookup
from hitcurve.operators.lags import with_period_offsets, with_previous_rows
from hitcurve.operators.moments import moments, pool_moments
from hitcurve.operators.ordering import (
    keys_at_positions,
    with_positions,
    with_running_totals,
)
from hitcurve.operators.scaling import MAX_LEVELS, category_levels, min_max_scale
from hitcurve.sources.tables import local_table
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_single_column_df(spark, values, data_type="double"):
    return local_table(spark, [(value,) for value in values], f"x {data_type}")


def test_deduplication_groups_null_keys_and_preserves_null_values(spark):
    df = local_table(
        spark,
        [(None, 2, "b"), (None, 1, None), ("", 3, "c")],
        "key string, place int, text string",
    )
    count_expr = count("*").alias("copies")
    assert_same_rows(
        keep_first(df, ["key"], "place", count_expr).collect(),
        [(None, 1, None, 2), ("", 3, "c", 1)],
    )
    assert_same_rows(
        keep_last(df, ["key"], "place").collect(), [(None, 2, "b"), ("", 3, "c")]
    )


def test_rows_at_maximum_keeps_ties_and_top_k_breaks_them(spark):
    df = local_table(spark, [("b", 5), ("a", 5), ("c", 1)], "name string, size int")
    assert_same_rows(rows_at_maximum(df, "size").collect(), [("a", 5), ("b", 5)])
    assert_same_rows(top_k(df, 1, desc("size"), "name").collect(), [(1, "a", 5)])


def test_join_lookup_is_null_safe_and_fills_defaults(spark):
    df = make_single_column_df(spark, [None, "", "a"], "string")
    lookup_df = local_table(spark, [(None, 1), ("", 2)], "x string, found int")
    assert_same_rows(
        join_lookup(df, lookup_df, ["x"], found=0).collect(),
        [(None, 1), ("", 2), ("a", 0)],
    )


def test_positions_are_consecutive_with_skewed_leading_sort_key(spark):
    pairs = [(0 if i % 3 else i % 17, i * 7919 % 5003) for i in range(5003)]
    indexed_df = with_positions(
        local_table(spark, pairs, "day int, id int"), ["day", "id"], "place"
    )
    assert_same_rows(
        indexed_df.collect(), [(*pair, pos) for pos, pair in enumerate(sorted(pairs))]
    )

    positions = [0, 1, 2500, 3433, 3434, 4000, 5002]
    keys_by_position = keys_at_positions(indexed_df, ["day"], "id", positions)
    assert {pos: key[:2] for pos, key in keys_by_position.items()} == {
        pos: sorted(pairs)[pos] for pos in positions
    }


def test_running_totals_reset_per_group(spark):
    groups = {"hot": range(3000), None: range(5), "single": range(1)}
    df = local_table(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x int",
    )
    expected = [
        (key, x, running_total, sum(values))
        for key, values in groups.items()
        for x, running_total in zip(values[::-1], accumulate(values[::-1]))
    ]
    totals_df = with_running_totals(df, ["key"], [desc("x")], {"x": col("x")})
    assert_same_rows(
        totals_df.select("key", "x", "running_x", "total_x").collect(), expected
    )


@pytest.mark.parametrize("block_rows", [2, 5, 4096])
def test_lags_cross_block_boundaries_but_not_keys(spark, block_rows):
    pairs = [
        (key, x) for key, size in (("a", 1), ("b", 23), ("c", 3)) for x in range(size)
    ]
    lagged_df = with_previous_rows(
        local_table(spark, pairs, "key string, x int"),
        "key",
        ["x"],
        col("x"),
        2,
        block_rows,
    )
    expected = [
        (key, x, *(x - lag if x >= lag else None for lag in (1, 2))) for key, x in pairs
    ]
    assert_same_rows(lagged_df.collect(), expected)


def test_period_offsets_do_not_skip_gaps(spark):
    df = local_table(
        spark,
        [("a", 1, 10), ("a", 2, 20), ("a", 4, 40), ("b", 3, 30)],
        "key string, t int, x int",
    )
    shifted_df = with_period_offsets(
        df, "key", col("t"), "x", {"before": -1, "two_after": 2}
    )
    assert_same_rows(
        shifted_df.collect(),
        [
            ("a", 1, 10, 0, 0),
            ("a", 2, 20, 10, 40),
            ("a", 4, 40, 0, 0),
            ("b", 3, 30, 0, 0),
        ],
    )


@pytest.mark.parametrize("size", [2, 7, 1000])
def test_summary_statistics_are_numerically_stable_with_large_mean(spark, size):
    values = 1e6 + np.random.default_rng(size).normal(size=size).round(1)
    counts_df = distributions.value_counts(
        make_single_column_df(spark, [*values, None]), ["x"], "name"
    )
    order_statistics = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    expected = ("x", size, values.mean(), values.std(ddof=1), *order_statistics)
    assert_same_rows(
        quantiles.describe(counts_df, ["name"]).collect(), [expected], tolerance=1e-12
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    counts_df = distributions.value_counts(
        make_single_column_df(spark, [-0.1, 0, 3, 4, 4, 4, 5, 8, 8.1]), ["x"], "name"
    )
    assert_same_rows(
        quantiles.box_stats(counts_df, ["name"]).collect(),
        [("x", 3.0, 4.0, 5.0, 0.0, 8.0, 1, 1)],
    )


def test_kernel_density_matches_direct_summation(spark):
    values = np.array([0.0] * 500 + [0.01, 0.02, 1.0])
    counts_df = distributions.value_counts(
        make_single_column_df(spark, values), ["x"], "name"
    )
    curve_pdf = kernel_density(counts_df, ["name"]).toPandas().sort_values("point_no")
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(-3 * h, 1 + 3 * h, 200)
    density = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (
        h * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(curve_pdf.grid_value, grid)
    np.testing.assert_allclose(
        curve_pdf.density, np.where(density < 1e-12, 0, density), rtol=1e-9
    )


def test_binning_functions_handle_values_on_bin_edges(spark):
    df = make_single_column_df(spark, [1, 10, 10, 19, 20], "bigint").withColumn(
        "group", lit("g")
    )
    left_closed_df = distributions.bin_counts(df, "x", {"set": (0, 10, 20)}, "n")
    assert_same_rows(left_closed_df.collect(), [("set", 0, 10, 1), ("set", 10, 20, 3)])
    right_closed_df = distributions.regular_bin_counts(df, "x", ["group"], 10, 3, "n")
    assert_same_rows(
        right_closed_df.collect(), [("g", 0, 10, 3), ("g", 10, 20, 2), ("g", 20, 30, 0)]
    )
    unit_bins_df = distributions.unit_histogram(df, "x", "n")
    assert_same_rows(
        unit_bins_df.collect(),
        [(low, {1: 1, 10: 2, 19: 2}.get(low, 0)) for low in range(1, 20)],
    )


@pytest.mark.parametrize("values", [[7, 7], [1, 2, 2, 3, 5]])
def test_density_histogram_matches_numpy(spark, values):
    bins_pdf = (
        distributions.density_histogram(
            make_single_column_df(spark, values, "int"), "x", 4, "n"
        )
        .orderBy("bin_no")
        .toPandas()
    )
    density, edges = np.histogram(values, 4, density=True)
    np.testing.assert_allclose(bins_pdf.density, density)
    np.testing.assert_allclose(bins_pdf.bin_low, edges[:-1])


def test_constant_column_scales_to_zero(spark):
    assert_same_rows(
        min_max_scale(make_single_column_df(spark, [3, 3, None]), ["x"]).collect(),
        [(0.0,), (0.0,), (None,)],
    )


def test_category_levels_raises_on_high_cardinality(spark):
    with pytest.raises(ValueError, match="too many"):
        category_levels(spark.range(MAX_LEVELS + 1), "id")


def test_pooled_moments_match_full_data_moments(spark):
    values = 1.6e9 + np.arange(90) ** 2.0
    rows = [("wide", int(x) % 7, x) for x in values] + [
        ("flat", block, 0.1) for block in (1, 1, 1, 2)
    ]
    moments_df = (
        local_table(spark, rows, "key string, block int, x double")
        .groupBy("key", "block")
        .agg(*moments("x"))
    )
    pooled = {key: stats for key, *stats in pool_moments(moments_df, ["key"]).collect()}
    assert pooled == {
        "wide": pytest.approx([90, values.mean(), values.var()], rel=1e-9),
        "flat": [4, 0.1, 0.0],
    }
