"""Test the shuffle volume of data preparation."""

from hitcurve.features.modelling_table import prepare
from tests.samples import make_entry, make_input_df
from tests.traffic import STEADY_CHART, count_shuffled_rows


def test_preparation_shuffles_the_chart_twice(spark):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: prepare(make_input_df(spark, STEADY_CHART)).rows.toArrow()
    )
    assert shuffled_rows // len(STEADY_CHART) == 2


def test_preparation_shuffles_the_monthly_summary_five_times(spark):
    days = [
        f"{year}-{month:02d}-10" for year in range(2018, 2023) for month in range(1, 13)
    ]
    entries = [
        make_entry(10 * i + song, f"s{song}", day, rank=1)
        for i, day in enumerate(days)
        for song in range(10)
    ]
    shuffled_rows = count_shuffled_rows(
        spark, lambda: prepare(make_input_df(spark, entries)).rows.toArrow()
    )
    # With one entry per song and month, the summary has the same row count as the chart.
    assert shuffled_rows // len(entries) == 2 + 5
