"""Test the shuffle volume of computing the monthly outcomes used to evaluate forecasts."""

from hitcurve.features.modelling_table import song_month_popularity
from tests.samples import make_input_df
from tests.traffic import STEADY_CHART, count_shuffled_rows


def test_monthly_popularity_shuffles_the_chart_once(spark):
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: song_month_popularity(make_input_df(spark, STEADY_CHART)).toArrow(),
    )
    assert shuffled_rows // len(STEADY_CHART) == 1
