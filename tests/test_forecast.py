"""Tests for the saved model and its forecasts."""

import numpy as np
import pytest
from hitcurve.learning import queries
from hitcurve.learning.forecast import PopularityModel
from tests import samples
from tests.comparison import connect_duckdb

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def forecast(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forecast")
    rows = queries.forecast_next_month(spark, data_dir, str(output_dir)).collect()
    return rows, PopularityModel.load(spark, f"{output_dir}/model")


def test_forecasts_are_empty_without_both_classes(spark, tmp_path):
    chart = [
        samples.make_entry(1, day="2022-01-01"),
        samples.make_entry(2, day="2022-02-01"),
    ]
    data_dir = samples.write_data_folder(tmp_path, chart_entries=chart)
    assert queries.forecast_next_month(spark, data_dir).isEmpty()
    assert queries.forecast_months_ahead(spark, data_dir).isEmpty()
