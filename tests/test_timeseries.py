"""Test time series diagnostics against naive implementations of the textbook formulas."""

import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from hitcurve.definitions import build_sql_definition
from hitcurve.plans.explore import diagnose_rank_series
from hitcurve.sources.tables import local_table
from hitcurve.timeseries import queries
from hitcurve.timeseries.seasonality import decompose
from hitcurve.timeseries.series import Series
from hitcurve.timeseries.stationarity import dickey_fuller
from tests import samples
from tests.comparison import connect_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def aggregate_per_series(data_dir, definition, agg_expr):
    with connect_duckdb(data_dir) as connection:
        rows = connection.sql(
            f"SELECT scope, series_key, {agg_expr} FROM ({build_sql_definition(definition)}) GROUP BY ALL"
        )
        return {(scope, key): value for scope, key, value in rows.fetchall()}


def all_series(data_dir):
    ranks_by_series = aggregate_per_series(
        data_dir, "monthly_mean_rank", "list(mean_rank ORDER BY month_end)"
    )
    return {key: np.array(values) for key, values in ranks_by_series.items()}


def make_series(spark, **values_by_key):
    rows = [
        (key, time, float(value))
        for key, values in values_by_key.items()
        for time, value in enumerate(values)
    ]
    return Series(
        local_table(spark, rows, "key string, time int, x double"),
        ("key",),
        "time",
        "x",
    )


def yule_walker_pacfs(x):
    lags = min(40, len(x) // 2 - 1)
    if np.ptp(x) == 0:
        return [None] * lags
    acf = np.correlate(x - x.mean(), x - x.mean(), "full")[len(x) - 1 :] / (
        len(x) * x.var()
    )
    lag_indices = np.abs(np.subtract.outer(range(lags), range(lags)))
    return [
        np.linalg.solve(acf[lag_indices[:k, :k]], acf[1 : k + 1])[-1]
        for k in range(1, lags + 1)
    ]


def reference_dickey_fuller(x):
    n = len(x)

    def fit_ols(lags, start):
        times = range(start + 1, n)
        design = np.array(
            [
                [1, x[t - 1], *(x[t - k] - x[t - k - 1] for k in range(1, lags + 1))]
                for t in times
            ]
        )
        diffs = np.array([x[t] - x[t - 1] for t in times])
        if np.linalg.matrix_rank(np.column_stack([design, diffs])) < lags + 3:
            raise np.linalg.LinAlgError
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs, rcond=None)
        std_error = math.sqrt(
            rss / (len(times) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1]
        )
        return (
            len(times) * math.log(rss / len(times)) + 2 * (lags + 2),
            coefficients[1] / std_error,
        )

    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    try:
        lags = min(range(max_lags + 1), key=lambda lags: fit_ols(lags, max_lags)[0])
    except np.linalg.LinAlgError:
        return (None,) * 7
    t, n_obs = fit_ols(lags, lags)[1], n - 1 - lags
    z = np.polyval(
        (
            [0.038269, 1.4412, 2.1659]
            if t <= -1.61
            else [-0.010368, -0.12745, 0.93202, 1.7339]
        ),
        t,
    )
    p_value = (
        1.0
        if t > 2.74
        else 0.0 if t < -18.83 or NormalDist().cdf(z) < 1e-9 else NormalDist().cdf(z)
    )
    critical_1 = -3.43035 - 6.5393 / n_obs - 16.786 / n_obs**2 - 79.433 / n_obs**3
    critical_5 = -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3
    return (
        lags,
        n_obs,
        t,
        p_value,
        critical_1,
        critical_5,
        -2.56677 - 1.5384 / n_obs - 2.809 / n_obs**2,
    )


def test_dickey_fuller_distinguishes_noise_from_random_walk_and_is_null_for_deterministic_series(
    spark,
):
    noise = np.random.default_rng(0).normal(size=120)
    series = make_series(
        spark,
        noise=noise,
        walk=noise.cumsum(),
        line=range(30),
        flat=[5] * 30,
        zigzag=[1, 3] * 15,
    )
    p_values = {row.key: row.p_value for row in dickey_fuller(series).collect()}
    assert p_values.pop("noise") < 0.01 < 0.1 < p_values.pop("walk")
    assert p_values == {"line": None, "flat": None, "zigzag": None}


@pytest.mark.parametrize("pattern", [[3, -1, -2], [2, 0, -3, 1]])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, pattern):
    trend = 0.5 * np.arange(3 * len(pattern))
    seasonal = np.tile(pattern, 3)
    components = (
        decompose(make_series(spark, only=trend + seasonal), len(pattern))
        .orderBy("time")
        .toPandas()
    )
    half_period = len(pattern) // 2
    np.testing.assert_allclose(components.seasonal, seasonal, atol=1e-12)
    np.testing.assert_allclose(
        components.trend,
        [
            *[np.nan] * half_period,
            *trend[half_period:-half_period],
            *[np.nan] * half_period,
        ],
    )


def test_level_and_difference_stationarity_cover_same_series(spark, tmp_path):
    artist_months = [
        (artist, month) for artist in (23, 24, 25) for month in range(artist)
    ]
    entries = [
        samples.make_entry(
            k,
            day=date(2019 + month // 12, month % 12 + 1, 1),
            rank=k**3 % 197 + 1,
            artist=str(artist),
        )
        for k, (artist, month) in enumerate(artist_months)
    ]
    data_dir = samples.write_data_folder(tmp_path, chart_entries=entries)
    for query in (queries.rank_stationarity_test, queries.rank_difference_stationarity):
        assert {
            row.series_key for row in query(spark, data_dir).dropna().collect()
        } == {"all", "Europe", "24", "25"}
