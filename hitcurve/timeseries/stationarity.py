"""The augmented Dickey-Fuller (ADF) test for a unit root, with a constant and no trend."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pandas_udf

from hitcurve.timeseries.series import Series

MIN_PERIODS = 24

# MacKinnon (2010): critical values at 1%, 5% and 10%, as polynomials in 1 / observations, lowest power first.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# MacKinnon (1994): polynomials that map the statistic to the normal quantile of the p-value, lowest power first,
# followed by the threshold between the two tails and the range in which the approximation is valid.
_LEFT_TAIL_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_RIGHT_TAIL_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_TAIL_THRESHOLD = -1.61
_LOWEST_STATISTIC = -18.83
_HIGHEST_STATISTIC = 2.74

_MIN_P_VALUE = 1e-9
_RELATIVE_TOLERANCE = 1e-10


def dickey_fuller(series: Series, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Run the ADF test on each series with at least ``min_periods`` values.

    Returns the lag order selected by AIC, the statistic, the p-value and the critical values. A statistic below a
    critical value rejects the unit root. All results are null if a regression is singular or fits perfectly.
    """

    @pandas_udf("lags_used int, observations int, statistic double, p_value double")
    def adf_test_udf(values: pd.Series) -> pd.DataFrame:
        results = [_adf_test(levels) or (None,) * 4 for levels in values]
        return pd.DataFrame(
            results,
            columns=["lags_used", "observations", "statistic", "p_value"],
            dtype=object,
        )

    inverse_n_obs = 1 / col("observations")
    return (
        series.as_arrays()
        .where(col("n") >= min_periods)
        .select(*series.keys, adf_test_udf("values").alias("test"))
        .select(*series.keys, "test.*")
        .withColumns(
            {
                name: _evaluate_polynomial(coeffs, inverse_n_obs)
                for name, coeffs in CRITICAL_VALUES.items()
            }
        )
    )


def _evaluate_polynomial(coeffs: Sequence[float], x: Column | float) -> Column | float:
    return reduce(lambda acc, coeff: acc * x + coeff, reversed(coeffs))


def _adf_test(levels: np.ndarray) -> tuple[int, int, float, float] | None:
    n = len(levels)
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    full_r = _factorized_regression(levels, max_lags)
    if full_r is None:
        return None
    # The candidate models are nested and use the same rows, so one QR gives every residual sum of squares.
    rss = np.cumsum(full_r[:1:-1, -1] ** 2)[::-1]
    lags = int(
        np.argmin((n - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )

    selected_r = _factorized_regression(levels, lags)
    if selected_r is None:
        return None
    n_obs = n - 1 - lags
    level_row = np.linalg.inv(selected_r[:-1, :-1])[1]
    residual_std = abs(selected_r[-1, -1]) / math.sqrt(n_obs - lags - 2)
    statistic = float(
        level_row @ selected_r[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return lags, n_obs, statistic, _p_value(statistic)


def _factorized_regression(levels: np.ndarray, lags: int) -> np.ndarray | None:
    """Return R from the QR factorization of [constant, lagged level, ``lags`` lagged differences, difference].

    Returns None if the matrix is rank deficient, meaning the regression is singular or fits perfectly.
    """
    diffs = np.diff(levels)
    lagged_diffs = [diffs[lags - lag : -lag] for lag in range(1, lags + 1)]
    matrix = np.column_stack(
        [np.ones(len(diffs) - lags), levels[lags:-1], *lagged_diffs, diffs[lags:]]
    )
    r_factor = np.linalg.qr(matrix, mode="r")
    if len(r_factor) < matrix.shape[1]:
        return None
    is_independent = np.abs(r_factor.diagonal()) > _RELATIVE_TOLERANCE * np.linalg.norm(
        matrix, axis=0
    )
    return r_factor if is_independent.all() else None


def _p_value(statistic: float) -> float:
    if statistic > _HIGHEST_STATISTIC:
        return 1.0
    if statistic < _LOWEST_STATISTIC:
        return 0.0
    quantile = _evaluate_polynomial(
        (
            _LEFT_TAIL_COEFFICIENTS
            if statistic <= _TAIL_THRESHOLD
            else _RIGHT_TAIL_COEFFICIENTS
        ),
        statistic,
    )
    p_value = math.erfc(-quantile / math.sqrt(2)) / 2
    return p_value if p_value >= _MIN_P_VALUE else 0.0
