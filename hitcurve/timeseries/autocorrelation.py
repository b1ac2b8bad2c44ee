"""Autocorrelation (ACF), partial autocorrelation (PACF) and AR(1) forecasting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    regr_intercept,
    regr_slope,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from hitcurve.functions.numeric import is_non_constant
from hitcurve.timeseries.series import Series

MAX_LAG = 40
_Z_95 = 1.96


def autocorrelation(series: Series, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the ``acf`` for each series and lag, starting at lag 0.

    ``band`` is the half-width of the 95% confidence band (Bartlett's formula). Both are null for a constant series.
    """
    lag = col("lag_no")
    prior_acfs = F.slice("acfs", 2, greatest(lag - 1, lit(0)))
    band = when(lag == 0, 0.0).otherwise(
        _Z_95 * sqrt((1 + 2 * _dot(prior_acfs, prior_acfs)) / col("n"))
    )
    # A non-outer explode would make Spark add an empty-array filter that recomputes the array.
    return (
        _with_acfs(series.as_arrays(), least(lit(max_lag), col("n") - 1))
        .select(
            *series.keys,
            "n",
            "varies",
            "acfs",
            posexplode_outer("acfs").alias("lag_no", "acf"),
        )
        .select(*series.keys, "lag_no", "acf", when(col("varies"), band).alias("band"))
    )


def partial_autocorrelation(series: Series, max_lag: int = MAX_LAG) -> DataFrame:
    """Compute the ``pacf`` and its 95% ``band`` half-width for lags from 1 to below half of each series' length."""
    last_lag = least(lit(max_lag), floor(col("n") / 2).cast("int") - 1)
    return (
        _with_acfs(series.as_arrays().filter(last_lag >= 1), last_lag)
        .select(
            *series.keys,
            "n",
            posexplode(_durbin_levinson(col("acfs"))).alias("place", "pacf"),
        )
        .select(
            *series.keys,
            (col("place") + 1).alias("lag_no"),
            "pacf",
            (_Z_95 / sqrt("n")).alias("band"),
        )
    )


def ar1_forecast(series: Series) -> DataFrame:
    """Fit an AR(1) model to each series with at least three values and forecast one step ahead."""
    value = col(series.value)
    previous = col("previous")
    return (
        series.rows.withColumn("previous", F.lag(value).over(series.timeline))
        .groupBy(*series.keys)
        .agg(
            count("*").cast("int").alias("months"),
            F.max(series.time).alias(f"last_{series.time}"),
            when(is_non_constant(previous), regr_intercept(value, previous)).alias(
                "intercept"
            ),
            when(is_non_constant(previous), regr_slope(value, previous)).alias("slope"),
            max_by(value, series.time).alias("latest"),
        )
        .filter(col("months") >= 3)
        .withColumn("forecast", col("intercept") + col("slope") * col("latest"))
        .drop("latest")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _with_acfs(arrays_df: DataFrame, last_lag: Column) -> DataFrame:
    """Add ``acfs``, the autocorrelations from lag 0 to ``last_lag``."""
    n = col("n")
    deviations = col("deviations")
    products = col("products")

    def sum_lagged_products(lag: Column) -> Column:
        return _dot(
            F.slice(deviations, 1, n - lag), F.slice(deviations, lag + 1, n - lag)
        )

    return (
        arrays_df.withColumn(
            "deviations", transform("values", lambda value: value - col("mean"))
        )
        .withColumn(
            "products", transform(sequence(lit(0), last_lag), sum_lagged_products)
        )
        .withColumn(
            "acfs",
            transform(
                products, lambda product: when(col("varies"), product / products[0])
            ),
        )
    )


def _durbin_levinson(acfs: Column) -> Column:
    """Compute the PACF (the last AR coefficient at each order) with the Durbin-Levinson recursion."""

    def solve_next_order(state: Column, order: Column) -> Column:
        weights = state["weights"]
        prior_acfs = F.slice(acfs, 2, order - 1)

        def update_state(pacf: Column) -> Column:
            updated_weights = zip_with(
                weights, reverse(weights), lambda w, w_reversed: w - pacf * w_reversed
            )
            return struct(
                array_append(updated_weights, pacf).alias("weights"),
                array_append(state["pacfs"], pacf).alias("pacfs"),
            )

        last_weight = try_divide(
            acfs[order] - _dot(weights, reverse(prior_acfs)),
            1 - _dot(weights, prior_acfs),
        )
        # Wrap the new weight in a single-element array so it is evaluated once instead of at every reference.
        return transform(array(last_weight), update_state)[0]

    empty_array = array().cast("array<double>")
    initial_state = struct(empty_array.alias("weights"), empty_array.alias("pacfs"))
    return aggregate(sequence(lit(1), size(acfs) - 1), initial_state, solve_next_order)[
        "pacfs"
    ]
