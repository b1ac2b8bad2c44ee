"""Single-pass approximate aggregations with known error, for charts where exact results are too expensive.

Each task builds fixed-size sketches, and only the sketches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    element_at,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from hitcurve.functions.dates import month_label
from hitcurve.operators.quantiles import QUARTILES

_DISTINCT_COLUMNS = {"songs": "song_id", "titles": "title", "artists": "artist"}


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles. Each estimate's rank is within ``rank_error * n`` of the true rank."""
    # Give the sketch a quarter of the error budget, leaving room for the error added by merging many sketches.
    accuracy = round(4 / rank_error)
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n"),
            percentile_approx(
                col(name).cast("double"), list(QUARTILES.values()), accuracy
            ).alias("estimates"),
        )
        for name in columns
    )
    return (
        df.agg(array(*summaries).alias("columns"))
        .select(inline("columns"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "column_name",
            "quartile",
            "n",
            element_at("estimates", col("quartile")).alias("estimate"),
        )
    )


def approx_distinct_counts(chart: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct songs, titles and artists per month, per year and overall.

    A theta sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that cardinality, has a standard
    error of 0.8% above it, and is independent of row order. Yearly counts come from unions of the monthly sketches.
    """
    # Hash the values first, because theta sketches ignore empty strings.
    monthly_sketches = chart.groupBy(trunc("chart_date", "month").alias("month")).agg(
        count("*").alias("chart_rows"),
        *(
            theta_sketch_agg(
                when(col(column).isNotNull(), xxhash64(column)), precision
            ).alias(name)
            for name, column in _DISTINCT_COLUMNS.items()
        ),
    )
    periods = array(month_label("month"), month_label("month").substr(1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("chart_rows").alias("chart_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, precision)).alias(name)
                for name in _DISTINCT_COLUMNS
            ),
        )
    )


def approx_frequent_items(
    df: DataFrame,
    columns: Sequence[str] = ("title", "artist"),
    min_support: float = 0.002,
    error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_support`` of each column's non-null rows, with estimated ``appearances``.

    Estimates are within ``error`` times the non-null count, and no value below ``min_support - error`` is returned.
    """
    # A frequent-items sketch is off by at most 3.5 / max_items_tracked of all rows. That is under half the allowed
    # error, so a threshold of min_support - error / 2 satisfies both guarantees.
    max_items_tracked = round(10 / error)
    num_candidates = min(round(1 / (min_support - error)), max_items_tracked - 1) + 1

    def top_k_agg(column: str) -> Column:
        top_items = call_function(
            "approx_top_k", col(column), lit(num_candidates), lit(max_items_tracked)
        )
        return struct(
            lit(column).alias("kind"),
            count(column).alias("total"),
            top_items.alias("top"),
        )

    return (
        df.agg(array(*map(top_k_agg, columns)).alias("kinds"))
        .select(inline("kinds"))
        .select("kind", "total", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("count") >= (min_support - error / 2) * col("total"))
        )
        .select("kind", col("item").alias("name"), col("count").alias("appearances"))
    )
