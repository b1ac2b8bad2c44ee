"""Frequencies, shares and histograms."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from hitcurve.operators.joins import join_lookup
from hitcurve.workspace import checkpoint


def label_combinations(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Return the Cartesian product of the given labels, so reports can include combinations with no data."""
    combinations_df = spark.range(1, numPartitions=1).select()
    for name, values in columns.items():
        combinations_df = combinations_df.withColumn(name, explode(lit(list(values))))
    return combinations_df


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the ``frequency`` of each non-null ``value`` per numeric column, with column names in ``variable_col``.

    This is the input for exact quantiles and densities. It takes a single scan and shuffles only distinct values.
    """
    unpivoted_df = df.unpivot(
        list(group_cols),
        [col(column).cast("double") for column in columns],
        variable_col,
        "value",
    )
    return (
        unpivoted_df.filter(col("value").isNotNull())
        .groupBy(*group_cols, variable_col, "value")
        .agg(count("*").alias("frequency"))
    )


def merge_counts(freq_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up the output of :func:`value_counts` to the coarser grouping ``group_cols``."""
    return freq_df.groupBy(*group_cols, "value").agg(
        F.sum("frequency").alias("frequency")
    )


def value_shares(
    df: DataFrame, column: str, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per value of ``column`` and compute each value's ``share`` of its group's total."""
    counts_df = checkpoint(
        df.groupBy(*group_cols, column).agg(count("*").alias(count_col))
    )
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum(count_col).alias("_total"))
    with_total_df = (
        join_lookup(counts_df, totals_df, group_cols)
        if group_cols
        else counts_df.withColumn("_total", totals_df.scalar())
    )
    return with_total_df.withColumn("share", col(count_col) / col("_total")).drop(
        "_total"
    )


def bin_counts(
    df: DataFrame, column: str, edge_sets: Mapping[str, Sequence[int]], count_col: str
) -> DataFrame:
    """Count rows per left-closed bin ``[bin_low, bin_high)`` for each named set of edges.

    Empty bins are included. Values outside a set's edges are not counted in that set.
    """
    value = col(column)
    bins = (
        struct(
            lit(name).alias("bin_set"),
            lit(low).alias("bin_low"),
            lit(high).alias("bin_high"),
            count_if((value >= low) & (value < high)).alias(count_col),
        )
        for name, edges in edge_sets.items()
        for low, high in pairwise(edges)
    )
    return df.agg(array(*bins).alias("bins")).select(inline("bins"))


def regular_bin_counts(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    width: int,
    num_bins: int,
    count_col: str,
) -> DataFrame:
    """Count rows per group in ``num_bins`` equal-width, right-closed bins ``(bin_low, bin_high]`` starting at 0.

    Every group gets all bins, even if its values are null or out of range.
    """
    low_edge = (ceil(col(column) / width) - 1) * width
    counts_df = checkpoint(
        df.groupBy(*group_cols, low_edge.alias("bin_low")).agg(
            count("*").alias(count_col)
        )
    )
    bins_df = (
        counts_df.select(*group_cols)
        .distinct()
        .withColumn(
            "bin_low",
            explode(sequence(lit(0), lit((num_bins - 1) * width), lit(width))),
        )
        .withColumn("bin_high", col("bin_low") + width)
    )
    return join_lookup(bins_df, counts_df, [*group_cols, "bin_low"], **{count_col: 0})


def unit_histogram(df: DataFrame, column: str, count_col: str) -> DataFrame:
    """Count rows in unit-width bins from 1 to the maximum. The last bin is closed, so it includes the maximum."""
    freq_df = checkpoint(df.groupBy(column).agg(count("*").alias(count_col)))
    maximum = freq_df.agg(F.max(column)).first()[0] or 1
    low_edge = least(col(column), lit(maximum - 1))
    counts_df = freq_df.groupBy(low_edge.alias("bin_low")).agg(
        F.sum(count_col).alias(count_col)
    )
    bins_df = df.sparkSession.range(1, maximum).toDF("bin_low")
    return join_lookup(bins_df, counts_df, ["bin_low"], **{count_col: 0})


def density_histogram(
    df: DataFrame, column: str, num_bins: int, count_col: str
) -> DataFrame:
    """Build an equal-width histogram over an integer column's range, with counts and a ``density`` integrating to 1.

    The last bin includes the maximum. If all values are equal, the range is widened by 0.5 on both sides.
    """
    freq_df = checkpoint(
        df.dropna(subset=column).groupBy(column).agg(count("*").alias(count_col))
    )
    low, high, total = freq_df.agg(
        F.min(column), F.max(column), F.sum(count_col)
    ).first()
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    width = (high - low) / num_bins
    # Multiply before dividing so that a value exactly on an edge falls in the upper bin.
    bin_idx = least(
        floor((col(column) - float(low)) * num_bins / float(high - low)),
        lit(num_bins - 1),
    ).cast("int")
    counts_df = freq_df.groupBy(bin_idx.alias("bin_no")).agg(
        F.sum(count_col).alias(count_col)
    )
    bin_low = col("id") * width + float(low)
    bins_df = df.sparkSession.range(num_bins if total else 0, numPartitions=1).select(
        col("id").cast("int").alias("bin_no"),
        bin_low.alias("bin_low"),
        (bin_low + width).alias("bin_high"),
    )
    histogram_df = join_lookup(bins_df, counts_df, ["bin_no"], **{count_col: 0})
    return histogram_df.withColumn("density", col(count_col) / (lit(total) * width))


def aggregate_with_total(
    df: DataFrame, period: Column, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` per non-null ``period``, plus a grand total row ``all`` even for empty input."""
    rollup_df = (
        df.withColumn("period", period.cast("string")).rollup("period").agg(*agg_exprs)
    )
    rollup_df = checkpoint(rollup_df.fillna({"period": "all"}))
    if rollup_df.isEmpty():
        return df.limit(0).agg(lit("all").alias("period"), *agg_exprs)
    return rollup_df
