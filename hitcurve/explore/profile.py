"""Data profiling for any table: column types, null counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from hitcurve.operators.distributions import (
    label_combinations,
    merge_counts,
    value_counts,
)
from hitcurve.operators.joins import join_lookup
from hitcurve.operators.quantiles import describe


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts, computed in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count(name).alias("non_null_rows"),
            (count("*") - count(name)).alias("null_rows"),
        )
        for name, data_type in rows.dtypes
    )
    return rows.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    return summarize_counts(value_counts(rows, columns, "feature"), columns)


def summarize_counts(frequencies: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the :func:`numeric_summary` from precomputed value counts per ``feature``."""
    summaries = describe(merge_counts(frequencies, ["feature"]), ["feature"])
    all_summaries = join_lookup(
        label_combinations(frequencies.sparkSession, feature=columns),
        summaries,
        ["feature"],
        n=0,
    )
    return all_summaries.withColumnRenamed("feature", "column_name")
