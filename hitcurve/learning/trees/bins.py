"""Discretize features into bin indices, which are all a tree needs to choose its splits.

Rows that differ only within bins become duplicates, so boosting can aggregate them into one weighted row.
"""

from dataclasses import replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from hitcurve.learning.examples import Examples, Split

# Spark ML samples this many rows to compute its own bin edges, or the bin count squared if that is larger.
_BIN_SAMPLE_ROWS = 10_000


def binned(examples: Examples, split: Split, bins: int) -> Examples:
    """Replace every example's features with bin indices, computing the edges from the split's training rows only."""
    train_count = sum(examples.class_sizes(split.train))
    is_sampled = pmod(xxhash64("entry_id"), lit(train_count)) < max(
        _BIN_SAMPLE_ROWS, bins**2
    )
    sample = (
        examples.in_blocks(split.train)
        .filter(is_sampled)
        .select("features")
        .toArrow()["features"]
    )
    columns = (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, len(examples.inputs)).T
    )

    # A value on an edge goes in the lower bin. A constant feature still needs an edge, so use one that no value exceeds.
    edges = [
        np.nextafter(compute_bin_edges(column, bins), np.inf).tolist()
        or [np.finfo(float).max]
        for column in columns
    ]
    value_cols, bin_cols = (
        [f"_{prefix}_{i}" for i in range(len(columns))] for prefix in ("value", "bin")
    )
    bucketizer = Bucketizer(
        splitsArray=[[-np.inf, *col_edges, np.inf] for col_edges in edges],
        inputCols=value_cols,
        outputCols=bin_cols,
    )
    wide_df = examples.rows.withColumns(
        {name: col("features")[i] for i, name in enumerate(value_cols)}
    )
    bin_type = "tinyint" if bins <= np.iinfo(np.int8).max else "int"
    features = array(*(col(name).cast(bin_type) for name in bin_cols))
    return replace(
        examples,
        rows=bucketizer.transform(wide_df)
        .withColumn("features", features)
        .drop(*value_cols, *bin_cols),
    )


def compute_bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Return edges for at most ``bins`` roughly equal-frequency bins, using midpoints between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) <= bins:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    target_count = bin_size = len(values) / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += bin_size
    return edges
