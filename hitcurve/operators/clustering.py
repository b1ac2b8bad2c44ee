"""Co-locate rows by key so that multiple downstream steps can share a single shuffle."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from hitcurve.session import session_settings

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 250_000

# Sorting chart rows takes about 12x their Parquet size in memory, so a partition of this size needs about 300 MB.
_SORTED_SCAN_SIZE = "24m"


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit scan partitions to a size that sorts in memory. The action must run inside the context."""
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": _SORTED_SCAN_SIZE}
    )


def cluster_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition about ``row_count`` rows by ``keys``, so groupings and windows that include them reuse the shuffle.

    Rows are sorted by ``keys`` and ``order_by`` before the shuffle so that repeated values compress well. Shuffle size
    is then a poor estimate of memory use, so partitions are sized by row count. All rows for a key go to the same
    partition, so choose keys with few rows each.
    """
    return rows.sortWithinPartitions(*keys, *order_by).repartition(
        estimate_partition_count(rows.sparkSession, row_count), *keys
    )


def join_lookup_clustered(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Left join about ``row_count`` rows to ``lookup_df``, which must have one row per key. The join is null-safe.

    Intended for wide, highly compressible rows, where adaptive query execution would size partitions by shuffle bytes
    and make them too large to sort in memory. As with :func:`cluster_by_keys`, choose keys with few rows each.
    """
    num_partitions = estimate_partition_count(rows.sparkSession, row_count)

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", struct(*keys))
            .drop(*keys)
            .repartition(num_partitions, "_key")
        )

    return (
        repartition_by_key(rows)
        .join(repartition_by_key(lookup_df), "_key", "left")
        .select("_key.*", "*")
        .drop("_key")
    )


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort ``row_count`` wide rows in memory, using all cores given enough rows."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        ceil(row_count / _MAX_ROWS_PER_TASK),
        min(num_cores, row_count // _MIN_ROWS_PER_TASK),
        2,
    )
