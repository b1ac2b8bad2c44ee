"""Distributed row numbers and running totals that avoid moving a whole table or group to a single partition.

Rows are split into range partitions of roughly equal size. Results are computed within each partition and then
offset by the totals of the preceding partitions. Those totals take one row per partition, regardless of data size.
"""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from hitcurve.functions.numeric import array_literal
from hitcurve.sources.tables import local_table
from hitcurve.workspace import checkpoint, materialize


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number ordered by ``order_by``, which must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        ),
        "ordered",
    )
    partition_stats_df = partitioned_df.groupBy("_slice").agg(
        count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    offsets, cumulative_count = {}, 0
    for partition_id, size, first_row_id in sorted(partition_stats_df.collect()):
        offsets[partition_id] = cumulative_count - first_row_id
        cumulative_count += size
    offset_array = array_literal(
        (
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ),
        "bigint",
    )
    return partitioned_df.withColumn(
        output_col, col("_serial") + offset_array[col("_slice")]
    ).drop("_slice", "_serial")


def keys_at_positions(
    df: DataFrame,
    bucket_cols: Sequence[str],
    tiebreak_col: str,
    positions: Iterable[int],
) -> dict[int, Row]:
    """Return the sort keys at a few positions in (``bucket_cols``, ``tiebreak_col``) order, without a full sort.

    Buckets, such as calendar days, must be low-cardinality and non-null. Their row counts identify which buckets
    contain the requested positions, and only those buckets are sorted.
    """
    bucket_counts = sorted(df.groupBy(*bucket_cols).count().collect())
    bucket_offsets = [0, *accumulate(bucket["count"] for bucket in bucket_counts)]
    bucket_by_position = {
        position: bisect_right(bucket_offsets, position) - 1 for position in positions
    }
    if not bucket_by_position:
        return {}
    target_buckets = sorted(set(bucket_by_position.values()))
    filtered_offsets = dict(
        zip(
            target_buckets,
            accumulate(
                (bucket_counts[bucket_idx]["count"] for bucket_idx in target_buckets),
                initial=0,
            ),
        )
    )
    filtered_to_global = {
        position - bucket_offsets[bucket_idx] + filtered_offsets[bucket_idx]: position
        for position, bucket_idx in bucket_by_position.items()
    }

    keys_df = df.select(*bucket_cols, tiebreak_col)
    target_buckets_df = local_table(
        df.sparkSession,
        (bucket_counts[bucket_idx] for bucket_idx in target_buckets),
        keys_df.schema[:-1],
    )
    indexed_df = with_positions(
        keys_df.join(broadcast(target_buckets_df), list(bucket_cols), "semi"),
        keys_df.columns,
        "place",
    )
    return {
        filtered_to_global[row.place]: row
        for row in indexed_df.filter(col("place").isin(*filtered_to_global)).collect()
    }


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each amount, grouped by ``group_cols``.

    Running totals include the current row. ``order_by`` must have no ties within a group.
    """
    # The group struct is never null, so the join below can be a plain equi-join that reuses the window's shuffle.
    partition_keys = {"_slice": spark_partition_id(), "_group": struct(*group_cols)}
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by)
        .withColumns(partition_keys)
        .drop(*group_cols)
    )
    subtotals_df = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals_df = partitioned_df.withColumns(
        {
            f"_within_{name}": F.sum(amount).over(local_window)
            for name, amount in amounts.items()
        }
    )
    return local_totals_df.join(offsets_df, list(partition_keys)).select(
        *(f"_group.{name}" if name in group_cols else name for name in df.columns),
        *(
            (col(f"_before_{name}") + col(f"_within_{name}")).alias(f"running_{name}")
            for name in amounts
        ),
        *(f"total_{name}" for name in amounts),
    )
