"""Lag and lead columns at fixed period or row offsets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, max_by, when

from hitcurve.functions.numeric import integer_divide
from hitcurve.operators.ordering import with_positions


def with_period_offsets(
    df: DataFrame,
    key: str,
    period: Column,
    value_col: str,
    offsets: Mapping[str, int],
    default: object = 0,
    last_by: str | None = None,
) -> DataFrame:
    """Add a per-key lead (positive offset) or lag (negative offset) of ``value_col`` for each period offset.

    ``df`` has one row per key and integer ``period``, so the number of periods bounds the rows per key.
    With ``last_by``, a period may have a few rows, and the one with the highest ``last_by`` supplies the value.
    Missing periods yield ``default`` rather than being skipped. All offsets share one shuffle and one sort.
    """
    period_window = Window.partitionBy(key).orderBy("_period")
    period_value = max_by(value_col, last_by) if last_by else F.max(value_col)
    offset_cols = {
        name: coalesce(
            period_value.over(period_window.rangeBetween(offset, offset)), lit(default)
        )
        for name, offset in offsets.items()
    }
    return df.withColumn("_period", period).withColumns(offset_cols).drop("_period")


def with_previous_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    depth: int,
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``previous_1`` to ``previous_<depth>``, holding ``value`` lagged by that many rows within each key.

    To avoid sending all rows of a skewed key to one task, rows are split into blocks of ``block_rows``. Each block
    also gets a copy of the previous block's last ``depth`` rows.
    """
    if depth > block_rows:
        raise ValueError("depth must not exceed block_rows")
    position = col("_position")
    block_id = integer_divide(position, block_rows)
    target_blocks = when(
        position % block_rows >= block_rows - depth, array(block_id, block_id + 1)
    ).otherwise(array(block_id))
    block_window = Window.partitionBy("_block", key).orderBy(position)
    return (
        with_positions(df, [key, *order_by], "_position")
        .withColumn("_block", explode(target_blocks))
        .withColumns(
            {
                f"previous_{lag}": F.lag(value, lag).over(block_window)
                for lag in range(1, depth + 1)
            }
        )
        .filter(col("_block") == block_id)
        .drop("_position", "_block")
    )
