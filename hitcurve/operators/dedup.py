"""Deduplication and top-k selection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from hitcurve.workspace import checkpoint


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *agg_exprs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` and adding any per-key ``agg_exprs``.

    Null keys are treated as equal. Partial aggregation removes duplicates within each partition before the shuffle.
    Entire rows are shuffled, so select only the columns you need first.
    """
    return _keep_one_per_key(min_by, df, keys, order_by, agg_exprs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *agg_exprs: Column
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the row with the highest ``order_by``."""
    return _keep_one_per_key(max_by, df, keys, order_by, agg_exprs)


def _keep_one_per_key(
    select_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        select_fn(payload, order_by).alias("_row"), *agg_exprs
    )
    agg_cols = deduped_df.columns[len(keys) + 1 :]
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns), *agg_cols
    )


def rows_at_maximum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows tied for the maximum value of ``column``."""
    df = checkpoint(df)
    return df.filter(col(column) == df.agg(F.max(column)).scalar())


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Each partition emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
