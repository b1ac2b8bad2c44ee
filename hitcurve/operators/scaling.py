"""Feature scaling and categorical encoding based on table-wide statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from hitcurve.functions.numeric import min_max_scaled

MAX_LEVELS = 1_000


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with values scaled to [0, 1]. Constant columns become 0, and nulls are preserved."""
    bounds = df.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    return df.withColumns(
        {
            name: min_max_scaled(
                col(name), *(lit(bound).cast("double") for bound in bounds[name])
            )
            for name in columns
        }
    )


def category_levels(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null values of a categorical column, sorted by code point.

    Raises ``ValueError`` if there are more than ``MAX_LEVELS``, since each level is encoded as its own column.
    """
    level_rows = (
        df.select(column).dropna().distinct().orderBy(column).take(MAX_LEVELS + 1)
    )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"{column} has more than {MAX_LEVELS} levels, too many for one column each"
        )
    return [row[column] for row in level_rows]


def one_hot(column: str, levels: Sequence[str]) -> list[Column]:
    """One-hot encode ``column`` as one boolean column per level. Null and unknown values are false in all of them."""
    return [col(column).eqNullSafe(level) for level in levels]
