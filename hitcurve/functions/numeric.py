"""Flags, ratios and other small numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    count_if,
    exp,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    split,
    sqrt,
    try_divide,
    when,
)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace negligible values, those below ``threshold``, with exactly 0."""
    return when(value < threshold, 0.0).otherwise(value)


def min_max_scaled(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale the value, mapping ``low`` to 0 and ``high`` to 1. Equal bounds give 0, and nulls are preserved."""
    return when(high > low, (value - low) / (high - low)).when(value.isNotNull(), 0.0)


def sigmoid(log_odds: Column) -> Column:
    """Convert natural log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def percent_if(condition: Column) -> Column:
    """Aggregate function: return the percentage of rows that meet the condition, or null for empty input."""
    return try_divide(100.0 * count_if(condition), count("*"))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate function: check whether the values differ. Unlike a variance check, this has no rounding error."""
    return F.max(value) > F.min(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return Pearson's r over non-null pairs, or null if either column is constant over them."""
    both_vary = is_non_constant(when(y.isNotNull(), x)) & is_non_constant(
        when(x.isNotNull(), y)
    )
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))


def array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal. It is sent to the JVM as one string, since ``lit`` would make a call per element."""
    return split(lit(",".join(map(str, numbers))), ",").try_cast(
        f"array<{element_type}>"
    )
