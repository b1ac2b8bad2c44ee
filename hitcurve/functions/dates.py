"""Calendar arithmetic on date columns. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import month, substring, trunc, unix_date, year

SECONDS_PER_DAY = 86_400


def month_label(date_col: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return substring(trunc(date_col, "month").cast("string"), 1, 7)


def month_index(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(date_col, "quarter")


def epoch_seconds(date_col: Column | str) -> Column:
    """Convert the date to Unix seconds at midnight UTC. The result is negative before 1970."""
    return unix_date(date_col).cast("bigint") * SECONDS_PER_DAY


def span_weeks(days: Column, inclusive: bool = False) -> Column:
    """Convert days to fractional weeks. If ``inclusive``, add one for the starting week."""
    return days / 7 + 1 if inclusive else days / 7
