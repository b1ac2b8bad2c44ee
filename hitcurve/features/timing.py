"""Features derived from the chart date and release date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, last_day, quarter, year

from hitcurve.functions.dates import (
    epoch_seconds,
    month_index,
    month_label,
    quarter_start,
)


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add the calendar fields of the chart date, both dates as Unix seconds, and the days since release."""
    return df.withColumns(
        {
            "month_label": month_label("chart_date"),
            "month_index": month_index("chart_date"),
            "month_end": last_day("chart_date"),
            "quarter_start": quarter_start("chart_date"),
            "chart_year": year("chart_date"),
            "chart_quarter": quarter("chart_date"),
            "chart_epoch": epoch_seconds("chart_date"),
            "release_epoch": epoch_seconds("release_date"),
            "time_gap_days": datediff("chart_date", "release_date"),
        }
    )
