"""Entry points that run the streaming jobs over all available input in a data folder.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hitcurve.sources.schemas import (
    CHART_DELIVERIES,
    CHART_ENTRIES,
    CHART_LINES,
    CREDIT_KEY,
)
from hitcurve.sources.tables import chart_entries, table_path
from hitcurve.streaming import chart, scoring, summaries
from hitcurve.streaming.jobs import read_stream
from hitcurve.workspace import resolve_output_folder, scratch


def stream_ingest_chart_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest export lines as files arrive, and report whether each line was accepted or quarantined."""
    lines = read_stream(spark, table_path(data_dir, "chart_lines"), CHART_LINES)
    ingested = chart.ingest_lines(
        lines, resolve_output_folder(spark, output)
    ).catch_up()
    is_accepted = col("table") == "chart"
    column_names = ("song_id", "chart_date", "chart_rank", "title", "artist")
    value_columns = (when(is_accepted, col(name)).alias(name) for name in column_names)
    return ingested.select(
        "line_id", "file_name", is_accepted.alias("accepted"), *value_columns
    )


def stream_first_credits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a deduplicated chart with the first row for each credit."""
    entries = _read_entries_stream(spark, data_dir).select(
        "entry_id", *CREDIT_KEY, "title", "chart_rank"
    )
    return chart.first_credits(entries, resolve_output_folder(spark, output)).catch_up()


def stream_upsert_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each credit, handling duplicate, late and restated records."""
    current = chart.current_deliveries(
        _read_deliveries_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()
    return current.select(
        *CREDIT_KEY, "delivery_id", "title", "chart_rank", "points_total", "versions"
    )


def stream_monthly_band_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly means of rank and acoustic features for the top 50 and for the lower ranks."""
    return summaries.monthly_band_trends(
        _read_entries_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_title_lifecycle(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each title's debut, latest and peak points, and appearance count."""
    return summaries.title_lifecycle(
        _read_entries_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_artist_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each artist's top-50 counts, first top-five date and mean points."""
    return summaries.artist_standing(
        _read_entries_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_monthly_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each song's monthly popularity, lag and target, updating earlier months as rows arrive."""
    return summaries.monthly_labels(
        _read_entries_stream(spark, data_dir), resolve_output_folder(spark, output)
    ).catch_up()


def stream_score_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score delivered rows for next month's popularity, with a model trained once on the historical chart."""
    output = resolve_output_folder(spark, output)
    model_folder = f"{output}/published"
    if not scoring.is_published(spark, model_folder):
        with scratch(spark):
            scoring.publish_model(chart_entries(spark, data_dir), model_folder)
    return scoring.score_deliveries(
        _read_deliveries_stream(spark, data_dir), model_folder, output
    ).catch_up()


def _read_entries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "chart_entries"), CHART_ENTRIES)


def _read_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "chart_deliveries"), CHART_DELIVERIES
    )
