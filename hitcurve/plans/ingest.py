"""Jobs that ingest, export and validate chart data."""

from pyspark.sql import DataFrame, SparkSession

from hitcurve.ingest import export, release_dates, validation
from hitcurve.ingest.lines import (
    audit_files,
    rejection_reasons,
    route_lines,
    typed_chart,
)
from hitcurve.session import session_settings
from hitcurve.sources.exports import read_lines
from hitcurve.sources.tables import chart_entries, release_lookups, write_table
from hitcurve.workspace import cleans_up, resolve_output_folder

# Shuffle data compresses much better when sorted by song. These settings stop Spark from eliminating that sort before
# a join, and from coalescing the small compressed partitions into tasks that spill.
_COMPACT_SHUFFLE_SETTINGS = {
    "spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.EliminateSorts",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


@cleans_up
def ingest_chart_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse exports of both dialects into one typed chart table, and quarantine malformed lines.

    Writes ``ingested/table=chart`` and ``ingested/table=quarantine`` in a single pass, so they are always consistent.
    """
    routed = route_lines(read_lines(spark, data_dir))
    return typed_chart(
        write_table(routed, f"{resolve_output_folder(spark, output)}/ingested", "table")
    )


def audit_chart_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export file's header, and count its valid and malformed lines."""
    return audit_files(read_lines(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed export lines by rejection reason, so the problems can be fixed upstream."""
    return rejection_reasons(read_lines(spark, data_dir))


def attach_release_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the chart with release dates from the lookups. Writes ``dated_chart`` and ``undated_songs``."""
    output = resolve_output_folder(spark, output)
    enriched = release_dates.with_release_dates(
        chart_entries(spark, data_dir), release_lookups(spark, data_dir)
    )
    dated_chart = write_table(enriched, f"{output}/dated_chart")
    write_table(release_dates.undated_songs(dated_chart), f"{output}/undated_songs")
    return dated_chart.select(
        "entry_id", "song_id", "chart_date", "release_date", "date_source"
    )


def export_dated_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the chart with release dates, export it as CSV, and read the export back.

    Writes the files to ``chart_export``, and rows that the format can't represent to ``export_quarantine``.
    """
    output = resolve_output_folder(spark, output)
    chart = chart_entries(spark, data_dir)
    lookups = release_lookups(spark, data_dir)
    sorted_chart = chart.sortWithinPartitions("song_id", "artist", "chart_date")
    exportable, _ = export.split_exportable(
        release_dates.with_release_dates(sorted_chart, lookups)
    )
    # A release date lookup can fix a row but never invalidate one, so the quarantine only needs to join invalid rows.
    _, invalid = export.split_exportable(chart)
    _, rejected = export.split_exportable(
        release_dates.with_release_dates(invalid.drop("reason"), lookups)
    )
    with session_settings(spark, _COMPACT_SHUFFLE_SETTINGS):
        write_table(rejected, f"{output}/export_quarantine")
        export.write_export(exportable, f"{output}/chart_export", chart.count())
    return export.read_export(spark, f"{output}/chart_export")


def validate_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check the raw chart for missing and implausible values. Writes ``failing_rows`` and ``validation_report``."""
    output = resolve_output_folder(spark, output)
    failures = write_table(
        validation.find_invalid_rows(chart_entries(spark, data_dir)),
        f"{output}/failing_rows",
    )
    return write_table(
        validation.summarize_failures(failures), f"{output}/validation_report"
    )
