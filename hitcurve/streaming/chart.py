"""Streaming jobs that ingest chart lines, deduplicate credits and upsert deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hitcurve.ingest.deliveries import recency
from hitcurve.ingest.lines import route_lines
from hitcurve.operators.dedup import keep_first, keep_last
from hitcurve.sources.keyed_table import BY_CHART_MONTH
from hitcurve.sources.schemas import CREDIT_KEY
from hitcurve.streaming.jobs import StreamJob, upsert_job


def ingest_lines(lines: DataFrame, output: str) -> StreamJob:
    """Append accepted lines to ``ingested/table=chart`` and rejected ones to ``ingested/table=quarantine``.

    Both are partitions of one file sink, whose metadata log commits each batch to both atomically.
    """
    spark = lines.sparkSession
    routed = route_lines(lines)
    path = f"{output}/ingested"
    writer = routed.writeStream.format("parquet").partitionBy("table")
    return StreamJob(
        spark,
        writer.options(path=path, checkpointLocation=f"{path}_checkpoint"),
        lambda: spark.read.schema(routed.schema).parquet(path),
    )


def first_credits(entries: DataFrame, output: str) -> StreamJob:
    """Maintain ``first_credits``: the row with the lowest entry id per credit, regardless of arrival order.

    ``copies`` counts the rows received for the credit.
    """
    deduplicated = keep_first(
        entries, CREDIT_KEY, "entry_id", count("*").alias("copies")
    )
    return upsert_job(
        deduplicated, f"{output}/first_credits", CREDIT_KEY, BY_CHART_MONTH
    )


def current_deliveries(deliveries: DataFrame, output: str) -> StreamJob:
    """Maintain ``current_credits``: the latest record per credit, and its number of ``versions``.

    The state store tracks seen delivery ids and the latest records, so a batch never has to read the target table.
    """
    deduplicated = deliveries.dropDuplicates(["delivery_id"])
    latest_records = keep_last(
        deduplicated, CREDIT_KEY, recency(), count("*").alias("versions")
    )
    return upsert_job(
        latest_records, f"{output}/current_credits", CREDIT_KEY, BY_CHART_MONTH
    )
