"""Shared streaming components: the file source, the upsert sink and the job runner."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hitcurve.session import session_settings
from hitcurve.sources import files
from hitcurve.sources.keyed_table import KeyedTable
from hitcurve.sources.tables import local_table

# State is unbounded without a watermark, so store it on disk in RocksDB instead of on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that hasn't been started, with a ``read`` function for its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the query, with an optional trigger such as ``processingTime="1 minute"``.

        State store settings already on the session take precedence over the defaults.
        """
        defaults = {
            name: value
            for name, value in _STATE_SETTINGS.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_settings(self.spark, defaults):
            return (self.writer.trigger(**trigger) if trigger else self.writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream with an explicit schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # Spark's file source only accepts a single file if the path is a glob pattern.
    parent, _, name = path.rstrip("/").rpartition("/")
    glob_pattern = "{" + re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) + "}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent or '.'}/{glob_pattern}"
    )


def upsert_job(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    partitioning: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that applies ``transform`` to each micro-batch of changes and upserts it into a keyed table."""
    spark = changes.sparkSession
    table = KeyedTable(
        spark,
        path,
        keys,
        transform(local_table(spark, [], changes.schema)).schema,
        partitioning,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_version = table.version()
        # Only the latest batch is ever replayed. A table ahead of the checkpoint would skip new batches as replays.
        if current_version > batch_id:
            raise ValueError(
                f"{path} is ahead of its stream's checkpoint; restore that, or use a new folder"
            )
        if current_version == batch_id:
            # This replayed batch is already committed, but it must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        table.upsert(transform(batch_df), batch_id)

    writer = changes.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}_checkpoint"
    )
    return StreamJob(spark, writer.foreachBatch(upsert_batch), table.read)
