"""DataFrame helpers for adding computed columns and writing expensive intermediate results."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitcurve.llm.arrays import balanced_slices, byte_lengths
from hitcurve.session import session_settings

# Bytes of text a task processes per batch. The derived arrays use about 30 times as much memory.
BATCH_BYTES = 2 << 20


def rebatch_by_bytes(
    batches: Iterator[pa.Array], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split text batches by byte size rather than row count, preserving order."""
    for texts in batches:
        yield from (
            texts[row_slice]
            for row_slice in balanced_slices(byte_lengths(texts), max_bytes)
        )


def with_arrow_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same names. Does not shuffle.

    ``compute`` receives a task's batches of ``input_col`` and yields the new columns for the same rows, in batches of
    any size.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = arrow_udf(compute_structs, output_schema)(input_col)
    return df.withColumns({name: result[name] for name in output_schema.names})


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, max_broadcast_ids: int = 2_000_000
) -> DataFrame:
    """Drop rows whose ``doc_id`` is in the materialized table ``excluded``. The comparison is null-safe.

    The ids are counted first and broadcast if there are at most ``max_broadcast_ids``, to avoid shuffling the texts.
    """
    key = unique_column_name(docs, "unwanted_id")
    ids = excluded.select(col("doc_id").alias(key))
    num_non_null, num_ids = ids.agg(count(key), count("*")).first()
    result = docs.join(
        F.broadcast(ids) if num_ids <= max_broadcast_ids else ids,
        col("doc_id") == col(key),
        "anti",
    )
    return (
        result if num_non_null == num_ids else result.where(col("doc_id").isNotNull())
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name, appending underscores to ``candidate`` to avoid collisions with ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write deletes its shuffle files on completion instead of at the next JVM GC."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
