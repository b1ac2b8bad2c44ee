"""Bucketed shuffle for small per-word records of a corpus.

The overhead of one Spark row per record would be several times the record size, so each batch emits one row per
bucket, with all its records for that bucket packed into a binary value. The bucket count scales with the corpus while
the bucket size stays bounded.

A large corpus can have so many buckets that a batch has barely one record for each. In that case the buckets form a
square grid and the shuffle has two stages: a record goes to the relay bucket in its sender's row and its destination's
column, then on to its destination. The fan-out of both senders and relays is only the square root of the bucket
count, which keeps the packed rows large enough to be efficient.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hitcurve.llm.arrays import byte_lengths, run_starts

BUCKET_BYTES = 4 << 20
PACKED_SCHEMA = "bucket int, records binary, places binary"

_BUCKETS_PER_PARTITION = 32
# Below this much source text per packed row (about ten words), the row overhead costs more than relaying its records.
_MIN_PACK_BYTES = 64
_POSITION_DTYPE = np.dtype("i4")


@dataclass(frozen=True)
class Buckets:
    """``count`` zero-indexed buckets spread evenly over ``partitions``. Setting ``columns`` enables the relay stage."""

    count: int
    partitions: int
    columns: int | None = None

    @classmethod
    def for_text(cls, docs: DataFrame, bucket_bytes: int) -> "Buckets":
        """Create a layout in which each bucket covers at most ``bucket_bytes`` of the documents' ``text``."""
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        return cls.for_size(
            total_bytes,
            bucket_bytes,
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    @classmethod
    def for_size(
        cls, total_bytes: int, bucket_bytes: int, min_partitions: int
    ) -> "Buckets":
        """Create a layout that splits ``total_bytes`` into buckets of at most ``bucket_bytes``."""
        min_buckets = total_bytes // bucket_bytes + 1
        num_partitions = max(min_partitions, ceil(min_buckets / _BUCKETS_PER_PARTITION))
        num_columns = (
            isqrt(min_buckets) if min_buckets * _MIN_PACK_BYTES > bucket_bytes else None
        )
        # Rounding keeps each partition within one grid column, so a task's relays all write to the same few partitions.
        num_partitions = _rounded_up(num_partitions, num_columns or 1)
        return cls(
            _rounded_up(min_buckets, num_partitions), num_partitions, num_columns
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a bucket id, using only its upper 32 bits."""
        return ((hashes >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )

    def group(self, df: DataFrame, bucket_col: str, *extra_cols: str) -> GroupedData:
        """Repartition by the bucket id in ``bucket_col``, then group by it and ``extra_cols``."""
        return df.repartitionById(self.partitions, bucket_col).groupBy(
            bucket_col, *extra_cols
        )

    def send(
        self, records: np.ndarray, bucket_ids: np.ndarray, sender: int
    ) -> pa.Table:
        """Pack records into :data:`PACKED_SCHEMA` rows for :meth:`receive`, given one destination bucket id per record.

        ``sender`` selects the relay buckets. It should vary between batches and must be stable across task retries.
        """
        if not self.columns:
            return _pack_final_stage(records, bucket_ids)
        grid_rows, grid_columns = np.divmod(
            bucket_ids.astype(_POSITION_DTYPE), self.columns
        )
        relay_ids = sender % self.count // self.columns * self.columns + grid_columns
        return pack(records, relay_ids).append_column(
            "places", pack(grid_rows, relay_ids)["records"]
        )

    def receive(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the output of :meth:`send` and group it by destination ``bucket``.

        Extra columns are passed through with their records. They must have low cardinality and must distinguish
        records with different dtypes.
        """
        extra_cols = [
            name
            for name in packed_df.columns
            if name not in ("bucket", "records", "places")
        ]

        def relay(incoming: pa.Table) -> pa.Table:
            grid_rows = unpack(incoming["places"], _POSITION_DTYPE)
            dtype = np.dtype(
                f"V{byte_lengths(incoming['records']).sum() // len(grid_rows)}"
            )
            bucket_ids = (
                grid_rows * self.columns + incoming["bucket"][0].as_py() % self.columns
            )
            outgoing = _pack_final_stage(unpack(incoming["records"], dtype), bucket_ids)
            for name in extra_cols:
                outgoing = outgoing.append_column(
                    name, pa.repeat(incoming[name][0], len(outgoing))
                )
            return outgoing

        if self.columns:
            packed_df = self.group(packed_df, "bucket", *extra_cols).applyInArrow(
                relay, packed_df.schema
            )
        return self.group(packed_df, "bucket")


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Serialize records into one row of ``bucket`` and ``records`` per non-empty bucket.

    Bytes are transposed (all first bytes, then all second bytes) so that small integers compress well in the shuffle.
    """
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    starts = run_starts(bucket_ids)
    record_bytes = (
        np.asarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    packed = [part.T.tobytes() for part in np.split(record_bytes, starts)[1:]]
    return pa.table(
        {
            "bucket": pa.array(bucket_ids[starts], pa.int32()),
            "records": pa.array(packed, pa.binary()),
        }
    )


def unpack(packed: Iterable[pa.BinaryScalar], dtype: np.dtype) -> np.ndarray:
    """Deserialize binary values produced by :func:`pack`, preserving record order."""
    byte_planes = [
        np.frombuffer(value.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for value in packed
    ]
    return (
        np.hstack(byte_planes).T.copy().view(dtype).ravel()
        if byte_planes
        else np.empty(0, dtype)
    )


def _pack_final_stage(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    packed = pack(records, bucket_ids)
    return packed.append_column("places", pa.nulls(len(packed), pa.binary()))


def _rounded_up(value: int, multiple: int) -> int:
    return multiple * ceil(value / multiple)
