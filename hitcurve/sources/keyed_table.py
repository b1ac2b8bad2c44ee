"""Upserts into plain Parquet, for merges and streaming sinks.

Each version is written once, to a numbered folder containing only the changed rows. It is committed by writing its
manifest, which lists the folders that make up each partition. Committed files are immutable, so a failed write can be
retried and readers never see a partial commit. Writes, lookups and compaction touch only the partitions that the
input rows belong to.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, struct, zeroifnull
from pyspark.sql.types import StructType

from hitcurve.operators.clustering import cluster_by_keys
from hitcurve.operators.dedup import keep_last
from hitcurve.operators.joins import join_on_keys, key_hash, split_by_bloom_filter
from hitcurve.sources import files
from hitcurve.sources.schemas import BIGINT, BOOLEAN, DOUBLE, schema_of
from hitcurve.sources.tables import local_table

DELETED_COLUMN = "_deleted"
BY_CHART_MONTH = "year(chart_date) * 100 + month(chart_date)"

_CHANGE_COLUMNS = schema_of(_deleted=BOOLEAN, _version=BIGINT)
_PARTITION_COLUMN = "part"

# Maps each partition to its base folder, followed by its change folders in commit order.
Manifest = Mapping[str, list[str]]


def hash_partitioning(key: str, num_partitions: int = 16) -> str:
    """Return a hash partitioning expression, for keys that aren't time-ordered."""
    return f"pmod(hash({key}), {num_partitions})"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per ``keys``. Key comparison is null-safe.

    ``partitioning`` is a SQL expression over the keys, and must not change once the table exists. A partition is
    compacted after ``compact_every`` commits on top of its base, which bounds read amplification. Folders that the
    latest manifest doesn't reference are obsolete and not needed by readers.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    partitioning: str = "0"
    compact_every: int = 16

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        names = files.list_names(self.spark, f"{self.path}/manifests")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._current_rows(self._manifest(self.version()))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys are in ``keys_df``, scanning only the matching partitions."""
        partitions = {
            part for (part,) in keys_df.select(self._part()).distinct().collect()
        }
        manifest = self._manifest(self.version())
        df = self._current_rows(
            {part: manifest[part] for part in partitions & manifest.keys()}
        )
        candidates, _ = self._sift(df, keys_df)
        return join_on_keys(candidates, keys_df.select(*self.keys), self.keys, "semi")

    def upsert(
        self, df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows where ``_deleted`` is true delete their key.

        ``version`` defaults to the next version. The call is a no-op if the table is already at or past that
        version, so replaying a streaming batch with its batch id as the version is idempotent.

        If ``rebalance`` is false, the shuffle is skipped and each task writes one file per table partition in its
        input. This suits bulk loads, where tasks are large.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        manifest, changes_dir, snapshot_dir = (
            self._manifest(current_version),
            f"{version:010d}-changes",
            f"{version:010d}-snapshot",
        )
        for part in self._write(df, changes_dir, version, rebalance):
            manifest.setdefault(part, []).append(changes_dir)
        to_compact = {
            part: folders
            for part, folders in manifest.items()
            if len(folders) > self.compact_every
        }
        if to_compact:
            compacted = self._write(
                self._current_rows(to_compact), snapshot_dir, version
            )
            manifest = {
                part: manifest[part] for part in manifest.keys() - to_compact.keys()
            }
            manifest |= dict.fromkeys(compacted, [snapshot_dir])
        metadata = {"partitioning": self.partitioning, "partitions": manifest}
        files.write_text_atomically(
            self.spark,
            self._manifest_path(version),
            json.dumps(metadata, sort_keys=True),
        )

    def synchronize(self, source: DataFrame) -> None:
        """Make the table match ``source`` in one commit that inserts, updates and deletes only the rows that differ.

        Rows with the same partition and first key column are compared in a single task.
        """
        target = self.read()
        value_columns = [name for name in self.schema.names if name not in self.keys]

        def pack_values(df: DataFrame, side: str) -> DataFrame:
            return df.select(
                *self.keys, self._part(), struct(*value_columns).alias(side)
            )

        combined = pack_values(source, "new").unionByName(
            pack_values(target, "old"), allowMissingColumns=True
        )
        row_count = 2 * target.count() or source.count()
        old, new = col("old"), col("new")
        comparators = {
            name: (
                _approx_equal
                if self.schema[name].dataType == DOUBLE
                else _null_safe_equal
            )
            for name in value_columns
        }
        matched = old.isNotNull() & new.isNotNull()
        unchanged = reduce(
            and_,
            (equal(old[name], new[name]) for name, equal in comparators.items()),
            matched,
        )
        self.upsert(
            cluster_by_keys(
                combined, [self.keys[0], _PARTITION_COLUMN], row_count, self.keys[1:]
            )
            .groupBy(*self.keys, _PARTITION_COLUMN)
            .agg(
                *(first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
            )
            .filter(~unchanged)
            .select(
                *self.keys,
                coalesce(new, old).alias("_row"),
                new.isNull().alias(DELETED_COLUMN),
            )
            .select(*self.keys, "_row.*", DELETED_COLUMN)
        )

    def _sift(self, df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches for ``keys_df`` and definite non-matches, using a Bloom filter.

        Keys are cast to the table's types first, because the hash depends on the data type.
        """
        typed_keys = keys_df.select(
            *(
                col(key).try_cast(self.schema[key].dataType).alias(key)
                for key in self.keys
            )
        )
        return split_by_bloom_filter(
            df, self.keys, typed_keys.select(key_hash(self.keys))
        )

    def _part(self) -> Column:
        return (
            zeroifnull(expr(self.partitioning).cast("bigint"))
            .cast("string")
            .alias(_PARTITION_COLUMN)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:010d}.json"

    def _manifest(self, version: int) -> dict[str, list[str]]:
        if version < 0:
            return {}
        metadata = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        if metadata["partitioning"] != self.partitioning:
            raise ValueError(
                f"{self.path} is partitioned by {metadata['partitioning']}, not by {self.partitioning}"
            )
        return metadata["partitions"]

    def _write(
        self, df: DataFrame, folder: str, version: int, rebalance: bool = True
    ) -> list[str]:
        """Write ``df`` to a subfolder of the table, sorted by key, and return the partitions written."""
        deleted_col = (
            col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        )
        version_col = lit(version).cast("bigint").alias("_version")
        output_df = df.select(
            *self.schema.names,
            deleted_col.alias(DELETED_COLUMN),
            version_col,
            self._part(),
        )
        path = f"{self.path}/{folder}"
        sorted_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN) if rebalance else output_df
        ).sortWithinPartitions(_PARTITION_COLUMN, *self.keys)
        files.overwrite_writer(sorted_df, path).parquet(
            path, partitionBy=_PARTITION_COLUMN
        )
        return [
            name.partition("=")[2]
            for name in files.list_names(self.spark, path)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _current_rows(self, manifest: Manifest) -> DataFrame:
        def scan(layers: slice) -> DataFrame:
            paths = (
                f"{self.path}/{name}/{_PARTITION_COLUMN}={part}"
                for part in manifest
                for name in manifest[part][layers]
            )
            return self.spark.read.schema(
                StructType(self.schema.fields + _CHANGE_COLUMNS.fields)
            ).parquet(*paths)

        num_layers = max(map(len, manifest.values()), default=0)
        if not num_layers:
            return local_table(self.spark, [], self.schema)
        df = scan(slice(1))
        if num_layers > 1:
            changelog = scan(slice(1, None))
            latest_changes = (
                keep_last(changelog, self.keys, "_version")
                if num_layers > 2
                else changelog
            )
            candidates, unmatched = self._sift(df, changelog)
            false_positives = join_on_keys(
                candidates, changelog.select(*self.keys), self.keys, "anti"
            )
            df = unmatched.unionByName(false_positives).unionByName(latest_changes)
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)


def _null_safe_equal(old: Column, new: Column) -> Column:
    return old.eqNullSafe(new)


def _approx_equal(old: Column, new: Column) -> Column:
    """Compare doubles with a relative tolerance, since floating-point rounding depends on summation order."""
    return coalesce(F.abs(old - new) <= 1e-12 * F.abs(new), old.eqNullSafe(new))
