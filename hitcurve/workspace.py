"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing here lives on an executor alone, so losing one never loses a result.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, wraps
from pathlib import Path
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from hitcurve.session import session_settings
from hitcurve.sources.files import resolve_hadoop_path

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Intermediate directories registered for cleanup in the innermost ``scratch`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that lasts for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="hitcurve-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_local_folder().name).as_uri()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. An application's paths share a prefix so they can expire together."""
    return f"{shared_folder(spark)}/hitcurve-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession, label: str) -> str:
    """Return a new temporary path and register it for cleanup by the enclosing :func:`scratch` block, if any."""
    path = new_temp_folder(spark, label)
    _scratch_paths.get([]).append(path)
    return path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary path for the job's output."""
    return output_dir or new_temp_folder(spark, "output")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Use for wide tables whose readers benefit from column pruning."""
    spark = rows.sparkSession
    path = intermediate_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set the Parquet codec to Zstandard. Use for intermediate tables with as many rows as the chart."""
    return session_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"})


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the intermediate results written inside the block and delete only those on exit.

    Yields a ``materialize`` function bound to the outer context, for results that must outlive the block.
    """
    materialize_in_outer_context = partial(copy_context().run, materialize)
    cleanup_paths: list[str] = []
    token = _scratch_paths.set(cleanup_paths)
    try:
        yield materialize_in_outer_context
    finally:
        _scratch_paths.reset(token)
        for path in cleanup_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def cleans_up(
    job: Callable[Concatenate[SparkSession, Arguments], Result],
) -> Callable[Concatenate[SparkSession, Arguments], Result]:
    """Decorate a job to run in a :func:`scratch` block. Its result must not depend on its intermediate tables."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Result:
        with scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Use for narrow tables that are read in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
