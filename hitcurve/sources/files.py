"""Hadoop file system helpers for inspecting paths and safely overwriting output."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Entries that Spark writes to a table folder: data files, markers, checksums and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*|_.*|\..*\.crc|\w+=.*")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if exists(spark, path) or not file_system.rename(
        temp_path, resolve_hadoop_path(spark, path)[1]
    ):
        raise FileExistsError(f"{path} was written by someone else")


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path`` and writes a ``_SUCCESS`` marker on completion.

    Raises ``FileExistsError`` if the folder contains anything other than Spark output.
    """
    unexpected = [
        name
        for name in list_names(df.sparkSession, path)
        if not _TABLE_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of an earlier result"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
