"""Parquet readers for the five input tables in a data folder, and writers for job output."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitcurve.concurrency import parallel_map
from hitcurve.sources import schemas
from hitcurve.sources.files import overwrite_writer


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def conform_to_schema(rows: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Trim the column names, then select and cast the columns in ``schema``. Raises if any are missing."""
    rows = rows.toDF(*(name.strip() for name in rows.columns))
    missing = [name for name in schema.names if name not in rows.columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    return rows.to(schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and enforce ``schema``."""
    return conform_to_schema(spark.read.parquet(path), schema, path)


def read_chart(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw chart. If ``entry_id`` is missing, as in ingestion output, ``line_id`` is used instead."""
    df = spark.read.parquet(path)
    if "entry_id" not in df.columns:
        df = df.withColumnRenamed("line_id", "entry_id")
    return conform_to_schema(df, schemas.CHART_ENTRIES, path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as model fits. Using Arrow embeds them in the query plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, and return a DataFrame that reads it back."""
    overwrite_writer(rows, path).options(**options).parquet(
        path, partitionBy=list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build independent tables in parallel, and write each to a subfolder named after it."""
    tables = parallel_map(
        spark, lambda name: write_table(builders[name](), f"{folder}/{name}"), builders
    )
    return dict(zip(builders, tables))


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw chart: one row per song, day and credited artist."""
    return read_chart(spark, table_path(data_dir, "chart_entries"))


def chart_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new and restated chart rows, which may include duplicate deliveries."""
    return read_table(
        spark, table_path(data_dir, "chart_deliveries"), schemas.CHART_DELIVERIES
    )


def chart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the delimited export files, one row per line."""
    return read_table(spark, table_path(data_dir, "chart_lines"), schemas.CHART_LINES)


def release_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue service's responses to release date lookups."""
    return read_table(
        spark, table_path(data_dir, "release_lookups"), schemas.RELEASE_LOOKUPS
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read holdout examples scored by externally trained classifiers."""
    return read_table(
        spark, table_path(data_dir, "holdout_scores"), schemas.HOLDOUT_SCORES
    )
