"""Read and write the modelling table passed from preparation to training, as CSV files or a keyed table."""

import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import ArrayType, StructField, StructType

from hitcurve.functions.parsing import RFC_4180_QUOTING
from hitcurve.operators.scaling import category_levels
from hitcurve.sources.files import overwrite_writer
from hitcurve.sources.keyed_table import BY_CHART_MONTH, KeyedTable
from hitcurve.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    SONG_DAY_KEY,
    STRING,
    schema_of,
)

# The fixed columns. CSV files add one boolean column per continent; DataFrames add the continent_flags array.
PREPARED = schema_of(
    entry_id=BIGINT,
    chart_rank=INT,
    title=STRING,
    chart_date=DATE,
    danceability=DOUBLE,
    energy=DOUBLE,
    speechiness=DOUBLE,
    acousticness=DOUBLE,
    valence=DOUBLE,
    continent=STRING,
    points_total=INT,
    song_id=STRING,
    superstar=BOOLEAN,
    top50_counts=BIGINT,
    artist_points=DOUBLE,
    month_label=STRING,
    popularity=INT,
    popularity_lag_1=INT,
    popularity_lag_2=INT,
    popularity_lag_3=INT,
    target=INT,
    loudness_normalized=DOUBLE,
    instrumentalness_binary=INT,
    chart_epoch=BIGINT,
    release_epoch=BIGINT,
)
PREPARED_WITH_FLAGS = StructType(
    [
        *PREPARED.fields[:-2],
        StructField("continent_flags", ArrayType(BOOLEAN)),
        *PREPARED.fields[-2:],
    ]
)

# RFC 4180 quoting with whitespace preserved. An empty field is null, and a pair of quotes is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Titles can contain newlines, so the files aren't splittable. This keeps each one small enough for a single task.
_ROWS_PER_FILE = 500_000


def continent_column_names(continents: Sequence[str]) -> list[str]:
    """Return a ``continent_<value>`` column name for each continent.

    Spark column names are case-insensitive, so values that differ only by case also get an index.
    """
    name_counts = Counter(continent.lower() for continent in continents)
    return [
        (
            f"continent_{continent}"
            if name_counts[continent.lower()] == 1
            else f"continent{index}_{continent}"
        )
        for index, continent in enumerate(continents)
    ]


def write_prepared(
    prepared: DataFrame, continents: Sequence[str], path: str, compression: str = "none"
) -> None:
    """Write the modelling table as CSV, overwriting previous output. ``continents`` labels its ``continent_flags``."""
    flag_columns = (
        col("continent_flags")[index].alias(name)
        for index, name in enumerate(continent_column_names(continents))
    )
    writer = overwrite_writer(prepared.select(*PREPARED.names, *flag_columns), path)
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, compression=compression, **_CSV_OPTIONS
    )


def open_prepared_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed modelling table that refresh jobs maintain at ``path``. It need not exist yet."""
    return KeyedTable(spark, path, SONG_DAY_KEY, PREPARED_WITH_FLAGS, BY_CHART_MONTH)


def read_prepared(spark: SparkSession, path: str) -> DataFrame:
    """Read the keyed table or CSV files with the declared schema. Fails on an invalid header or a malformed row."""
    table = open_prepared_table(spark, path)
    if table.version() >= 0:
        return table.read()
    flag_names = [
        f"_flag_{index}" for index in range(len(_read_flag_names(spark, path)))
    ]
    schema = StructType(
        PREPARED.fields + [StructField(name, BOOLEAN) for name in flag_names]
    )
    df = _csv_reader(spark).schema(schema).csv(path)
    return df.withColumn(
        "continent_flags", array(*flag_names).cast("array<boolean>")
    ).select(*PREPARED_WITH_FLAGS.names)


def read_continents(spark: SparkSession, path: str) -> list[str]:
    """Return the continents encoded in ``continent_flags``. For CSV files, they are parsed from the header."""
    table = open_prepared_table(spark, path)
    if table.version() >= 0:
        return category_levels(table.read(), "continent")
    return [name.partition("_")[2] for name in _read_flag_names(spark, path)]


def _read_flag_names(spark: SparkSession, path: str) -> list[str]:
    header = _csv_reader(spark).csv(path).columns
    if header[: len(PREPARED)] != PREPARED.names:
        raise ValueError(
            f"{path} is not a prepared table: its columns are {', '.join(header)}"
        )
    return header[len(PREPARED) :]


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads empty strings as null by default, so set nullValue to a sentinel that never occurs in the data.
    options = _CSV_OPTIONS | RFC_4180_QUOTING | {"nullValue": uuid.uuid4().hex}
    return spark.read.options(multiLine=True, mode="FAILFAST", **options)
