"""Explicit schemas for the input tables. Types are never inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Chart fields in export file order, as (column name, data type, header name).
CHART_FIELDS = (
    ("chart_rank", INT, "Rank"),
    ("title", STRING, "Title"),
    ("artists", STRING, "Artists"),
    ("chart_date", DATE, "Date"),
    ("danceability", DOUBLE, "Danceability"),
    ("energy", DOUBLE, "Energy"),
    ("loudness", DOUBLE, "Loudness"),
    ("speechiness", DOUBLE, "Speechiness"),
    ("acousticness", DOUBLE, "Acousticness"),
    ("instrumentalness", DOUBLE, "Instrumentalness"),
    ("valence", DOUBLE, "Valence"),
    ("artist_slot", STRING, "# of Artist"),
    ("artist", STRING, "Artist (Ind.)"),
    ("nationality_slot", STRING, "# of Nationality"),
    ("nationality", STRING, "Nationality"),
    ("continent", STRING, "Continent"),
    ("points_total", INT, "Points (Total)"),
    ("points_share", DOUBLE, "Points (Ind for each Artist/Nat)"),
    ("song_id", STRING, "id"),
    ("song_url", STRING, "Song URL"),
    ("release_date", DATE, "release_date"),
)
CHART_TYPES = {name: data_type for name, data_type, _ in CHART_FIELDS}

ACOUSTIC_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "valence",
)
NUMERIC_COLUMNS = ("chart_rank", "points_total", "points_share", *ACOUSTIC_FEATURES)

# A credit is one artist credited on one song on one chart date.
CREDIT_KEY = ("song_id", "chart_date", "artist")
SONG_DAY_KEY = ("song_id", "chart_date", "title")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CHART_ENTRIES = schema_of(entry_id=BIGINT, **CHART_TYPES)
CHART_DELIVERIES = schema_of(
    delivery_id=BIGINT,
    received_at=TIMESTAMP,
    **{
        name: data_type
        for name, data_type in CHART_TYPES.items()
        if name != "release_date"
    },
)
CHART_LINES = schema_of(
    line_id=BIGINT, file_name=STRING, field_sep=STRING, line_no=INT, line_text=STRING
)
RELEASE_LOOKUPS = schema_of(
    lookup_id=BIGINT,
    song_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    release_text=STRING,
)
HOLDOUT_SCORES = schema_of(
    score_id=BIGINT,
    scheme=INT,
    model_name=STRING,
    fold=INT,
    actual=BOOLEAN,
    predicted=BOOLEAN,
    score=DOUBLE,
)
