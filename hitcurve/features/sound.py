"""Cleaning and encoding of acoustic features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hitcurve.functions.numeric import indicator
from hitcurve.operators.joins import join_on_keys
from hitcurve.operators.scaling import min_max_scale


def find_invalid_loudness_songs(chart: DataFrame) -> DataFrame:
    """Return songs whose loudness exceeds the valid maximum of 0 dB, with their ``max_loudness``."""
    return (
        chart.filter(col("loudness") > 0)
        .groupBy("song_id")
        .agg(F.max("loudness").alias("max_loudness"))
    )


def split_by_songs(chart: DataFrame, songs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the chart into rows that match ``songs`` on ``song_id`` and rows that don't."""
    song_ids = songs.select("song_id")
    return join_on_keys(chart, song_ids, ["song_id"], "semi"), join_on_keys(
        chart, song_ids, ["song_id"], "anti"
    )


def encode_acoustic_features(df: DataFrame) -> DataFrame:
    """Min-max scale loudness over ``df`` and binarize instrumentalness, which is mostly 0, replacing both columns."""
    return (
        min_max_scale(df, ["loudness"])
        .withColumnRenamed("loudness", "loudness_normalized")
        .withColumn("instrumentalness_binary", indicator(col("instrumentalness") > 0))
        .drop("instrumentalness")
    )
