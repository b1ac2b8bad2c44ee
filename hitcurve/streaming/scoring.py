"""Streaming inference of next month's popularity for delivered chart rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, max_by

from hitcurve.concurrency import parallel_map
from hitcurve.features import artists
from hitcurve.features.modelling_table import prepare
from hitcurve.functions.dates import epoch_seconds, month_index
from hitcurve.functions.ranks import popularity_label
from hitcurve.learning.examples import materialize_features
from hitcurve.learning.forecast import PopularityModel
from hitcurve.learning.schemes import WITHOUT_ACOUSTICS
from hitcurve.operators.joins import join_lookup
from hitcurve.sources import files
from hitcurve.sources.keyed_table import hash_partitioning
from hitcurve.sources.schemas import BIGINT, DOUBLE, INT, schema_of
from hitcurve.sources.tables import write_table
from hitcurve.streaming.jobs import StreamJob, upsert_job

SCORED_DELIVERIES = schema_of(
    delivery_id=BIGINT,
    points_total=INT,
    top50_counts=BIGINT,
    artist_points=DOUBLE,
    popularity=INT,
    popularity_lag_1=INT,
    chart_epoch=BIGINT,
    release_epoch=BIGINT,
    score=DOUBLE,
)

# Schemas of the historical feature lookup tables, by name. Columns shared with the input records are the join keys.
_HISTORY_SCHEMAS = {
    "artists": "artist string, top50_counts bigint",
    "songs": "song_id string, artist_points double, release_epoch bigint",
    "popular_titles": "title string, title_popularity int",
    "song_months": "song_id string, previous_month int, popularity_lag_1 int",
}


def publish_model(chart: DataFrame, folder: str) -> None:
    """Write the scoring artifacts for the historical chart: feature lookup tables first, the fitted model last."""
    spark = chart.sparkSession
    prepared = materialize_features(prepare(chart).rows, "song_id", "title")
    releases = chart.groupBy("song_id").agg(
        epoch_seconds(F.min("release_date")).alias("release_epoch")
    )
    points = prepared.groupBy("song_id").agg(
        F.max("artist_points").alias("artist_points")
    )
    lookups = {
        "artists": artists.hit_counts(chart).select(
            "artist", col("top50_rows").alias("top50_counts")
        ),
        "songs": join_lookup(points, releases, ["song_id"]),
        "popular_titles": (
            prepared.filter(col("popularity") == 1)
            .groupBy("title")
            .agg(F.max("popularity").alias("title_popularity"))
        ),
        "song_months": prepared.groupBy(
            "song_id", month_index("chart_date").alias("previous_month")
        ).agg(max_by("popularity", "entry_id").alias("popularity_lag_1")),
    }
    parallel_map(
        spark, lambda name: write_table(lookups[name], f"{folder}/{name}"), lookups
    )
    PopularityModel.fit(prepared, WITHOUT_ACOUSTICS).save(spark, f"{folder}/model")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`publish_model` has completed for ``folder``."""
    return files.is_write_complete(spark, f"{folder}/model")


def score_deliveries(
    deliveries: DataFrame, model_folder: str, output: str
) -> StreamJob:
    """Deduplicate deliveries by id, and append them with their features and score to ``scored_deliveries``."""
    spark = deliveries.sparkSession
    model = PopularityModel.load(spark, f"{model_folder}/model")
    lookups = [
        spark.read.schema(schema).parquet(f"{model_folder}/{name}")
        for name, schema in _HISTORY_SCHEMAS.items()
    ]
    records = deliveries.select(
        "delivery_id",
        "song_id",
        "artist",
        "title",
        "points_total",
        epoch_seconds("chart_date").alias("chart_epoch"),
        (month_index("chart_date") - 1).alias("previous_month"),
    )

    def score_batch(batch_df: DataFrame) -> DataFrame:
        for lookup in lookups:
            batch_df = join_lookup(
                batch_df,
                lookup,
                [name for name in lookup.columns if name in records.columns],
            )
        return (
            batch_df.fillna(0, ["top50_counts", "artist_points", "popularity_lag_1"])
            .withColumn(
                "popularity",
                greatest(popularity_label(col("points_total")), "title_popularity"),
            )
            .withColumn("score", model.probability())
            .to(SCORED_DELIVERIES)
        )

    deduplicated = records.dropDuplicates(["delivery_id"])
    return upsert_job(
        deduplicated,
        f"{output}/scored_deliveries",
        ["delivery_id"],
        hash_partitioning("delivery_id"),
        score_batch,
    )
