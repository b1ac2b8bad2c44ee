"""Forecasting outside the study: fit a model on all months with known targets, save it and score new rows."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    date_add,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
)

from hitcurve.evaluation.summary import measure
from hitcurve.functions.dates import SECONDS_PER_DAY, month_label
from hitcurve.functions.numeric import indicator, sigmoid
from hitcurve.learning import logistic, scoring
from hitcurve.learning.classifiers import Logistic
from hitcurve.learning.encoding import FeatureEncoder
from hitcurve.learning.examples import Examples, Split
from hitcurve.learning.schemes import NUMERIC_FEATURES, FeatureScheme
from hitcurve.operators.dedup import keep_first
from hitcurve.operators.joins import join_lookup
from hitcurve.sources.tables import local_table, write_table

_SAVED_MODEL_SCHEMA = (
    "scheme struct<number: int, numeric: array<string>, with_continent: boolean>, "
    "means map<string, double>, scales map<string, double>, continents array<string>, "
    "weights array<double>, intercept double"
)


@dataclass(frozen=True)
class PopularityModel:
    """A logistic regression with its feature encoder. ``weights`` is ``None`` if the model couldn't be fitted."""

    scheme: FeatureScheme
    encoder: FeatureEncoder
    weights: list[float] | None
    intercept: float | None

    name = "logistic"

    @classmethod
    def fit(
        cls,
        prepared: DataFrame,
        scheme: FeatureScheme,
        model: Logistic = Logistic(),
        written: bool = False,
    ) -> "PopularityModel":
        """Fit on the rows before the table's latest month, since that month's targets are still unknown.

        Set ``written`` if the table is already materialized, to avoid copying its training rows.
        """
        encoder = FeatureEncoder.fit(prepared)
        train_df = prepared.filter(col("chart_date") < lit(latest_month(prepared)))
        splits = [Split(fold=1, train=(0,), test=1)]
        examples = Examples.encode(
            train_df, encoder.inputs(scheme), lit(0), splits, written
        )
        fits = examples.fits(model)
        if scoring.check_training_data(examples, fits[0]):
            return cls(scheme, encoder, None, None)
        (fitted,) = logistic.fit(examples, fits)
        return cls(scheme, encoder, fitted.weights, fitted.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PopularityModel":
        """Load a model written by :meth:`save`."""
        saved = spark.read.schema(_SAVED_MODEL_SCHEMA).parquet(path).first()
        scheme = FeatureScheme(
            saved.scheme.number,
            tuple(saved.scheme.numeric),
            saved.scheme.with_continent,
        )
        return cls(
            scheme,
            FeatureEncoder(saved.means, saved.scales, saved.continents),
            saved.weights,
            saved.intercept,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights, scaling statistics and continents as a one-row table, overwriting any existing model."""
        encoder = self.encoder
        row = (
            asdict(self.scheme),
            encoder.means,
            encoder.scales,
            encoder.continents,
            self.weights,
            self.intercept,
        )
        write_table(local_table(spark, [row], _SAVED_MODEL_SCHEMA), path)

    def probability(self) -> Column:
        """Return the probability of target 1 from a row's unscaled features, or null if the model has no weights."""
        if self.weights is None:
            return lit(None).cast("double")
        terms = (
            value * weight
            for value, weight in zip(
                self.encoder.inputs(self.scheme).values(), self.weights
            )
        )
        return sigmoid(sum(terms, lit(self.intercept)))


def latest_month(prepared: DataFrame) -> date | None:
    """Return the first day of the table's latest month."""
    return prepared.agg(trunc(F.max("chart_date"), "month")).first()[0]


def current_songs(prepared: DataFrame) -> DataFrame:
    """Return the latest row for each song that charts in the table's latest month."""
    rows = prepared.filter(col("chart_date") >= lit(latest_month(prepared)))
    latest_first = struct(-unix_date("chart_date"), "entry_id")
    return keep_first(
        rows.select(
            "song_id", "entry_id", "chart_date", "continent", *NUMERIC_FEATURES
        ),
        ["song_id"],
        latest_first,
    )


def next_month(songs: DataFrame, model: PopularityModel) -> DataFrame:
    """Predict the probability that each song from :func:`current_songs` is popular in the following month."""
    return _predict(songs, model).select(
        "song_id",
        "entry_id",
        "chart_date",
        month_label(add_months("chart_date", 1)).alias("forecast_month"),
        lit(model.name).alias("model_name"),
        "score",
        "predicted",
    )


def forecast_recursive(
    songs: DataFrame, model: PopularityModel, steps: int = 3, step_days: int = 30
) -> DataFrame:
    """Forecast several steps ahead, feeding each prediction into the next step as the song's popularity.

    A song's forecasts depend on no other row, so the steps run as chained projections in a single pass.
    """
    for step in range(1, steps + 1):
        result = struct(
            lit(step).alias("step"),
            date_add("chart_date", step * step_days).alias("forecast_date"),
            col("popularity").alias("popularity_in"),
            col("popularity_lag_1").alias("lag_in"),
            "score",
            "predicted",
        )
        songs = _predict(songs, model).withColumns(
            {
                f"step_{step}": result,
                "popularity_lag_1": col("popularity"),
                "popularity": col("predicted"),
                "chart_epoch": col("chart_epoch") + step_days * SECONDS_PER_DAY,
            }
        )
    return songs.select(
        "song_id", inline(array(*(f"step_{step}" for step in range(1, steps + 1))))
    )


def with_actuals(
    forecasts: DataFrame,
    base_month: date | None,
    months: DataFrame,
    last_day: date | None,
) -> DataFrame:
    """Keep the :func:`forecast_recursive` rows whose month has ended by ``last_day``, and add the ``actual`` class.

    ``months`` holds the ``popularity`` per song and ``month``. A song that didn't chart counts as not popular.
    """
    elapsed = forecasts.withColumn(
        "month", add_months(lit(base_month).cast("date"), col("step"))
    )
    elapsed = elapsed.filter(F.last_day("month") <= lit(last_day))
    actuals = months.select("song_id", "month", col("popularity").alias("actual"))
    labelled = join_lookup(elapsed, actuals, ["song_id", "month"], actual=0)
    return labelled.withColumn("outcome_month", month_label("month")).drop("month")


def evaluate_forecast_steps(labelled: DataFrame) -> DataFrame:
    """Compute counts, accuracy, AUC and no-change baseline accuracy per step of the :func:`with_actuals` output."""
    keys = ["step", "outcome_month"]
    predictions = labelled.select(
        *keys, "score", *(col(name).cast("boolean") for name in ("actual", "predicted"))
    )
    baseline_accuracy = avg(indicator(col("actual") == col("popularity_now"))).alias(
        "no_change_accuracy"
    )
    initial = labelled.filter(col("step") == 1).select(
        "song_id", col("popularity_in").alias("popularity_now")
    )
    metrics = measure(predictions, keys).select(
        *keys, "positives", "negatives", "tp", "fp", "accuracy", "auc"
    )
    return join_lookup(
        metrics,
        join_lookup(labelled, initial, ["song_id"])
        .groupBy(*keys)
        .agg(baseline_accuracy),
        keys,
    )


def _predict(rows: DataFrame, model: PopularityModel) -> DataFrame:
    """Add the ``score`` and ``predicted`` columns. The result is empty if the model has no weights."""
    scored = rows.filter(lit(model.weights is not None)).withColumn(
        "score", model.probability()
    )
    return scored.withColumn("predicted", indicator(col("score") > 0.5))
