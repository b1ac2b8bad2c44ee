"""Feature encoding: convert the columns of the modelling table into model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    stddev_pop,
    when,
)

from hitcurve.concurrency import run_concurrently
from hitcurve.functions.numeric import is_non_constant
from hitcurve.learning.schemes import NUMERIC_FEATURES, FeatureScheme
from hitcurve.operators.scaling import category_levels, one_hot


@dataclass(frozen=True)
class FeatureEncoder:
    """The mean and population standard deviation of each numeric feature, and the known continents.

    The scale of a constant feature is ``None``.
    """

    means: dict[str, float | None]
    scales: dict[str, float | None]
    continents: list[str]

    @classmethod
    def fit(
        cls, prepared: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> "FeatureEncoder":
        """Fit the encoder on rows of the modelling table."""
        stats_df = prepared.agg(
            *(
                array(avg(name), when(is_non_constant(name), stddev_pop(name))).alias(
                    name
                )
                for name in features
            )
        )
        stats_row, continents = run_concurrently(
            prepared.sparkSession,
            stats_df.first,
            lambda: category_levels(prepared, "continent"),
        )
        means, scales = (dict(zip(features, values)) for values in zip(*stats_row))
        return cls(means, scales, continents)

    def standardized(self, feature: str) -> Column:
        """Return the feature's z-score. Nulls and constant features map to 0."""
        if not self.scales[feature]:
            return lit(0.0)
        return coalesce(
            (col(feature) - self.means[feature]) / self.scales[feature], lit(0.0)
        )

    def continent_code(self) -> Column:
        """Return the continent's zero-based category index, or null if the continent is null or unknown."""
        position = array_position(
            lit(self.continents).cast("array<string>"), col("continent")
        )
        return when(position > 0, position - 1).cast("int")

    def inputs(self, scheme: FeatureScheme) -> dict[str, Column]:
        """Return the scheme's model inputs by name: standardized features, then unscaled continent indicators."""
        continents = self.continents if scheme.with_continent else []
        flags = zip(continents, one_hot("continent", continents))
        indicators = {f"continent_{name}": flag.cast("double") for name, flag in flags}
        return {name: self.standardized(name) for name in scheme.numeric} | indicators

    def vector(self, scheme: FeatureScheme) -> Column:
        """Return the scheme's model inputs as a Spark ML vector."""
        return array_to_vector(array(*self.inputs(scheme).values()))
