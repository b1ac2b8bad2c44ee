"""Fast path for late boosting rounds in which every tree is a single leaf.

A single-leaf tree shifts every row's margin by the same amount. One aggregation therefore gives the gradients for all
these rounds and shows whether any of them could split on a feature. Spark ML would need one full scan per round.
"""

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, tanh

from hitcurve.learning.classifiers import BoostedTrees

# tanh(margin + shift) is a power series in tanh(margin). Up to this shift, higher-order terms are below rounding error.
_NUM_POWERS = 24
_MAX_SHIFT = 0.2

# Fall back to Spark ML when a gain is within this relative tolerance of ``min_gain``.
_GAIN_TOLERANCE = 1e-6


def estimate_margin_shift(
    train_df: DataFrame, partial_model: GBTClassificationModel, model: BoostedTrees
) -> float | None:
    """Return the margin shift added by the rounds after ``partial_model``, or None if any of them might split.

    ``train_df`` holds the binned ``features``, ``label`` and ``weight`` that ``partial_model`` was fitted on.
    """
    sums = _cumulative_bin_sums(train_df, partial_model)
    label_sums = sums[:, 0]
    left_weights = sums[:, 1]
    power_sums = sums[:, 2:]
    total_idx = left_weights.argmax()
    right_weights = left_weights[total_idx] - left_weights
    is_valid_split = np.minimum(left_weights, right_weights) >= model.min_leaf

    shift = 0.0
    for _ in range(partial_model.getNumTrees, model.rounds):
        tanh_shift = np.tanh(shift)
        expected = tanh_shift * left_weights + (1 - tanh_shift**2) * (
            power_sums @ (-tanh_shift) ** np.arange(_NUM_POWERS)
        )
        residuals = 2 * (label_sums - expected)
        mean_residual = residuals[total_idx] / left_weights[total_idx]
        gains = (residuals - mean_residual * left_weights)[is_valid_split] ** 2 / (
            left_weights * right_weights
        )[is_valid_split]
        if (
            abs(shift) > _MAX_SHIFT
            or (gains >= model.min_gain * (1 - _GAIN_TOLERANCE)).any()
        ):
            return None
        shift += model.rate * float(mean_residual)
    return shift


def _cumulative_bin_sums(
    train_df: DataFrame, partial_model: GBTClassificationModel
) -> np.ndarray:
    """Compute cumulative weighted sums of the signed label and the powers of tanh(margin), per feature and bin."""
    margin = vector_to_array("rawPrediction")[1]
    scored_df = partial_model.transform(train_df).withColumn("expected", tanh(margin))
    terms = [
        2 * col("label") - 1,
        *(F.pow("expected", power) for power in range(_NUM_POWERS + 1)),
    ]
    sum_cols = [f"_sum_{i}" for i in range(len(terms))]
    cumulative_window = Window.partitionBy("feature").orderBy("bin")
    sums_df = (
        scored_df.select(
            "features",
            *(
                (col("weight") * term).alias(name)
                for term, name in zip(terms, sum_cols)
            ),
        )
        .select(
            posexplode(vector_to_array("features")).alias("feature", "bin"), *sum_cols
        )
        .groupBy("feature", "bin")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(*(F.sum(name).over(cumulative_window).alias(name) for name in sum_cols))
    )
    return np.column_stack(sums_df.toArrow().columns)
