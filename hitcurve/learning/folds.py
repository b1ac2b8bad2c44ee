"""Time-series cross-validation folds, so that no model is tested on rows older than its training data.

Rows are split into consecutive blocks, numbered from 0 in the column ``test_fold``. Fold f tests on block f and
trains on all blocks before it, so one column describes all folds and no row has to be duplicated.

Splitting avoids a global sort: only the few boundary rows are looked up, and all other rows are compared with them
by date and entry id. That scans two or three columns several times, so pass a materialized table.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import chain, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from hitcurve.functions.numeric import indicator, integer_divide
from hitcurve.operators.distributions import label_combinations
from hitcurve.operators.joins import join_lookup
from hitcurve.operators.moments import moments, pool_moments
from hitcurve.operators.ordering import keys_at_positions, with_positions
from hitcurve.sources.tables import local_table

FOLD_COUNT = 5
BLOCK_COUNT = FOLD_COUNT + 1
FOLDS = tuple(range(1, FOLD_COUNT + 1))
FIRST_DAY_WITH_LAG = date(2017, 2, 1)
TIME_ORDER = ("chart_date", "entry_id")


def split_by_rows(rows: DataFrame) -> DataFrame:
    """Assign folds whose test sets have equal row counts. A boundary can fall within a day."""
    starts = [block.start for block in _expanding_blocks(rows.count())[1:] if block]
    boundaries = keys_at_positions(rows, ["chart_date"], "entry_id", starts)
    day, entry_id = map(col, TIME_ORDER)
    boundaries_reached = (
        (day > boundary.chart_date)
        | ((day == boundary.chart_date) & (entry_id >= boundary.entry_id))
        for boundary in boundaries.values()
    )
    return rows.withColumn("test_fold", sum(map(indicator, boundaries_reached), lit(0)))


def numbered_split_by_rows(rows: DataFrame) -> DataFrame:
    """Assign the same folds as :func:`split_by_rows` and add ``row_position``, which does require a sort."""
    numbered = with_positions(rows, TIME_ORDER, "row_position")
    boundaries_reached = (
        col("row_position") >= block.start
        for block in _expanding_blocks(numbered.count())[1:]
    )
    return numbered.withColumn(
        "test_fold", sum(map(indicator, boundaries_reached), lit(0))
    )


def split_by_days(rows: DataFrame, start: date = FIRST_DAY_WITH_LAG) -> DataFrame:
    """Assign folds by equal date ranges from ``start``, so that no day is split. Earlier rows are dropped."""
    day_offset = datediff("chart_date", lit(start))
    eligible = rows.filter(col("chart_date") >= start)
    day_count = eligible.agg(F.max(day_offset) + 1).first()[0] or 1
    return eligible.withColumn(
        "test_fold", integer_divide(BLOCK_COUNT * day_offset, day_count).cast("int")
    )


def with_roles(blocks: DataFrame) -> DataFrame:
    """Explode each row into one per ``fold`` that uses it, with its ``role`` in that fold: ``train`` or ``test``."""
    folds = sequence(greatest("test_fold", lit(1)), lit(FOLD_COUNT))
    role = when(col("fold") == col("test_fold"), "test").otherwise("train")
    return blocks.withColumn("fold", explode(folds)).withColumn("role", role)


def role_summary(folded: DataFrame) -> DataFrame:
    """Return the date range, row count and positive count per fold and role, including empty combinations."""
    block_stats = folded.groupBy("test_fold").agg(
        F.min("chart_date").alias("first_date"),
        F.max("chart_date").alias("last_date"),
        count("*").alias("fold_rows"),
        F.sum("target").alias("positives"),
    )
    role_stats = (
        with_roles(block_stats)
        .groupBy("fold", "role")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("fold_rows").alias("fold_rows"),
            F.sum("positives").alias("positives"),
        )
    )
    all_roles = label_combinations(
        folded.sparkSession, fold=FOLDS, role=["train", "test"]
    )
    return join_lookup(
        all_roles, role_stats, ["fold", "role"], fold_rows=0, positives=0
    )


def summarize_fold_periods(folded: DataFrame) -> DataFrame:
    """Pivot :func:`role_summary` to one row per fold."""
    return (
        role_summary(folded)
        .groupBy("fold")
        .agg(
            _value_for_role("train", "first_date").alias("train_from"),
            _value_for_role("train", "last_date").alias("train_to"),
            _value_for_role("test", "first_date").alias("test_from"),
            _value_for_role("test", "last_date").alias("test_to"),
            _value_for_role("train", "fold_rows").alias("train_rows"),
            _value_for_role("test", "fold_rows").alias("test_rows"),
            _value_for_role("train", "positives").alias("train_positives"),
            _value_for_role("test", "positives").alias("test_positives"),
        )
    )


def stratified_inner_folds(
    folded: DataFrame, chosen: Sequence[int] = FOLDS
) -> DataFrame:
    """Split each chosen ``fold``'s training rows per class into consecutive ``inner_fold`` blocks of equal size.

    A fold trains on the earliest rows of each class, so one ordering by class and time gives all fold boundaries.
    """
    counts = folded.groupBy("test_fold", "target").count().collect()
    ranges = {}
    for fold, target in product(chosen, (0, 1)):
        start = sum(size for _, label, size in counts if label < target)
        train_count = sum(
            size for block, label, size in counts if label == target and block < fold
        )
        boundaries = (
            start + (index * train_count + FOLD_COUNT - 1) // FOLD_COUNT
            for index in range(BLOCK_COUNT)
        )
        ranges |= {
            (fold, inner_fold, target): range(*ends)
            for inner_fold, ends in zip(FOLDS, pairwise(boundaries))
        }
    return _with_inner_folds(folded, ranges, ["target"])


def time_ordered_inner_folds(
    folded: DataFrame, chosen: Sequence[int] = FOLDS
) -> DataFrame:
    """Split each chosen ``fold``'s training rows into ``inner_fold`` blocks, as in :func:`split_by_rows`."""
    counts = folded.groupBy("test_fold").count().collect()
    ranges = {}
    for fold in chosen:
        train_count = sum(size for block, size in counts if block < fold)
        ranges |= {
            (fold, inner_fold): positions
            for inner_fold, positions in enumerate(_expanding_blocks(train_count))
        }
    return _with_inner_folds(folded, ranges, [])


def train_only_scaling(folded: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute scaling statistics per fold and feature from the training rows only, and the scaled test mean."""
    values = folded.unpivot(
        ["test_fold"],
        [col(name).cast("double") for name in features],
        "feature",
        "value",
    )
    block_moments = values.groupBy("test_fold", "feature").agg(*moments("value"))
    scale = when(_value_for_role("train", "variance") == 0, 1.0).otherwise(
        sqrt(_value_for_role("train", "variance"))
    )
    scaling_stats = (
        pool_moments(with_roles(block_moments), ["fold", "feature", "role"])
        .groupBy("fold", "feature")
        .agg(
            _value_for_role("train", "n").alias("train_values"),
            _value_for_role("train", "mean").alias("train_mean"),
            scale.alias("train_scale"),
            (
                (_value_for_role("test", "mean") - _value_for_role("train", "mean"))
                / scale
            ).alias("test_mean_scaled"),
        )
    )
    all_pairs = label_combinations(folded.sparkSession, fold=FOLDS, feature=features)
    return join_lookup(all_pairs, scaling_stats, ["fold", "feature"], train_values=0)


def _expanding_blocks(row_count: int) -> list[range]:
    """Return each block's position range when ``row_count`` rows are split evenly. The remainder goes to block 0."""
    block_size = row_count // BLOCK_COUNT
    ends = [
        row_count - block_size * blocks_after
        for blocks_after in reversed(range(BLOCK_COUNT))
    ]
    return [range(start, end) for start, end in pairwise([0, *ends])]


def _with_inner_folds(
    folded: DataFrame, ranges: Mapping[tuple, range], by: Sequence[str]
) -> DataFrame:
    """Assign training rows to inner folds with a range join.

    ``ranges`` maps ``(fold, inner_fold, *by)`` to a range of row positions, with rows ordered by ``by``, then time.
    """
    endpoints = {
        group: (positions[0], positions[-1])
        for group, positions in ranges.items()
        if positions
    }
    keys = keys_at_positions(
        folded, [*by, "chart_date"], "entry_id", chain(*endpoints.values())
    )
    key_type = "struct<chart_date: date, entry_id: bigint>"
    key_ranges = local_table(
        folded.sparkSession,
        (
            (*group, keys[first].asDict(), keys[last].asDict())
            for group, (first, last) in endpoints.items()
        ),
        "".join(f"{column} int, " for column in ("fold", "inner_fold", *by))
        + f"since {key_type}, until {key_type}",
    )
    return (
        with_roles(folded)
        .join(broadcast(key_ranges), ["fold", *by])
        .filter(struct(*TIME_ORDER).between(col("since"), col("until")))
        .select("fold", *folded.columns, "inner_fold")
    )


def _value_for_role(role: str, column: str) -> Column:
    """Return an aggregate expression that selects ``column`` from the group's single row with the given role."""
    return F.max(when(col("role") == role, col(column)))
