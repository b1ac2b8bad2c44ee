"""Export the trees of a Spark ML model so that its smaller variants can be scored without refitting."""

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, get, lit, when

from hitcurve.functions.numeric import ratio_or_zero
from hitcurve.learning.trees.ensemble import TreeEnsemble
from hitcurve.workspace import intermediate_folder, scratch

# At 44 bytes per node, this keeps the broadcast ensemble below 100 MB.
MAX_NODES = 2_000_000


def export_trees(
    spark: SparkSession, model: Model, max_nodes: int = MAX_NODES
) -> TreeEnsemble:
    """Save the model and load its node table as a ``TreeEnsemble``. Raise ValueError if it exceeds ``max_nodes``."""
    is_single_tree = isinstance(model, DecisionTreeClassificationModel)
    is_boosted = isinstance(model, GBTClassificationModel)
    num_nodes = model.numNodes if is_single_tree else model.totalNumNodes
    if num_nodes > max_nodes:
        raise ValueError(
            f"the model has {num_nodes} nodes, more than {max_nodes}; lower its depth or max_fit_rows"
        )

    with scratch(spark):
        path = intermediate_folder(spark, "tree-model")
        model.save(path)
        nodes_df = spark.read.parquet(f"{path}/data")
        nodes_df = (
            nodes_df.withColumn("treeID", lit(0))
            if is_single_tree
            else nodes_df.select("treeID", "nodeData.*")
        )
        class_counts = col("impurityStats")
        is_internal = col("leftChild") >= 0
        nodes = nodes_df.select(
            "treeID",
            "id",
            when(is_internal, col("split.featureIndex")).otherwise(0),
            when(is_internal, get("split.leftCategoriesOrThreshold", 0)).otherwise(0.0),
            *(
                when(is_internal, col(child)).otherwise(col("id"))
                for child in ("leftChild", "rightChild")
            ),
            (
                col("prediction")
                if is_boosted
                else ratio_or_zero(class_counts[1], class_counts[0] + class_counts[1])
            ),
            "rawCount",
        ).toArrow()

    sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, left, right, value, row_count = (
        column.to_numpy() for column in sorted_nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    if is_boosted:
        # Spark ML's GBT margin is half the log odds.
        value = 2 * np.array(model.treeWeights)[tree_id] * value
    return TreeEnsemble(
        roots,
        feature,
        threshold,
        roots[tree_id] + left,
        roots[tree_id] + right,
        value,
        row_count,
    )
