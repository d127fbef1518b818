"""Export a saved forecaster's trees as a flat table for auditing and scoring in external tools."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.ensembles import read_tree_nodes
from tillcast.models.forecaster import Forecaster


def tree_nodes(spark: SparkSession, forecaster: Forecaster) -> DataFrame:
    """Return one row per `tree_no` and `node_no`, both 1-based. The children of node k are 2k and 2k + 1.

    Split nodes have a 0-based `feature_no`, a `feature_name` and a `threshold`; values <= the threshold go to 2k.
    Leaves have a `leaf_value` scaled by the tree weight, so a row's leaf values sum to its prediction on the
    forecaster's `target_scale`. `n_features` is the length of the feature vector.
    """

    def assign_node_numbers(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        left = tree["leftChild"].to_numpy()
        right = tree["rightChild"].to_numpy()
        node_numbers = np.ones(len(tree), np.int32)
        level = np.array([0])
        while len(splits := level[left[level] >= 0]):
            level = np.concatenate([left[splits], right[splits]])
            node_numbers[level] = np.concatenate(
                [2 * node_numbers[splits], 2 * node_numbers[splits] + 1]
            )
        return tree.drop_columns(["id", "leftChild", "rightChild"]).append_column(
            "node_no", pa.array(node_numbers)
        )

    is_split = F.col("leftChild") >= 0
    weight = F.lit(forecaster.ensemble.treeWeights)[F.col("treeID")]
    nodes_df = read_tree_nodes(spark, forecaster.trees_path).select(
        *("id", "leftChild", "rightChild"),
        (F.col("treeID") + 1).alias("tree_no"),
        F.when(is_split, F.col("split.featureIndex")).alias("feature_no"),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias(
            "threshold"
        ),
        F.when(~is_split, weight * F.col("prediction")).alias("leaf_value"),
    )
    schema = (
        "tree_no int, feature_no int, threshold double, leaf_value double, node_no int"
    )
    names_df = forecaster.features.describe(forecaster.matrix.inputs).withColumnRenamed(
        "position_no", "feature_no"
    )
    return (
        nodes_df.groupBy("tree_no")
        .applyInArrow(assign_node_numbers, schema)
        .join(names_df, "feature_no", "left")
        .select(
            *(
                "tree_no",
                "node_no",
                "feature_no",
                "feature_name",
                "threshold",
                "leaf_value",
            ),
            F.lit(forecaster.matrix.size).alias("n_features"),
            F.lit(forecaster.settings.target_scale).alias("target_scale"),
        )
    )
