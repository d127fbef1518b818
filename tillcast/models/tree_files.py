"""Convert trees to an MLlib ensemble through its saved model format, the only way to load nodes in bulk."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.models.histograms import Binning, Tree
from tillcast.sources.scratch import Workspace, new_temp_folder
from tillcast.sources.tables import create_small_df


def as_ensemble(
    spark: SparkSession,
    trees: Sequence[tuple[Tree, float]],
    binning: Binning,
    params: dict,
) -> GBTRegressionModel:
    """Build an MLlib model from weighted trees, preserving node counts, values and gains.

    Impurities are not needed to evaluate splits, so they are set to NaN.
    """

    def build_metadata(class_name: str, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        param_maps = {
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        return json.dumps({**header, "timestamp": 0, **param_maps, **extra})

    is_split = F.col("feature") >= 0
    nan = F.lit(float("nan"))
    split = F.struct(
        F.col("feature").cast("int").alias("featureIndex"),
        F.when(is_split, F.array("threshold"))
        .otherwise(F.array())
        .alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        F.col("id").cast("int").alias("id"),
        "prediction",
        nan.alias("impurity"),
        F.array("n_rows", "total", nan).alias("impurityStats"),
        F.col("n_rows").cast("bigint").alias("rawCount"),
        "gain",
        F.when(is_split, F.col("left")).otherwise(-1).cast("int").alias("leftChild"),
        F.when(is_split, F.col("left") + 1)
        .otherwise(-1)
        .cast("int")
        .alias("rightChild"),
        split.alias("split"),
    )
    tree_table = pa.concat_tables(
        _tree_to_node_table(tree, binning) for tree, _ in trees
    )
    nodes_df = spark.createDataFrame(
        tree_table.append_column("treeID", pa.array(range(len(trees)), pa.int32()))
    )
    nodes_df = nodes_df.select(
        "treeID", F.inline(F.arrays_zip(*tree_table.column_names))
    )
    tree_metadata = [
        (i, build_metadata("DecisionTreeRegressionModel"), weight)
        for i, (_, weight) in enumerate(trees)
    ]
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=len(binning.edges), numTrees=len(trees)
    )
    with Workspace(spark):
        path = new_temp_folder(spark, "trees")
        nodes_df.select("treeID", node.alias("nodeData")).write.parquet(f"{path}/data")
        tree_metadata_df = create_small_df(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
        create_small_df(spark, [(model_metadata,)], "value string").write.text(
            f"{path}/metadata"
        )
        return GBTRegressionModel.load(path)


def _tree_to_node_table(tree: Tree, binning: Binning) -> pa.Table:
    splits = zip(tree.features.tolist(), tree.last_bins.tolist())
    columns = {
        "id": np.arange(len(tree.cells)),
        "prediction": tree.values,
        "n_rows": tree.cells.real.copy(),
        "total": tree.cells.imag.copy(),
        "gain": tree.gains,
        "left": tree.left,
        "feature": tree.features,
        "threshold": np.array(
            [
                binning.edges[feature][bin_no] if feature >= 0 else 0.0
                for feature, bin_no in splits
            ]
        ),
    }
    return pa.table({name: [values] for name, values in columns.items()})
