"""Utilities to decompose, build and incrementally evaluate MLlib tree ensembles.

Input DataFrames are expected to have the columns `features` (a vector), `sales_amount` and `side`.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.scales import TargetScale
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.splits import is_train
from tillcast.session import arrow_batches_by_rows
from tillcast.sources.scratch import new_temp_folder

NODE_ORDER = [("treeID", "ascending"), ("id", "ascending")]


class WeightedTree(NamedTuple):
    tree: DecisionTreeRegressionModel
    weight: float


class RoundError(NamedTuple):
    """Training and validation RMSPE after a boosting round, as fractions computed on the original sales scale."""

    train_rmspe: float
    valid_rmspe: float | None


def get_weighted_trees(ensemble: GBTRegressionModel) -> list[WeightedTree]:
    return [WeightedTree(*pair) for pair in zip(ensemble.trees, ensemble.treeWeights)]


def build_ensemble(
    spark: SparkSession, trees: Sequence[WeightedTree]
) -> GBTRegressionModel:
    """Combine fitted trees into a single MLlib ensemble."""
    return GBTRegressionModel(_build_java_ensemble(spark, trees))


def with_predicted_sales(
    rows: DataFrame, ensemble: GBTRegressionModel, scale: TargetScale
) -> DataFrame:
    """Add the raw `prediction` column and its value on the original sales scale, `predicted_sales`."""
    return ensemble.transform(rows).withColumn(
        "predicted_sales", scale.to_sales(F.col("prediction"))
    )


def accumulate_predictions(rows: DataFrame, trees: Sequence[WeightedTree]) -> DataFrame:
    """Add the trees' weighted predictions to the running total in the `output` column."""
    if not trees:
        return rows
    if all(tree.numNodes == 1 for tree, _ in trees):
        # Single-leaf trees predict a constant, so there is no need to assemble feature vectors.
        constant = sum(
            weight * tree.predict(Vectors.zeros(tree.numFeatures))
            for tree, weight in trees
        )
        return rows.withColumn("output", F.col("output") + constant)
    scored_df = DataFrame(
        _build_java_ensemble(rows.sparkSession, trees).transform(rows._jdf),
        rows.sparkSession,
    )
    return scored_df.withColumn("output", F.col("output") + F.col("prediction")).drop(
        "prediction"
    )


def _build_java_ensemble(spark: SparkSession, trees: Sequence[WeightedTree]):
    """Build a Java GBTRegressionModel through Py4J, since only the JVM API exposes this constructor."""
    gateway = spark.sparkContext._gateway
    regression = spark._jvm.org.apache.spark.ml.regression
    java_trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    java_weights = gateway.new_array(spark._jvm.double, len(trees))
    for i, (tree, weight) in enumerate(trees):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    return regression.GBTRegressionModel(
        "ensemble", java_trees, java_weights, trees[0].tree.numFeatures
    )


def read_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the nodes of a saved ensemble. Node IDs are in preorder within each tree; leaves have child IDs of -1."""
    return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


def with_leaf_indices(rows: DataFrame, ensemble: GBTRegressionModel) -> DataFrame:
    """Add `prediction` and `leaves`, the row's leaf index in each tree, numbered left to right."""
    scored_df = ensemble.transform(rows, {ensemble.leafCol: "leaves"})
    return scored_df.withColumn("leaves", vector_to_array(F.col("leaves"), "float32"))


def errors_by_round(
    rows: DataFrame,
    ensemble: GBTRegressionModel,
    scale: TargetScale,
    saved_at: str | None = None,
) -> list[RoundError]:
    """Compute the errors after each round in a single pass, using `start` as the initial prediction if present.

    Leaf values are read from the saved ensemble.
    """
    if saved_at is None:
        ensemble.save(saved_at := new_temp_folder(rows.sparkSession, "ensemble"))
    leaves = read_tree_nodes(rows.sparkSession, saved_at).filter(F.col("leftChild") < 0)
    leaves = leaves.select("treeID", "id", "prediction").toArrow().sort_by(NODE_ORDER)
    tree_ids = leaves["treeID"].to_numpy()
    leaf_values = (
        np.array(ensemble.treeWeights)[tree_ids] * leaves["prediction"].to_numpy()
    )
    leaf_offsets = np.searchsorted(tree_ids, np.arange(ensemble.getNumTrees))

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(leaf_offsets)))
        counts = np.zeros(2, np.int64)
        for batch in batches:
            leaf_indices = (
                batch["leaves"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(leaf_offsets))
                .astype(int)
            )
            base, sales, on_train = (
                batch[name].to_numpy() for name in ("start", LABEL_COLUMN, "on_train")
            )
            predictions = base[:, None] + leaf_values[
                leaf_offsets + leaf_indices
            ].cumsum(axis=1)
            squared_errors = np.square(
                scale.array_to_sales(predictions) / sales[:, None] - 1
            )
            sums += [squared_errors[on_train == split].sum(axis=0) for split in (0, 1)]
            counts += np.bincount(on_train, minlength=2)
        splits, rounds = np.divmod(np.arange(sums.size), len(leaf_offsets))
        yield pa.record_batch(
            {
                "number": rounds,
                "on_train": splits > 0,
                "total": sums.ravel(),
                "n": counts[splits],
            }
        )

    base = F.col("start") if "start" in rows.columns else F.lit(0.0)
    columns = [
        "leaves",
        base.alias("start"),
        F.col(LABEL_COLUMN).cast("double"),
        is_train().cast("int").alias("on_train"),
    ]
    scored_df = with_leaf_indices(
        rows.filter(F.col(LABEL_COLUMN) != 0), ensemble
    ).select(*columns)
    sums_df = scored_df.mapInArrow(
        sum_squared_errors, "number long, on_train boolean, total double, n long"
    )
    rmspe_df = sums_df.groupBy("number", "on_train").agg(
        F.sqrt(F.try_divide(F.sum("total"), F.sum("n")))
    )
    with arrow_batches_by_rows(rows.sparkSession):
        errors = {(i, on_train): error for i, on_train, error in rmspe_df.collect()}
    return [
        RoundError(errors[i, True], errors[i, False])
        for i in range(ensemble.getNumTrees)
    ]
