"""Decompose predictions into a base value and per-feature contributions along each row's decision paths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.models.ensembles import NODE_ORDER, read_tree_nodes, with_leaf_indices
from tillcast.models.forecaster import Forecaster
from tillcast.operators.columns import existing_columns


def explain(forecaster: Forecaster, days_df: DataFrame) -> DataFrame:
    """Return `predicted_sales`, `base_sales` and `contributions` for each row a saved forecaster can score.

    The base value is the sum of the root node values. Each split on a row's decision path attributes the change in
    node value to its feature, with one-hot indicators rolled up to their categorical column. Contributions follow the
    order of `forecaster.matrix.inputs` and sum to the prediction minus the base value.
    """
    if forecaster.settings.target_scale != "identity":
        raise InputError(
            "contributions add up to sales only for a forecaster that was trained on plain sales"
        )
    base_value, contribs_by_tree = _compute_leaf_contributions(
        days_df.sparkSession, forecaster
    )

    @F.arrow_udf("array<double>")
    def sum_contributions(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().reshape(-1, len(contribs_by_tree)).astype(int)
        )
        sums = sum(
            contribs[leaf] for contribs, leaf in zip(contribs_by_tree, leaf_indices.T)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )

    scored_df = with_leaf_indices(forecaster.inputs_of(days_df), forecaster.ensemble)
    return scored_df.select(
        *existing_columns(
            [*STORE_DAY_KEY, LABEL_COLUMN, "customers"], scored_df.columns
        ),
        F.col("prediction").alias("predicted_sales"),
        F.lit(base_value).alias("base_sales"),
        sum_contributions("leaves").alias("contributions"),
    )


def _compute_leaf_contributions(
    spark: SparkSession, forecaster: Forecaster
) -> tuple[float, list[np.ndarray]]:
    """Return the base value and, for each tree, a contribution matrix of shape (leaves, input features)."""
    columns = [
        "treeID",
        "id",
        "prediction",
        "leftChild",
        "rightChild",
        "split.featureIndex",
    ]
    nodes = (
        read_tree_nodes(spark, forecaster.trees_path)
        .select(*columns)
        .toArrow()
        .sort_by(NODE_ORDER)
    )
    tree_ids, node_ids, values, left, right, feature_indices = (
        column.to_numpy() for column in nodes.columns
    )
    values = values * np.array(forecaster.ensemble.treeWeights)[tree_ids]
    contribs = np.zeros((len(nodes), len(forecaster.matrix.inputs)))
    level = roots = np.flatnonzero(node_ids == 0)
    while len(splits := level[left[level] >= 0]):
        parents = np.tile(splits, 2)
        level = roots[tree_ids[parents]] + np.concatenate([left[splits], right[splits]])
        contribs[level] = contribs[parents]
        contribs[level, forecaster.matrix.input_at(feature_indices[parents])] += (
            values[level] - values[parents]
        )
    return float(values[roots].sum()), np.split(
        contribs[left < 0], np.searchsorted(tree_ids[left < 0], tree_ids[roots[1:]])
    )
