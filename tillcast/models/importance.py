"""Gain-based feature importance for a saved forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.ensembles import read_tree_nodes
from tillcast.models.forecaster import Forecaster
from tillcast.sources.tables import create_small_df


def rank_features(spark: SparkSession, forecaster: Forecaster) -> DataFrame:
    """Rank features by their share of the total squared error reduction. Indicators roll up to their source column.

    MLlib's built-in importances sum the gains unweighted, even though the trees have different weights in the
    ensemble. The gains are therefore read from the saved nodes and rescaled before summing.
    """
    nodes_df = read_tree_nodes(spark, forecaster.trees_path)
    weighted_gain = (
        F.lit(_gain_weights(forecaster))[F.col("treeID")]
        * F.col("gain")
        * F.col("rawCount")
    )
    splits_df = nodes_df.filter(F.col("leftChild") >= 0)
    gain_by_index = dict(
        splits_df.groupBy("split.featureIndex").agg(F.sum(weighted_gain)).collect()
    )

    matrix = forecaster.matrix
    gain_by_name = {feature.name: 0.0 for feature in matrix.inputs}
    for feature_index, gain in sorted(gain_by_index.items()):
        gain_by_name[matrix.inputs[matrix.input_at(feature_index)].name] += gain
    total = sum(gain_by_name.values())
    importances = {
        name: gain / total if total else 1 / len(gain_by_name)
        for name, gain in gain_by_name.items()
    }
    ranked_names = sorted(importances, key=lambda name: (-importances[name], name))
    return create_small_df(
        spark,
        [
            (name, importances[name], rank_no)
            for rank_no, name in enumerate(ranked_names, start=1)
        ],
        "feature_name string, importance double, rank_no int",
    )


def _gain_weights(forecaster: Forecaster) -> list[float]:
    """Return each tree's gain multiplier. A step size of s realizes a fraction s * (2 - s) of the tree's gain."""
    weights = forecaster.ensemble.treeWeights
    if forecaster.settings.patience or forecaster.settings.column_draw == "tree":
        return [weight * (2 - weight) for weight in weights]
    # MLlib fits every tree after the first to doubled residuals, which doubles the step and quadruples the gain.
    return [1.0, *[weight * (1 - weight) for weight in weights[1:]]]
