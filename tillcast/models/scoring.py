"""Vectorized batch scoring for large datasets.

MLlib builds a vector for each row and traverses every tree one row at a time. Here each batch is binned once, using
the trees' split thresholds, and routed through each tree as a whole. The predictions match MLlib's.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillcast.functions.flags import unpack_flag_columns
from tillcast.models.ensembles import NODE_ORDER, read_tree_nodes
from tillcast.models.histograms import N_CODES, Binning, TreeRouter, Tree, looked_up
from tillcast.models.packed import INPUTS


@dataclass(frozen=True)
class BatchScorer:
    """Scores batches using an ensemble's bin edges and each tree's router and weighted node values."""

    binning: Binning
    trees: Sequence[tuple[TreeRouter, np.ndarray]]

    @classmethod
    def read(
        cls, spark: SparkSession, ensemble: GBTRegressionModel, model_path: str
    ) -> "BatchScorer":
        """Build a scorer from a saved ensemble, which must have been trained with at most 256 bins."""
        threshold = F.coalesce(
            F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)
        ).alias("threshold")
        columns = (
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "rawCount",
            "prediction",
            "split.featureIndex",
            threshold,
        )
        nodes = (
            read_tree_nodes(spark, model_path)
            .select(*columns)
            .toArrow()
            .sort_by(NODE_ORDER)
        )
        _, ids, left, right, counts, values, features, thresholds = (
            column.to_numpy() for column in nodes.columns
        )
        edges = []
        last_bins = np.full(len(ids), N_CODES - 1)
        for feature in range(ensemble.numFeatures):
            feature_edges, last_bins[features == feature] = np.unique(
                thresholds[features == feature], return_inverse=True
            )
            edges.append(feature_edges)
        binning, trees = Binning(edges), []
        for root, weight in zip(
            np.flatnonzero(ids == 0), ensemble.treeWeights, strict=True
        ):
            source_rows = np.array([root])
            tree_nodes = np.array([0])
            tree = Tree.of_leaves(counts[source_rows].astype(complex))
            order = [source_rows]
            while (is_split := left[source_rows] >= 0).any():
                splits = source_rows[is_split]
                n_left = counts[root + left[splits]]
                tree_nodes = tree.split(
                    tree_nodes[is_split], features[splits], last_bins[splits], 0, n_left
                ).ravel()
                order.append(
                    source_rows := root
                    + np.column_stack([left[splits], right[splits]]).ravel()
                )
            trees.append(
                (TreeRouter(tree, binning), weight * values[np.concatenate(order)])
            )
        return cls(binning, trees)

    def prediction(self, df: DataFrame) -> Column:
        """Return the ensemble's prediction as a column. `df` must have the `inputs` column."""
        fields = df.schema[INPUTS].dataType.fields
        is_mask = [isinstance(field.dataType, IntegralType) for field in fields]

        def iter_input_columns(batch: pa.Array) -> Iterator[np.ndarray]:
            for values, has_flags in zip(
                batch.flatten().to_numpy().reshape(len(batch), -1).T,
                is_mask,
                strict=True,
            ):
                yield from (
                    unpack_flag_columns(values.astype(np.int32))
                    if has_flags
                    else [values]
                )

        @F.arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            codes = self.binning.encode(iter_input_columns(batch), len(batch))
            predictions = np.zeros(len(batch))
            for router, values in self.trees:
                predictions += looked_up(values, router.leaves(codes))
            return pa.array(predictions)

        # Spark checks the size of every UDF input column after each row, so one array is cheaper than separate columns.
        return predict(
            F.array(*[F.col(INPUTS)[field.name].cast("double") for field in fields])
        )
