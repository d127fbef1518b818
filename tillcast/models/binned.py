"""Train many MLlib decision trees on the same features, reusing the bin edges.

Each `DecisionTreeRegressor.fit` scans the data three times: to count rows, to find bin edges and to bin the rows. Only
the last scan depends on the labels, so this module runs the first two once, as MLlib's GBT does, and each tree needs
one pass. MLlib exposes these steps separately only in the JVM, and they may change between minor Spark versions.
"""

from collections.abc import Collection

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame

from tillcast.models.boosting import BoostingSettings


class BinnedLearner:
    """Fits regression trees on `features` and `label`, reusing the bin edges computed at construction."""

    def __init__(self, labelled_df: DataFrame, settings: BoostingSettings):
        sc = labelled_df.sparkSession.sparkContext
        self._jvm = sc._jvm
        self._none = sc._jvm.scala.Option.empty()
        self._rows, self._forest = self._singleton(
            "util.DatasetUtils"
        ), self._singleton("tree.impl.RandomForest")
        self._points, self._samples = self._singleton(
            "tree.impl.TreePoint"
        ), self._singleton("tree.impl.BaggedPoint")
        self._storage = (
            self._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
        )
        self._no_edges = sc._gateway.new_array(
            self._jvm.org.apache.spark.ml.tree.Split, 0
        )

        self._learner = DecisionTreeRegressor(**settings.shape)
        self._strategy = self._learner._to_java().getOldStrategy(
            self._jvm.PythonUtils.toScalaMap({})
        )
        instances = self._instances(labelled_df)
        self._metadata = self._singleton(
            "tree.impl.DecisionTreeMetadata"
        ).buildMetadata(instances, self._strategy, 1, settings.columns_per_split)
        self._edges = self._forest.findSplits(instances, self._metadata, settings.seed)
        # Small enough to broadcast: at most `settings.bins` thresholds per feature.
        self._shared_edges = sc._jsc.broadcast(self._edges)
        self._settings, self.n_features = settings, self._metadata.numFeatures()

    def edges(self) -> list[np.ndarray]:
        """Return the split thresholds of each feature in ascending order."""
        return [
            np.array([split.threshold() for split in splits]) for splits in self._edges
        ]

    def grow(
        self, labelled_df: DataFrame, seed: int, masked_features: Collection[int] = ()
    ) -> DecisionTreeRegressionModel:
        """Fit one tree on rows sampled with `seed`. Masked features get a single bin, so they cannot be split on."""
        edges = self._edges[:]
        for feature_index in masked_features:
            edges[feature_index] = self._no_edges
        points = self._points.convertToTreeRDD(
            self._instances(labelled_df), edges, self._metadata
        )
        equal_weights = getattr(self._samples, "convertToBaggedRDD$default$5")()
        fraction = self._settings.row_sample
        bagged_rdd = self._samples.convertToBaggedRDD(
            points, float(fraction), 1, False, equal_weights, seed
        )
        bagged_rdd.persist(self._storage)
        try:
            inputs = (bagged_rdd, self._metadata, self._shared_edges, self._strategy)
            # Train one pruned tree with no instrumentation, parent UID or model size limit.
            options = (
                1,
                self._settings.columns_per_split,
                seed,
                self._none,
                True,
                self._none,
                0,
            )
            return DecisionTreeRegressionModel(
                self._forest.runBagged(*inputs, *options)[0]
            )
        finally:
            bagged_rdd.unpersist(False)

    def close(self) -> None:
        self._shared_edges.destroy()

    def _instances(self, labelled_df: DataFrame):
        return self._rows.extractInstances(
            self._learner._java_obj, labelled_df._jdf, self._none
        )

    def _singleton(self, name: str):
        return getattr(getattr(self._jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")
