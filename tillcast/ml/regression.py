"""A gradient-boosted tree estimator that trains on any target scale and predicts sales on the original scale."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.scales import TARGET_SCALES
from tillcast.layouts import LABEL_COLUMN
from tillcast.ml.persistence import SavedStage, param
from tillcast.models.boosting import PLAIN_TARGET, BoostingSettings
from tillcast.models.ensembles import with_predicted_sales
from tillcast.models.stages import fit_trees
from tillcast.sources.scratch import Workspace, checkpointed


class _HasTargetScale(SavedStage):
    targetScale = param(
        "targetScale",
        f"the scale to learn on: {', '.join(TARGET_SCALES)}",
        TypeConverters.toString,
    )


class SalesBooster(_HasTargetScale, Estimator):
    """Fits a model of `sales_amount` from `features`. The target scale is a param, so grid search can tune it."""

    rounds = param("rounds", "the number of trees", TypeConverters.toInt)
    depth = param("depth", "the depth of each tree", TypeConverters.toInt)
    rate = param(
        "rate",
        "the share of the remaining error that a tree corrects",
        TypeConverters.toFloat,
    )
    rowSample = param(
        "rowSample",
        "the share of the rows that a tree learns from",
        TypeConverters.toFloat,
    )
    columnSample = param(
        "columnSample", "the share of the inputs that are drawn", TypeConverters.toFloat
    )
    columnDraw = param(
        "columnDraw",
        "whether inputs are drawn per 'split' or per 'tree'",
        TypeConverters.toString,
    )
    bins = param(
        "bins", "the most thresholds that are tried for an input", TypeConverters.toInt
    )
    minLeafRows = param(
        "minLeafRows", "the fewest rows in a leaf", TypeConverters.toInt
    )
    seed = param("seed", "the seed of the samples", TypeConverters.toInt)
    _SETTINGS = {
        "rounds": "rounds",
        "depth": "depth",
        "rate": "rate",
        "targetScale": "target_scale",
        "rowSample": "row_sample",
        "columnSample": "column_sample",
        "columnDraw": "column_draw",
        "bins": "bins",
        "minLeafRows": "min_leaf_rows",
        "seed": "seed",
    }
    defaults = {name: getattr(PLAIN_TARGET, field) for name, field in _SETTINGS.items()}

    def _fit(self, df: DataFrame) -> "SalesBoosterModel":
        settings = BoostingSettings(
            **{field: self.getOrDefault(name) for name, field in self._SETTINGS.items()}
        )
        with Workspace(df.sparkSession):
            # Training scans the data many times, so checkpoint it to avoid recomputing upstream stages.
            ensemble = fit_trees(
                checkpointed(
                    df.select(LABEL_COLUMN, "features", F.lit("train").alias("side"))
                ),
                settings,
            )
        return SalesBoosterModel(ensemble, targetScale=settings.target_scale)


class SalesBoosterModel(_HasTargetScale, Model):
    """Adds `prediction` on the target scale and `predicted_sales` on the original scale."""

    def __init__(self, ensemble: GBTRegressionModel | None = None, **params):
        super().__init__(**params)
        self.ensemble = ensemble

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.save(f"{folder}/trees")

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.ensemble = GBTRegressionModel.load(f"{folder}/trees")

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_predicted_sales(
            df, self.ensemble, TARGET_SCALES[self.getOrDefault(self.targetScale)]
        )
