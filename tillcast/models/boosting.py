"""Gradient-boosted regression trees: hyperparameters, and training for a fixed number of rounds with MLlib."""

from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.functions.scales import TARGET_SCALES, TargetScale
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.splits import is_train
from tillcast.sources.scratch import get_shared_folder

# Every task is serialized with all trees trained since the last checkpoint, so deep trees need frequent checkpoints.
CHECKPOINT_INTERVAL = 3
COLUMN_SAMPLING_MODES = ("split", "tree")


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting with squared error loss.

    Each round fits a tree to the residuals, with `rate` as the learning rate. `row_sample` is applied per tree, and
    `column_sample` per 'split' or per 'tree', depending on `column_draw`.

    If `patience` is None, all rounds are run, and the first tree provides the initial prediction with a weight
    of 1. Otherwise, boosting starts from the mean and stops early after `patience` consecutive rounds without
    improving on the best validation error.
    """

    rounds: int
    depth: int
    rate: float
    target_scale: str = "identity"
    row_sample: float = 1.0
    column_sample: float = 1.0
    seed: int = 10
    bins: int = 64
    min_leaf_rows: int = 1
    patience: int | None = None
    column_draw: str = "split"

    def __post_init__(self) -> None:
        if self.target_scale not in TARGET_SCALES:
            raise InputError(
                f"unknown target scale {self.target_scale!r}; choose from {list(TARGET_SCALES)}"
            )
        if any(
            count is not None and count < 1 for count in (self.rounds, self.patience)
        ):
            raise InputError("rounds and patience must be at least 1")
        if self.column_draw not in COLUMN_SAMPLING_MODES:
            raise InputError(
                f"unknown column draw {self.column_draw!r}; choose from {list(COLUMN_SAMPLING_MODES)}"
            )

    @property
    def scale(self) -> TargetScale:
        return TARGET_SCALES[self.target_scale]

    @property
    def label(self) -> Column:
        return self.scale.to_label(F.col(LABEL_COLUMN))

    @property
    def shape(self) -> dict:
        """The per-tree size limits as MLlib params."""
        return {
            "maxDepth": self.depth,
            "maxBins": self.bins,
            "minInstancesPerNode": self.min_leaf_rows,
        }

    @property
    def columns_per_split(self) -> str:
        """The fraction of a tree's features considered at each split, as an MLlib `featureSubsetStrategy` value."""
        return (
            "all"
            if self.column_sample == 1 or self.column_draw == "tree"
            else str(self.column_sample)
        )

    @property
    def sampling(self) -> dict:
        """The row sampling and per-split column sampling settings as MLlib params."""
        return {
            "subsamplingRate": self.row_sample,
            "featureSubsetStrategy": self.columns_per_split,
        }


_TUNED_PARAMS = {
    "depth": 10,
    "rate": 0.03,
    "target_scale": "log2",
    "row_sample": 0.9,
    "column_sample": 0.7,
}

PLAIN_TARGET = BoostingSettings(rounds=200, depth=10, rate=0.3)
LOG_TARGET = BoostingSettings(rounds=30, **_TUNED_PARAMS)
LOG_TARGET_BY_TREE = BoostingSettings(rounds=30, column_draw="tree", **_TUNED_PARAMS)
EARLY_STOPPING = BoostingSettings(
    rounds=1500, patience=100, column_draw="tree", **_TUNED_PARAMS
)
COMPACT = BoostingSettings(
    rounds=12, depth=6, rate=0.7, target_scale="log2", bins=256, min_leaf_rows=10
)

TRAINERS = {
    "plain": PLAIN_TARGET,
    "log": LOG_TARGET,
    "log-by-tree": LOG_TARGET_BY_TREE,
    "early-stopping": EARLY_STOPPING,
    "compact": COMPACT,
}


def fit_ensemble(df: DataFrame, settings: BoostingSettings) -> GBTRegressionModel:
    """Fit `settings.rounds` trees on the training split of a DataFrame with `features`, `sales_amount` and `side`."""
    get_shared_folder(df.sparkSession)
    regressor = GBTRegressor(
        maxIter=settings.rounds,
        # Halve the rate because MLlib fits each tree to the squared error gradient, which is twice the residual.
        stepSize=settings.rate / 2,
        seed=settings.seed,
        checkpointInterval=CHECKPOINT_INTERVAL,
        **settings.shape,
        **settings.sampling,
    )
    return regressor.fit(
        df.filter(is_train()).select("features", settings.label.alias("label"))
    )
