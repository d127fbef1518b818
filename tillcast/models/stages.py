"""Tree-by-tree boosting, adding what MLlib lacks: resuming, early-stopping patience and per-tree column sampling.

MLlib fits each round's tree to the residuals of all earlier trees. Rounds are grouped into stages. The data is
checkpointed once per stage with the ensemble's cumulative `output`, so only the current stage's trees need scoring.
Bins are computed once, so each round reads the data once. Large datasets use packed rows instead, whether or not
these options are set: see `packed`.
"""

import random
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import replace
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.models.binned import BinnedLearner
from tillcast.models.boosting import BoostingSettings, fit_ensemble
from tillcast.models.ensembles import (
    RoundError,
    WeightedTree,
    accumulate_predictions,
    build_ensemble,
    get_weighted_trees,
)
from tillcast.models.histograms import Binning, Tree
from tillcast.models.packed import PackedRows, fit_binning, should_pack
from tillcast.models.tree_files import as_ensemble
from tillcast.operators.splits import is_train
from tillcast.session import map_concurrently, run_concurrently
from tillcast.sources.scratch import checkpointed, delete_checkpoint

# Longer stages checkpoint less often, but score more trees in each round.
ROUNDS_PER_STAGE = 10

Stage = Sequence[WeightedTree] | Sequence[tuple[Tree, float]]


class Residuals:
    """Boosting state for rows with `features`, `sales_amount` and `side`.

    `output` is the cumulative prediction of all stages so far, and `start` is its value before the latest stage.
    """

    def __init__(self, rows: DataFrame, settings: BoostingSettings):
        self.rows = rows.withColumn("output", F.lit(0.0))
        self.settings = settings
        self._learner = BinnedLearner(self._labelled(self.rows), settings)
        self._is_stored = False

    def mean_tree(self) -> WeightedTree:
        """Return a single-leaf tree that predicts the mean residual of the training set."""
        return WeightedTree(
            DecisionTreeRegressor(maxDepth=0).fit(self._labelled(self.rows)), 1.0
        )

    def grow(self, rounds: range) -> list[WeightedTree]:
        """Fit one tree for each round of a stage. Round numbers start at 1."""
        stage: list[WeightedTree] = []
        rows = self.rows
        for round_no in rounds:
            # Add trees one at a time so that each is sent to the executors only once.
            rows = accumulate_predictions(rows, stage[-1:])
            stage.append(
                _grow_tree(self._learner, self._labelled(rows), self.settings, round_no)
            )
        return stage

    def as_members(self, stage: Sequence[WeightedTree]) -> list[WeightedTree]:
        return list(stage)

    def advance(self, trees: Sequence[WeightedTree]) -> None:
        """Add the trees' predictions to `output` and checkpoint the result, replacing the previous checkpoint."""
        rows = checkpointed(
            accumulate_predictions(
                self.rows.withColumn("start", F.col("output")), trees
            )
        )
        self._discard_rows()
        self.rows, self._is_stored = rows, True

    def close(self) -> None:
        self._discard_rows()
        self._learner.close()

    def _discard_rows(self) -> None:
        if self._is_stored:
            delete_checkpoint(self.rows)

    def _labelled(self, rows: DataFrame) -> DataFrame:
        return rows.filter(is_train()).select(
            "features", (self.settings.label - F.col("output")).alias("label")
        )


class PackedResiduals:
    """Boosting state for early stopping on large datasets.

    The training copy is updated after each tree, and the evaluation copy (training and validation rows) once per stage.
    """

    def __init__(self, rows: DataFrame, settings: BoostingSettings):
        self._rows = rows.withColumn("output", F.lit(0.0))
        self._settings = settings
        self._binning = fit_binning(rows, settings)
        self._open = ExitStack()
        self._stage: list[tuple[Tree, float]] = []

    def mean_tree(self) -> WeightedTree:
        n_rows, label_sum = (
            self._rows.filter(is_train())
            .agg(F.count("*"), F.sum(self._settings.label))
            .first()
        )
        return self.as_members(
            [(Tree.of_leaves(np.array([complex(n_rows, label_sum)])), 1.0)]
        )[0]

    def grow(self, rounds: range) -> list[tuple[Tree, float]]:
        self._stage = _grow_packed_trees(
            self._train, len(self._binning.edges), self._settings, rounds
        )
        return self._stage

    def as_members(self, stage: Sequence[tuple[Tree, float]]) -> list[WeightedTree]:
        """Convert the trees to MLlib models. This runs several small jobs, which need not block the next stage."""
        return get_weighted_trees(
            as_ensemble(
                self._rows.sparkSession, stage, self._binning, self._settings.shape
            )
        )

    def advance(self, trees: Stage) -> None:
        """Initialize the residuals from `trees`, or apply the latest stage if one has been fitted."""
        if self._stage:
            self._measured.add(self._stage)
            return
        rows = accumulate_predictions(self._rows, trees)
        self._train, self._measured = self._packed(
            rows.filter(is_train()), False
        ), self._packed(rows, True)

    def errors(self) -> list[RoundError]:
        """Return the per-round errors of the most recently added stage."""
        return self._measured.errors()

    def close(self) -> None:
        self._open.close()

    def _packed(self, rows: DataFrame, with_labels: bool) -> PackedRows:
        return self._open.enter_context(
            closing(PackedRows(rows, self._binning, self._settings, with_labels))
        )


def fit_trees(
    rows: DataFrame,
    settings: BoostingSettings,
    rounds_per_stage: int = ROUNDS_PER_STAGE,
) -> GBTRegressionModel:
    """Fit all `settings.rounds` trees on the training set.

    Large datasets are packed. Small ones use MLlib: in stages if columns are sampled per tree, otherwise in one fit.
    """
    if settings.patience is not None:
        raise InputError(
            "settings with a patience need a folder for their progress; use early stopping"
        )
    if should_pack(rows, settings):
        return _fit_packed(rows, settings)[0]
    if settings.column_draw == "split":
        return fit_ensemble(rows, settings)
    trees: list[WeightedTree] = []
    with closing(Residuals(rows.filter(is_train()), settings)) as residuals:
        while len(trees) < settings.rounds:
            if trees:
                residuals.advance(trees[-rounds_per_stage:])
            trees += residuals.grow(
                range(
                    len(trees) + 1,
                    min(len(trees) + rounds_per_stage, settings.rounds) + 1,
                )
            )
    return build_ensemble(rows.sparkSession, trees)


def fit_candidates(
    rows: DataFrame, candidates: Sequence[BoostingSettings]
) -> list[GBTRegressionModel]:
    """Fit one model per candidate, as `fit_trees` does.

    If all candidates use packed rows, those with the same bins, seed and target scale share one packed copy, and these
    groups run sequentially.
    """
    if not all(
        settings.patience is None and should_pack(rows, settings)
        for settings in candidates
    ):
        return map_concurrently(rows.sparkSession, partial(fit_trees, rows), candidates)
    groups, models = {}, {}
    for settings in candidates:
        groups.setdefault(
            (settings.bins, settings.seed, settings.target_scale), []
        ).append(settings)
    for group in groups.values():
        models.update(zip(group, _fit_packed(rows, *group)))
    return [models[settings] for settings in candidates]


def sample_columns(
    n_features: int, settings: BoostingSettings, round_no: int
) -> set[int]:
    """Sample the feature indices a round's tree may split on: a `column_sample` fraction, rounded down, at least one."""
    n_sampled = max(1, int(Fraction(str(settings.column_sample)) * n_features))
    return set(
        random.Random(f"{settings.seed}/{round_no}").sample(
            range(n_features), n_sampled
        )
    )


def _fit_packed(
    rows: DataFrame, first: BoostingSettings, *others: BoostingSettings
) -> list[GBTRegressionModel]:
    spark = rows.sparkSession
    binning = fit_binning(rows, first)
    train_df = rows.filter(is_train()).withColumn("output", F.lit(0.0))
    with closing(PackedRows(train_df, binning, first)) as packed, ExitStack() as stack:
        if not others:
            return [_fit_packed_ensemble(spark, binning, packed, first)]
        runs = [
            (packed, first),
            *[
                (stack.enter_context(closing(packed.twin(other))), other)
                for other in others
            ],
        ]
        return run_concurrently(
            spark,
            *[partial(_fit_packed_ensemble, spark, binning, *run) for run in runs],
        )


def _fit_packed_ensemble(
    spark: SparkSession, binning: Binning, rows: PackedRows, settings: BoostingSettings
) -> GBTRegressionModel:
    trees = _grow_packed_trees(
        rows, len(binning.edges), settings, range(1, settings.rounds + 1)
    )
    if settings.column_draw == "split":
        # Match MLlib's GBT format, where every tree after the first stores twice the residual at half the weight.
        trees[1:] = [
            (
                replace(
                    tree,
                    cells=tree.cells.real + 2j * tree.cells.imag,
                    gains=np.maximum(4 * tree.gains, -1),
                ),
                w / 2,
            )
            for tree, w in trees[1:]
        ]
    return as_ensemble(spark, trees, binning, settings.shape)


def _grow_packed_trees(
    rows: PackedRows, n_features: int, settings: BoostingSettings, rounds: range
) -> list[tuple[Tree, float]]:
    trees = []
    for round_no in rounds:
        weight, excluded = _get_weight_and_excluded_columns(
            n_features, settings, round_no
        )
        trees.append((rows.grow(settings.seed + round_no, excluded), weight))
        rows.add(trees[-1:])
    return trees


def _grow_tree(
    learner: BinnedLearner,
    labelled: DataFrame,
    settings: BoostingSettings,
    round_no: int,
) -> WeightedTree:
    weight, excluded = _get_weight_and_excluded_columns(
        learner.n_features, settings, round_no
    )
    return WeightedTree(
        learner.grow(labelled, settings.seed + round_no, excluded), weight
    )


def _get_weight_and_excluded_columns(
    n_features: int, settings: BoostingSettings, round_no: int
) -> tuple[float, set[int]]:
    weight = 1.0 if round_no == 1 and settings.patience is None else settings.rate
    excluded = set()
    if settings.column_draw == "tree":
        excluded = set(range(n_features)) - sample_columns(
            n_features, settings, round_no
        )
    return weight, excluded
