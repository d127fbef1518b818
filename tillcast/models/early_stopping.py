"""Resumable gradient boosting with early stopping on the validation error.

The ensemble is initialized with the mean label and trained in stages. While a stage trains, all rounds of the previous
stage are evaluated in a single pass over the data, and that stage's trees and errors are then saved together.
"""

from collections.abc import Sequence
from contextlib import closing
from functools import partial

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from tillcast.exceptions import InputError
from tillcast.models.boosting import BoostingSettings
from tillcast.models.ensembles import (
    RoundError,
    WeightedTree,
    build_ensemble,
    errors_by_round,
    get_weighted_trees,
)
from tillcast.models.packed import should_pack
from tillcast.models.stages import ROUNDS_PER_STAGE, PackedResiduals, Residuals, Stage
from tillcast.operators.splits import is_valid
from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.versions import Versions


def find_best_round(
    learning_curve: Sequence[RoundError], patience: int | None = None
) -> int:
    """Return the earliest round (1-based) with the lowest validation error, or 0 if the curve is empty.

    If `patience` is set, rounds after it is exhausted are ignored.
    """
    best_round = 0
    for round_no, errors in enumerate(learning_curve, start=1):
        if patience is not None and round_no > best_round + patience:
            break
        if (
            best_round == 0
            or errors.valid_rmspe < learning_curve[best_round - 1].valid_rmspe
        ):
            best_round = round_no
    return best_round


def find_stopping_round(
    learning_curve: Sequence[RoundError], settings: BoostingSettings
) -> int:
    """Return the round at which training stops, assuming the validation error does not improve further."""
    return min(
        settings.rounds,
        find_best_round(learning_curve, settings.patience) + settings.patience,
    )


def fit_with_early_stopping(
    df: DataFrame,
    settings: BoostingSettings,
    checkpoint_dir: str,
    rounds_per_stage: int = ROUNDS_PER_STAGE,
) -> tuple[GBTRegressionModel, list[RoundError]]:
    """Train an ensemble and return it truncated to the best round, with the errors up to the stopping round.

    The first tree is a single leaf that predicts the mean. Training resumes from any stages saved in `checkpoint_dir`,
    so that directory must only be reused with the same data and settings.
    """
    if df.filter(is_valid()).isEmpty():
        raise InputError("early stopping needs validation rows")
    spark = df.sparkSession
    stages = Versions(df.sparkSession, checkpoint_dir, cumulative=True)
    residuals_cls = PackedResiduals if should_pack(df, settings) else Residuals
    with closing(residuals_cls(df, settings)) as residuals:
        trees, learning_curve = [residuals.mean_tree()], []
        for folder in stages.published():
            trees += get_weighted_trees(GBTRegressionModel.load(f"{folder}/trees"))
            learning_curve += [
                RoundError(*errors)
                for errors in files.read_json(spark, f"{folder}/errors.json")
            ]
        if len(learning_curve) < find_stopping_round(learning_curve, settings):
            residuals.advance(trees)
        stage: Stage = []
        while len(learning_curve) < (
            stop_round := find_stopping_round(learning_curve, settings)
        ):
            # New errors can only delay the stopping round, so train up to it without waiting for the last evaluation.
            first_round = len(trees) + len(stage)
            grow = partial(
                residuals.grow,
                range(first_round, min(first_round + rounds_per_stage, stop_round + 1)),
            )
            (saved, errors), stage = run_concurrently(
                spark, partial(_publish_stage, stages, residuals, stage), grow
            )
            trees += saved
            learning_curve += errors
            if stage:
                residuals.advance(stage)

    learning_curve = learning_curve[:stop_round]
    return (
        build_ensemble(spark, trees[: 1 + find_best_round(learning_curve)]),
        learning_curve,
    )


def _publish_stage(
    stages: Versions, residuals: Residuals | PackedResiduals, grown: Stage
) -> tuple[list[WeightedTree], list[RoundError]]:
    if not grown:
        return [], []
    trees = residuals.as_members(grown)
    stage_model = build_ensemble(stages.spark, trees)
    with stages.publish() as folder:
        stage_model.save(f"{folder}/trees")
        if isinstance(residuals, PackedResiduals):
            errors = residuals.errors()
        else:
            errors = errors_by_round(
                residuals.rows, stage_model, residuals.settings.scale, f"{folder}/trees"
            )
        files.write_json(stages.spark, f"{folder}/errors.json", errors)
    return trees, errors
