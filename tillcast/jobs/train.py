"""Training jobs. Each publishes a complete forecaster to its model folder or leaves the serving one unchanged."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.text import STRICT_DATE_FORMATS
from tillcast.jobs.ingest import DayTable, StoreTable
from tillcast.jobs.prepare import publish_enriched_stores
from tillcast.jobs.score import evaluate
from tillcast.models.boosting import COMPACT, LOG_TARGET, PLAIN_TARGET, BoostingSettings
from tillcast.models.early_stopping import find_best_round, fit_with_early_stopping
from tillcast.models.ensembles import RoundError, errors_by_round
from tillcast.models.forecaster import (
    Forecaster,
    TrainingSet,
    forecaster_versions,
    load_forecaster,
    promote,
    max_concurrent_trainings,
)
from tillcast.operators.digests import compute_fingerprint
from tillcast.operators.merges import merge_reports
from tillcast.operators.splits import VALID_SHARE
from tillcast.plans.features import FeaturePlan
from tillcast.session import map_concurrently, run_concurrently
from tillcast.sources.deliveries import Delivery
from tillcast.sources.scratch import Workspace
from tillcast.sources.tables import create_small_df
from tillcast.sources.versions import Versions

TUNING_CANDIDATES = tuple(
    BoostingSettings(rounds=30, depth=10, rate=rate, target_scale=scale)
    for scale in ("identity", "log2")
    for rate in (0.03, 0.3)
)


@dataclass(frozen=True)
class TrainingRun:
    """A published forecaster, its training set, and its learning curve if early stopping was used."""

    training: TrainingSet
    forecaster: Forecaster
    curve: list[RoundError] | None = None

    def summary(self) -> DataFrame:
        """Return one row with row, store and tree counts, and the mean-baseline and validation RMSPE in percent."""
        training_set = self.training
        features = self.training.features
        n_trees = (
            find_best_round(self.curve)
            if self.curve
            else self.forecaster.ensemble.getNumTrees
        )
        counts = (
            features.n_rows,
            features.stores.count(),
            training_set.n_valid,
            n_trees,
        )
        return create_small_df(
            training_set.rows.sparkSession,
            [
                (
                    *counts,
                    training_set.constant_rmspe,
                    training_set.valid_rmspe(self.forecaster),
                )
            ],
            "n_rows bigint, n_stores bigint, n_valid bigint, n_trees int, constant_rmspe double, valid_rmspe double",
        )

    def rounds(self) -> DataFrame:
        """Return one row per boosting round, with the mean-baseline, training and validation RMSPE as fractions."""
        training_set = self.training
        forecaster = self.forecaster
        scale = forecaster.settings.scale
        curve = self.curve or errors_by_round(
            training_set.rows, forecaster.ensemble, scale, forecaster.trees_path
        )
        best_round = find_best_round(curve) if training_set.n_valid else None
        return create_small_df(
            training_set.rows.sparkSession,
            [
                (
                    round_no,
                    training_set.features.n_rows,
                    training_set.constant_rmspe / 100,
                    *errors,
                    round_no == best_round,
                )
                for round_no, errors in enumerate(curve, start=1)
            ],
            "round_no int, n_rows bigint, constant_rmspe double, "
            "train_rmspe double, valid_rmspe double, is_best boolean",
        )


def train(
    history: DataFrame,
    stores: DataFrame,
    model_dir: str,
    settings: BoostingSettings = PLAIN_TARGET,
    plan: FeaturePlan = FeaturePlan(),
    valid_share: float = VALID_SHARE,
) -> TrainingRun:
    """Train a forecaster, publish it to `model_dir`, and overwrite the enriched store CSV there.

    If `settings.patience` is set, training is checkpointed. A later run on the same input resumes from the checkpoint,
    even with more rounds or a higher patience.
    """
    with forecaster_versions(history.sparkSession, model_dir).publish() as version_dir:
        training_set = TrainingSet.build(
            history, stores, version_dir, plan, valid_share
        )
        if settings.patience is None:
            run = TrainingRun(training_set, training_set.fit(settings))
        else:
            fingerprint_params = [
                asdict(plan),
                asdict(replace(settings, rounds=1, patience=1)),
                valid_share,
            ]
            checkpoint_dir = f"{model_dir}/progress/{compute_fingerprint([history, stores], fingerprint_params)}"
            ensemble, curve = fit_with_early_stopping(
                training_set.rows, settings, checkpoint_dir
            )
            run = TrainingRun(
                training_set, training_set.forecaster(ensemble, settings), curve
            )
        run = replace(run, forecaster=run.forecaster.save())
    publish_enriched_stores(training_set.features.enriched_stores, model_dir)
    return run


def train_from_files(
    spark: SparkSession,
    sales_files: Delivery,
    store_files: Delivery,
    model_dir: str,
    settings: BoostingSettings = PLAIN_TARGET,
    plan: FeaturePlan = FeaturePlan(),
    date_formats: Sequence[str] = STRICT_DATE_FORMATS,
) -> DataFrame:
    """Ingest source CSV files and train on them. Returns the count of accepted sales rows followed by the run summary.

    Each run saves its parsed and quarantined lines in a new version of `<model_dir>/inputs`.
    """
    with Versions(spark, f"{model_dir}/inputs").publish() as version_dir:
        sales_table = DayTable(spark, f"{version_dir}/days")
        store_table = StoreTable(spark, f"{version_dir}/stores")
        run_concurrently(
            spark,
            lambda: sales_table.load(sales_files, dates=date_formats),
            lambda: store_table.load(store_files),
        )
    history = sales_table.rows()
    summary = train(history, store_table.rows(), model_dir, settings, plan).summary()
    return summary.select(
        F.lit(history.count()).cast("bigint").alias("n_accepted"), "*"
    )


def train_and_evaluate(
    history: DataFrame,
    stores: DataFrame,
    holdout: DataFrame,
    model_dir: str,
    settings: BoostingSettings = LOG_TARGET,
    plan: FeaturePlan = FeaturePlan(),
) -> DataFrame:
    """Train, publish and reload a forecaster, then evaluate it on the holdout. Returns one row with errors in percent."""
    run = train(history, stores, model_dir, settings, plan)
    return evaluate(holdout, model_dir).select(
        F.lit(run.training.features.n_rows).cast("bigint").alias("n_rows"),
        "n_scored",
        "constant_rmspe",
        F.lit(run.training.valid_rmspe(run.forecaster))
        .cast("double")
        .alias("valid_rmspe"),
        F.col("rmspe").alias("holdout_rmspe"),
        "total_ratio",
    )


def tune(
    history: DataFrame,
    stores: DataFrame,
    model_dir: str,
    candidates: Sequence[BoostingSettings] = TUNING_CANDIDATES,
    plan: FeaturePlan = FeaturePlan(),
) -> DataFrame:
    """Compare candidates on one validation split and publish the best. Returns one row each, with errors in percent."""
    spark = history.sparkSession
    with forecaster_versions(spark, model_dir).publish() as version_dir:
        training_set = TrainingSet.build(history, stores, version_dir, plan)
        forecasters = training_set.fit_each(candidates)
        errors = map_concurrently(spark, training_set.valid_rmspe, forecasters)
        best_idx = errors.index(min(errors))
        forecasters[best_idx].save()
    publish_enriched_stores(training_set.features.enriched_stores, model_dir)
    shared_stats = (training_set.features.n_rows, training_set.constant_rmspe)
    return create_small_df(
        spark,
        [
            (
                settings.target_scale,
                round(100 * settings.rate),
                *shared_stats,
                errors[idx],
                idx == best_idx,
            )
            for idx, settings in enumerate(candidates)
        ],
        "target_scale string, rate_percent int, n_rows bigint, "
        "constant_rmspe double, valid_rmspe double, is_best boolean",
    )


def retrain(
    history: DataFrame,
    reports: DataFrame,
    stores: DataFrame,
    holdout: DataFrame,
    model_dir: str,
    settings: BoostingSettings = COMPACT,
    plan: FeaturePlan = FeaturePlan(),
) -> DataFrame:
    """Retrain on the history merged with the reports, and promote the new model only if its holdout error is lower.

    'current' is the serving forecaster in `model_dir`; if there is none, it is first trained on the history.
    'retrained' is saved to `<model_dir>/candidate` whether or not it is promoted. Both are evaluated on the holdout
    rows that both can score.
    """
    spark = history.sparkSession
    valid_share = VALID_SHARE if settings.patience else 0

    def train_forecaster(sales: DataFrame, target_dir: str) -> Forecaster:
        with Workspace(spark):
            return train(
                sales, stores, target_dir, settings, plan, valid_share
            ).forecaster

    is_deployed = forecaster_versions(spark, model_dir).latest() is not None
    current, retrained = run_concurrently(
        spark,
        lambda: (
            load_forecaster(spark, model_dir)
            if is_deployed
            else train_forecaster(history, model_dir)
        ),
        lambda: train_forecaster(
            merge_reports(history, reports), f"{model_dir}/candidate"
        ),
        parallelism=max_concurrent_trainings(history),
    )
    current_metrics = _evaluate_on_shared_stores(current, retrained, holdout)
    retrained_metrics = _evaluate_on_shared_stores(retrained, current, holdout)
    improved = (
        retrained_metrics.n_scored > 0
        and retrained_metrics.rmspe < current_metrics.rmspe
    )
    if improved:
        promote(spark, retrained, model_dir)
        publish_enriched_stores(retrained.features.enriched_stores, model_dir)
    return create_small_df(
        spark,
        [
            ("current", current.features.n_rows, *current_metrics, not improved),
            ("retrained", retrained.features.n_rows, *retrained_metrics, improved),
        ],
        "candidate string, n_train bigint, n_scored bigint, constant_rmspe double, rmspe double, is_serving boolean",
    )


def _evaluate_on_shared_stores(
    forecaster: Forecaster, other: Forecaster, holdout: DataFrame
) -> Row:
    shared_stores = forecaster.features.stores.join(
        other.features.stores, "store_id", "left_semi"
    )
    restricted_forecaster = replace(
        forecaster, features=replace(forecaster.features, stores=shared_stores)
    )
    return restricted_forecaster.predict(holdout).agg(*forecaster.errors()).first()
