"""Queries for training forecasting models and running batch inference.

Queries that do not depend on model size train the compact model on the full training set.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs import experiments, score, update
from tillcast.jobs.train import (
    TrainingRun,
    retrain,
    train,
    train_and_evaluate,
    train_from_files,
    tune,
)
from tillcast.models.boosting import (
    COMPACT,
    EARLY_STOPPING,
    LOG_TARGET,
    LOG_TARGET_BY_TREE,
    PLAIN_TARGET,
    BoostingSettings,
)
from tillcast.models.forecaster import load_forecaster
from tillcast.models.importance import rank_features
from tillcast.models.multipliers import fit_multipliers
from tillcast.models.store_models import StoreModels
from tillcast.plans.features import FORECAST_PLAN, FeaturePlan
from tillcast.sources.scratch import Workspace, new_scratch_path
from tillcast.sources.tables import read_table, read_tables

BACKTEST_CUTS = (date(2021, 8, 1), date(2021, 9, 1), date(2021, 10, 1))
_TABLES_WITH_HOLDOUT = ("history_days", "stores", "holdout_days")


def train_and_validate(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> TrainingRun:
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    return train(history, stores, new_scratch_path(spark, "model"), settings)


def save_compact_model(
    spark: SparkSession,
    data_dir: str,
    plan: FeaturePlan = FeaturePlan(),
    settings: BoostingSettings = COMPACT,
) -> str:
    """Train and save the compact model. Return only its directory, so callers must load it to score."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    model_dir = new_scratch_path(spark, "model")
    with Workspace(spark):
        train(history, stores, model_dir, settings, plan, valid_share=0)
    return model_dir


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default model (200 trees on untransformed sales) and report its validation error."""
    return train_and_validate(spark, data_dir, PLAIN_TARGET).summary()


def train_forecaster_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save 30 trees on log sales with subsampling, and report training and validation error per round."""
    return train_and_validate(spark, data_dir, LOG_TARGET).rounds().drop("is_best")


def train_forecaster_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on log sales for up to 1500 rounds with an early stopping patience of 100, and save the best model."""
    return train_and_validate(spark, data_dir, EARLY_STOPPING).rounds().drop("n_rows")


def train_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw sales and store CSV files, then train and save the default model."""
    day_files, store_files = read_tables(spark, data_dir, "day_files", "store_files")
    return train_from_files(
        spark, day_files, store_files, new_scratch_path(spark, "model")
    ).drop("n_valid", "n_trees")


def train_and_evaluate_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on log sales, save and reload the model, and compute holdout error on the original sales scale."""
    return train_and_evaluate(
        *read_tables(spark, data_dir, *_TABLES_WITH_HOLDOUT),
        new_scratch_path(spark, "model"),
        LOG_TARGET,
    )


def tune_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two target scales and two learning rates on a single split, and save the best model."""
    return tune(
        *read_tables(spark, data_dir, "history_days", "stores"),
        new_scratch_path(spark, "model"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the daily reports merged in, and promote the new model only if its holdout error is lower."""
    tables = read_tables(
        spark, data_dir, "history_days", "day_reports", "stores", "holdout_days"
    )
    return retrain(*tables, new_scratch_path(spark, "model"))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a saved model's holdout RMSPE and the number of rows it could not score."""
    holdout = read_table(spark, data_dir, "holdout_days")
    return score.evaluate(holdout, save_compact_model(spark, data_dir)).drop(
        "total_ratio"
    )


def predict_holdout_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sales for every scorable holdout row using a saved model."""
    model_dir = save_compact_model(spark, data_dir)
    return score.write_predictions(
        read_table(spark, data_dir, "holdout_days"), model_dir, model_dir
    )


def predict_with_updated_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout predictions before and after updating store attributes and footfall, without retraining."""
    history, stores, holdout = read_tables(spark, data_dir, *_TABLES_WITH_HOLDOUT)
    revisions, reports = read_tables(spark, data_dir, "store_revisions", "day_reports")
    model_dir = save_compact_model(spark, data_dir)
    output_dir = new_scratch_path(spark, "store-update")
    merged_stores = update.publish_merged_stores(
        stores, revisions, f"{output_dir}/stores"
    )
    update.refresh_footfall(history, reports, stores, f"{output_dir}/footfall")
    score.update_stores(
        model_dir, merged_stores, update.read_published(spark, f"{output_dir}/footfall")
    )
    return score.write_updated_predictions(holdout, model_dir, output_dir)


def explain_sales_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose a saved model's holdout predictions into a base value and per-feature contributions, in sales units."""
    model_dir = save_compact_model(
        spark, data_dir, settings=replace(COMPACT, target_scale="identity")
    )
    return score.write_explanations(
        read_table(spark, data_dir, "holdout_days"), model_dir, model_dir
    )


def export_forecaster_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 30 trees on log sales with per-tree column sampling and export their nodes for external audit and scoring.

    Each row includes the model's RMSPE over the full history, as a fraction, for validating external tools.
    """
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    model_dir = new_scratch_path(spark, "model")
    forecaster = train(history, stores, model_dir, LOG_TARGET_BY_TREE).forecaster
    metrics = forecaster.predict(history).agg(*forecaster.errors()).first()
    metric_cols = {
        "constant_rmspe": F.lit(metrics.constant_rmspe / 100),
        "model_rmspe": F.lit(metrics.rmspe / 100),
    }
    return (
        score.export_trees(spark, model_dir, model_dir)
        .drop("target_scale")
        .withColumns(metric_cols)
    )


def forecast_planned_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast sales for the planned days using a model trained without same-day footfall."""
    model_dir = save_compact_model(spark, data_dir, FORECAST_PLAN)
    return score.write_forecasts(
        read_table(spark, data_dir, "planned_days"), model_dir, model_dir
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by their share of total split gain (squared error reduction)."""
    return rank_features(
        spark, load_forecaster(spark, save_compact_model(spark, data_dir))
    )


def backtest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-time error for each of the last three months, training only on earlier data."""
    return experiments.backtest(
        *read_tables(spark, data_dir, "history_days", "stores"), BACKTEST_CUTS
    )


def compare_store_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error across frequency, label and target encodings of the store ID."""
    tables = read_tables(spark, data_dir, *_TABLES_WITH_HOLDOUT)
    comparison = experiments.compare_plans(*tables, experiments.store_encoding_plans())
    return comparison.withColumnRenamed("plan", "store_encoding")


def compare_without_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error with and without same-day footfall, which is unavailable at forecast time."""
    plans = {"with_customers": FeaturePlan(), "without_customers": FORECAST_PLAN}
    comparison = experiments.compare_plans(
        *read_tables(spark, data_dir, *_TABLES_WITH_HOLDOUT), plans
    )
    return comparison.select(
        F.col("plan").alias("feature_set"), "n_scored", "constant_rmspe", "rmspe"
    )


def predict_with_store_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small regression model per store and use it to score that store's holdout rows."""
    history, stores, holdout = read_tables(spark, data_dir, *_TABLES_WITH_HOLDOUT)
    return StoreModels.fit(
        history, stores, new_scratch_path(spark, "store-models")
    ).predict(holdout)


def fit_sales_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base level and multipliers for store, weekday, week and promotion flag, each controlling for the others."""
    return fit_multipliers(read_table(spark, data_dir, "history_days"))
