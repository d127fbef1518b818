"""Queries that clean the history and build feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.backfill import Backfill, compute_monthly_totals
from tillcast.jobs.prepare import (
    publish_clean_history,
    publish_enriched_stores,
    read_enriched_stores,
)
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.cleaning import clean_days
from tillcast.operators.joins import join_stores
from tillcast.operators.splits import with_train_valid_split
from tillcast.plans.features import FeaturePlan, FittedFeatures
from tillcast.plans.matrix import FeatureMatrix
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table, read_tables


def fit_on_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FittedFeatures]:
    """Fit and save the default plan, and return the history and the reloaded fitted state."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    return history, FeaturePlan().fit(
        history, stores, new_scratch_path(spark, "fitted-features")
    )


def enriched_store_csv(spark: SparkSession, data_dir: str) -> str:
    """Publish the enriched stores as CSV and return the path."""
    enriched_df = FeaturePlan().enrich_stores(
        *read_tables(spark, data_dir, "history_days", "stores")
    )
    return publish_enriched_stores(
        enriched_df, new_scratch_path(spark, "enriched-stores")
    )


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows with sales, with the no-holiday code normalized and missing values imputed."""
    return publish_clean_history(
        read_table(spark, data_dir, "history_days"),
        new_scratch_path(spark, "clean-history"),
    )


def enriched_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed stores with their average footfall, reloaded from the published CSV."""
    return read_enriched_stores(spark, enriched_store_csv(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: clean and impute the history, join the stores, then derive and encode features."""
    history, features = fit_on_history(spark, data_dir)
    return features.transform(history)


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build holdout features with the training schema, using only the state fitted on the history."""
    _, features = fit_on_history(spark, data_dir)
    return features.transform(read_table(spark, data_dir, "holdout_days"))


def scoring_features_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build holdout features with the training schema, refitting fill values and store frequencies on the holdout."""
    _, features = fit_on_history(spark, data_dir)
    holdout = read_table(spark, data_dir, "holdout_days")
    return features.refit(holdout).transform(holdout)


def planned_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for future dates, which have no sales or footfall yet."""
    _, features = fit_on_history(spark, data_dir)
    return features.transform(
        read_table(spark, data_dir, "planned_days"), optional=["customers"]
    )


def feature_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved names and kinds of the training table's columns, in order."""
    _, features = fit_on_history(spark, data_dir)
    return features.describe(features.layout).drop("column_name")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row as a label and a numeric feature array with no missing values."""
    history, features = fit_on_history(spark, data_dir)
    training_df = features.transform(history)
    matrix = FeatureMatrix.fit(
        training_df, features.layout, new_scratch_path(spark, "feature-matrix")
    )
    return training_df.select(
        *STORE_DAY_KEY,
        F.col(LABEL_COLUMN).alias("label"),
        matrix.array().alias("features")
    )


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to train or validation with the deterministic 70/30 split used by the trainers."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    training_df = join_stores(clean_days(history), stores.select("store_id")).select(
        *history.columns
    )
    return with_train_valid_split(training_df).select(
        *STORE_DAY_KEY, LABEL_COLUMN, "side"
    )


def backfill_feature_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the training table month by month and return the totals for each monthly partition."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    return compute_monthly_totals(
        Backfill.open(history, stores, new_scratch_path(spark, "backfill")).run()
    )
