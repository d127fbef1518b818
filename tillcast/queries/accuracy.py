"""Queries that measure forecast errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import STORE_DAY_KEY
from tillcast.reports import accuracy
from tillcast.reports.baselines import compute_baseline_errors
from tillcast.reports.estimates import estimate_error_percentiles
from tillcast.sources.tables import read_table, read_tables


def restore_forecast_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged forecast on the original sales scale and as a percentage of actual sales."""
    forecasts_df = accuracy.add_predicted_sales(
        read_table(spark, data_dir, "forecast_log")
    )
    percent_of_actual = (100 * F.col("ratio")).alias("percent_of_actual")
    return forecasts_df.select(
        *STORE_DAY_KEY, "model_name", "predicted_sales", percent_of_actual
    )


def rmspe_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's root mean square percentage error (RMSPE) as a fraction and a percentage."""
    return accuracy.errors_by_model(read_table(spark, data_dir, "forecast_log"))


def rmspe_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSPE by store type, assortment and weekday to show where it underperforms."""
    return accuracy.errors_by_segment(
        *read_tables(spark, data_dir, "forecast_log", "stores")
    )


def rmspe_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSPE by forecast horizon (days ahead)."""
    return accuracy.errors_by_horizon(read_table(spark, data_dir, "forecast_log"))


def worst_stores_by_rmspe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stores with the highest RMSPE per model, with their store type and forecast bias."""
    return accuracy.get_worst_stores(
        *read_tables(spark, data_dir, "forecast_log", "stores")
    )


def best_model_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged model with the lowest error and the runner-up for each store."""
    return accuracy.get_best_models(read_table(spark, data_dir, "forecast_log"))


def calibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaling factor that minimizes forecast error for each model and store."""
    return accuracy.compute_calibration_factors(
        read_table(spark, data_dir, "forecast_log")
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each model's absolute percentage error."""
    return estimate_error_percentiles(
        read_table(spark, data_dir, "forecast_log"), (50, 75, 90, 95, 99)
    )


def baseline_holdout_rmspe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSPE of three mean baselines that a trained model should outperform."""
    return compute_baseline_errors(
        *read_tables(spark, data_dir, "history_days", "holdout_days", "stores")
    )
