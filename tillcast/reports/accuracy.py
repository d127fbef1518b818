"""RMSPE reports for logged forecasts, computed on the original sales scale regardless of target scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import weekday
from tillcast.functions.errors import rmspe_from_sum
from tillcast.functions.sales import has_positive_sales
from tillcast.functions.scales import inverse_transform_sales
from tillcast.operators.reshape import explode_entries
from tillcast.reports.sales import NO_SEGMENT

# Round errors before ranking so that floating-point summation order cannot affect ties.
RANKING_DECIMALS = 6
NEGLIGIBLE_RMSPE = 0.01


def add_predicted_sales(forecast_log: DataFrame) -> DataFrame:
    """Add `predicted_sales`, and its `ratio` to actual sales where both are valid."""
    predictions = forecast_log.withColumn(
        "predicted_sales",
        inverse_transform_sales(F.col("predicted"), F.col("target_scale")),
    )
    ratio = F.col("predicted_sales") / F.col("actual_sales")
    return predictions.withColumn(
        "ratio", F.when(has_positive_sales("actual_sales"), ratio)
    )


def aggregate_errors(
    forecast_log: DataFrame,
    group_keys: Sequence[str | Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n_used`, `n_skipped`, the sum of squared errors, `mean_ratio`, `extra_aggs` and `rmspe` per group.

    Supports both batch and streaming DataFrames.
    """
    ratio = F.col("ratio")
    base_aggs = [
        F.count(ratio).alias("n_used"),
        F.count_if(ratio.isNull()).alias("n_skipped"),
        F.sum((ratio - 1) * (ratio - 1)).alias("squared_errors"),
        F.avg(ratio).alias("mean_ratio"),
    ]
    metrics = (
        add_predicted_sales(forecast_log)
        .groupBy(*group_keys)
        .agg(*base_aggs, *extra_aggs)
    )
    return metrics.withColumn(
        "rmspe", rmspe_from_sum(F.col("squared_errors"), F.col("n_used"))
    )


def _measured(
    forecast_log: DataFrame,
    group_keys: Sequence[str | Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate errors for groups with at least one valid row, reporting the valid row count as `n_rows`."""
    return (
        aggregate_errors(forecast_log, group_keys, extra_aggs)
        .filter(F.col("n_used") > 0)
        .withColumnRenamed("n_used", "n_rows")
    )


def _aggregate_by_model_and_store(
    forecast_log: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    return _measured(
        forecast_log.filter(F.col("store_id").isNotNull()),
        ["model_name", "store_id"],
        extra_aggs,
    )


def errors_by_model(forecast_log: DataFrame) -> DataFrame:
    """Compute each model's RMSPE, as a fraction and a percentage, and its bias (mean predicted-to-actual ratio)."""
    fraction = (F.col("rmspe") / 100).alias("rmspe_ratio")
    percent = F.col("rmspe").alias("rmspe_percent")
    return aggregate_errors(forecast_log, ["model_name"]).select(
        "model_name", "n_used", "n_skipped", fraction, percent, "mean_ratio"
    )


def errors_by_segment(forecast_log: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute each model's RMSPE by store type, assortment and weekday, with each segment's share of squared error."""
    metrics = _measured(
        forecast_log,
        ["model_name", "store_id", weekday(F.col("sale_date")).alias("weekday")],
    )
    segments = {
        dimension: {
            "segment": F.coalesce(F.col(dimension).cast("string"), F.lit(NO_SEGMENT))
        }
        for dimension in ("store_type", "assortment", "weekday")
    }
    group_keys = ("model_name", "segment_kind", "segment")
    squared_errors = F.col("squared_errors")
    total_squared_errors = F.sum(squared_errors).over(
        Window.partitionBy("model_name", "segment_kind")
    )
    return (
        metrics.join(stores, "store_id")
        .select(
            "model_name",
            "n_rows",
            squared_errors,
            explode_entries("segment_kind", segments),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(squared_errors).alias("squared_errors"),
        )
        .select(
            *group_keys,
            "n_rows",
            rmspe_from_sum(squared_errors, F.col("n_rows")).alias("rmspe"),
            F.try_divide(squared_errors, total_squared_errors).alias("error_share"),
        )
    )


def errors_by_horizon(forecast_log: DataFrame) -> DataFrame:
    """Compute each model's RMSPE at each forecast horizon in days, and cumulatively up to that horizon."""
    forecasts = forecast_log.withColumn(
        "days_ahead", F.datediff("sale_date", "issued_on")
    ).filter(F.col("days_ahead") >= 0)
    horizon_window = Window.partitionBy("model_name").orderBy("days_ahead")
    cumulative_rmspe = rmspe_from_sum(
        F.sum("squared_errors").over(horizon_window),
        F.sum("n_rows").over(horizon_window),
    )
    metrics = _measured(forecasts, ["model_name", "days_ahead"])
    return metrics.select(
        "model_name",
        "days_ahead",
        "n_rows",
        "rmspe",
        cumulative_rmspe.alias("rmspe_within"),
    )


def get_worst_stores(
    forecast_log: DataFrame, stores: DataFrame, n_stores: int = 20
) -> DataFrame:
    """Return the `n_stores` known stores with the highest RMSPE for each model.

    Spark applies the limit within each task before the shuffle.
    """
    sort_keys = [F.round("rmspe", RANKING_DECIMALS).desc(), F.col("store_id")]
    return (
        _aggregate_by_model_and_store(forecast_log)
        .join(stores, "store_id")
        .withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy("model_name").orderBy(*sort_keys)),
        )
        .filter(F.col("rank_no") <= n_stores)
        .select(
            "model_name",
            "rank_no",
            "store_id",
            "store_type",
            "n_rows",
            "rmspe",
            "mean_ratio",
        )
    )


def get_best_models(forecast_log: DataFrame) -> DataFrame:
    """Return the best and second-best models by RMSPE for each store."""
    rank_window = Window.partitionBy("store_id").orderBy(
        F.round("rmspe", RANKING_DECIMALS), "model_name"
    )

    def get_value_at_rank(rank_no: int, column: str) -> Column:
        return F.max(F.when(F.col("rank_no") == rank_no, F.col(column)))

    return (
        _aggregate_by_model_and_store(forecast_log)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n_models"),
            get_value_at_rank(1, "model_name").alias("best_model"),
            get_value_at_rank(1, "rmspe").alias("best_rmspe"),
            get_value_at_rank(1, "n_rows").alias("best_n_rows"),
            get_value_at_rank(2, "model_name").alias("second_model"),
            get_value_at_rank(2, "rmspe").alias("second_rmspe"),
        )
    )


def compute_calibration_factors(forecast_log: DataFrame) -> DataFrame:
    """Compute the forecast scaling factor that minimizes RMSPE per model and store, with RMSPE before and after.

    For predicted-to-actual ratios r, the optimal factor is mean(r) / mean(r^2) and the residual mean squared
    error is var(r) / mean(r^2). Both are computed in a single pass.
    """
    moments = _aggregate_by_model_and_store(
        forecast_log, [F.var_pop("ratio").alias("variance")]
    )
    mean_square = F.col("variance") + F.col("mean_ratio") * F.col("mean_ratio")
    calibrated_rmspe = 100 * F.sqrt(
        F.coalesce(F.try_divide("variance", mean_square), F.lit(1.0))
    )
    return moments.select(
        "model_name",
        "store_id",
        "n_rows",
        F.coalesce(F.try_divide("mean_ratio", mean_square), F.lit(1.0)).alias("factor"),
        F.col("rmspe").alias("rmspe_before"),
        F.when(calibrated_rmspe < NEGLIGIBLE_RMSPE, 0.0)
        .otherwise(calibrated_rmspe)
        .alias("rmspe_after"),
    )
