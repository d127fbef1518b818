"""Holdout RMSPE of simple mean baselines that a trained model should outperform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.errors import constant_forecast_mspe, rmspe_from_sum
from tillcast.functions.values import total
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.reshape import explode_entries
from tillcast.sources.scratch import stored

BASELINE_GROUP_KEYS = ["store_id", "day_of_week", "promo"]


def compute_baseline_errors(
    history: DataFrame, holdout: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute holdout RMSPE for three baselines: global mean, store mean and store/weekday/promotion mean.

    Rows with the same store, weekday and promotion flag share a forecast, so both tables are pre-aggregated
    by those keys to avoid a row-level join.
    """
    history_stats = (
        filter_selling_days(history)
        .groupBy(*BASELINE_GROUP_KEYS)
        .agg(F.count("*").alias("n"), F.sum(LABEL_COLUMN).alias("sales"))
    )
    history_stats = stored(
        history_stats.join(stores, "store_id", "left_semi"), "baseline-means"
    )
    mean_sales = F.sum("sales") / F.sum("n")
    group_means = history_stats.select(
        *BASELINE_GROUP_KEYS, (F.col("sales") / F.col("n")).alias("cell_mean")
    )
    store_means = history_stats.groupBy("store_id").agg(mean_sales.alias("store_mean"))

    inverse_sales = 1 / F.col(LABEL_COLUMN)
    holdout_stats = (
        filter_selling_days(holdout)
        .groupBy(*BASELINE_GROUP_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg(inverse_sales).alias("inverse_mean"),
            F.var_pop(inverse_sales).alias("inverse_var"),
        )
        .join(store_means, "store_id")
        .join(group_means, BASELINE_GROUP_KEYS, "left")
        .withColumn("overall_mean", history_stats.agg(mean_sales).scalar())
    )
    forecasts = {
        "overall": F.col("overall_mean"),
        "store": F.col("store_mean"),
        "store_weekday_promo": F.coalesce("cell_mean", "store_mean"),
    }
    totals = holdout_stats.agg(
        total("n").alias("n_scored"),
        total(F.when(F.col("cell_mean").isNull(), F.col("n"))).alias("n_fallback"),
        *[
            F.sum(_sum_squared_errors(forecast)).alias(name)
            for name, forecast in forecasts.items()
        ],
    )
    metrics_by_baseline = {
        name: {
            "n_scored": F.col("n_scored"),
            "n_fallback": (
                F.col("n_fallback")
                if name == "store_weekday_promo"
                else F.lit(0).cast("bigint")
            ),
            "rmspe": rmspe_from_sum(F.col(name), F.col("n_scored")),
        }
        for name in forecasts
    }
    return totals.select(explode_entries("baseline", metrics_by_baseline))


def _sum_squared_errors(forecast: Column) -> Column:
    return F.col("n") * constant_forecast_mspe(
        forecast, F.col("inverse_mean"), F.col("inverse_var")
    )
