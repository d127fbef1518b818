"""Exploratory reports on the sales patterns that a model needs to capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import iso_week, iso_year, week_start
from tillcast.functions.scales import TARGET_SCALES
from tillcast.layouts import LABEL_COLUMN
from tillcast.operators.calendar import calendar_features
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.fills import tally
from tillcast.operators.footfall import (
    CUSTOMER_FILL_RULES,
    customers_total,
    mean_customers,
)
from tillcast.operators.joins import join_lookup
from tillcast.operators.reshape import explode_entries
from tillcast.sources.scratch import stored

NO_SEGMENT = "(none)"


def profile_label(history_df: DataFrame) -> DataFrame:
    """Return the label's range, mean, standard deviation and skewness for each target scale."""
    statistics = []
    for name, scale in TARGET_SCALES.items():
        label = scale.to_label(F.col(LABEL_COLUMN))
        statistics.append(
            F.struct(
                F.lit(name).alias("target_scale"),
                F.count("*").alias("n_rows"),
                F.min(label).alias("min_label"),
                F.max(label).alias("max_label"),
                F.avg(label).alias("mean_label"),
                F.stddev_pop(label).alias("stddev_label"),
                F.when(F.min(label) < F.max(label), F.skewness(label)).alias(
                    "skew_label"
                ),
            )
        )
    return (
        filter_selling_days(history_df)
        .agg(F.array(*statistics).alias("scales"))
        .select(F.inline("scales"))
    )


def compute_uplift_by_store(history_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return the ratio of mean promo to non-promo sales for each store that has both, with its store type's average."""
    conditions = {"promo": F.col("promo") == 1, "plain": F.col("promo") == 0}
    store_uplift_df = (
        filter_selling_days(history_df)
        .groupBy("store_id")
        .agg(
            *[
                F.count_if(condition).alias(f"n_{name}")
                for name, condition in conditions.items()
            ],
            *[
                F.avg(F.when(condition, F.col(LABEL_COLUMN))).alias(f"{name}_mean")
                for name, condition in conditions.items()
            ],
        )
        .filter((F.col("n_promo") > 0) & (F.col("n_plain") > 0))
        .withColumn("uplift", F.col("promo_mean") / F.col("plain_mean"))
    )
    enriched_df = stored(
        stores_df.select("store_id", "store_type").join(store_uplift_df, "store_id"),
        "uplifts",
    )
    # Wrap the join key in a struct to make it null-safe, so stores with a null type also form a group.
    enriched_df = enriched_df.withColumn("type_key", F.struct("store_type"))
    type_uplift_df = enriched_df.groupBy("type_key").agg(
        F.avg("uplift").alias("type_uplift")
    )
    return join_lookup(enriched_df, type_uplift_df, ["type_key"]).drop("type_key")


def compute_sales_index_by_months_open(
    history_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Return sales relative to the store mean, by months since the competitor opened and since the promotion began."""
    sale_date = F.col("sale_date")
    # Dates in the same week and month have identical features, so pre-aggregate to the first date of each period.
    period_start = F.greatest(week_start(sale_date), F.trunc(sale_date, "month")).alias(
        "sale_date"
    )
    per_period = filter_selling_days(history_df).groupBy("store_id", period_start)
    per_period = per_period.agg(
        F.count("*").alias("n_rows"), F.sum(LABEL_COLUMN).alias("sales")
    )
    store_window = Window.partitionBy("store_id")
    store_mean = F.sum("sales").over(store_window) / F.sum("n_rows").over(store_window)
    sales_index_df = per_period.withColumn(
        "index_sum", F.col("sales") / store_mean
    ).join(stores_df, "store_id")

    features = calendar_features(sales_index_df.columns)
    entries = {
        name: {"months_open": F.floor(features[name])}
        for name in ("competition_open", "promo_open")
    }
    return (
        sales_index_df.select(
            "store_id", "n_rows", "index_sum", explode_entries("feature_name", entries)
        )
        .filter(F.col("months_open").isNotNull())
        .groupBy("feature_name", "months_open")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("store_id").alias("n_stores"),
            (F.sum("index_sum") / F.sum("n_rows")).alias("mean_index"),
        )
    )


def weekly_totals(history_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Return row counts, store counts, sales and imputed customer totals per ISO week and store type."""
    selling_days_df = filter_selling_days(history_df).withColumn(
        "monday", week_start(F.col("sale_date"))
    )
    weekly_by_store = tally(
        selling_days_df,
        CUSTOMER_FILL_RULES,
        ["store_id", "monday"],
        [F.sum(LABEL_COLUMN).alias("sales_total")],
    )
    store_types_df = stores_df.select(
        "store_id", F.coalesce("store_type", F.lit(NO_SEGMENT)).alias("store_type")
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_rows", "sales_total", "customers_sum", "customers_count")
    ]
    # Keep undated rows and unknown stores for now, because they contribute to the mean used for imputation.
    weekly_by_type = weekly_by_store.join(store_types_df, "store_id", "left").groupBy(
        "monday", "store_type"
    )
    weekly_by_type = stored(
        weekly_by_type.agg(F.count("*").alias("n_stores"), *sum_exprs), "weekly-totals"
    )
    return weekly_by_type.dropna(subset=["monday", "store_type"]).select(
        iso_year(F.col("monday")).alias("iso_year"),
        iso_week(F.col("monday")).cast("int").alias("week_of_year"),
        "store_type",
        "n_rows",
        "n_stores",
        "sales_total",
        customers_total(mean_customers(weekly_by_type))
        .cast("bigint")
        .alias("customers_total"),
        (F.col("sales_total") / F.col("n_rows")).alias("mean_sales"),
    )
