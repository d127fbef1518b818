"""Queries that profile the input data for quality, drift and sales patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.cleaning import clean_days, filter_selling_days
from tillcast.operators.fills import DAY_FILL_RULES, STORE_FILL_RULES
from tillcast.operators.joins import join_stores
from tillcast.operators.reshape import union_with_label
from tillcast.plans.features import DEFAULT_ENCODING
from tillcast.reports import drift, estimates, quality, sales
from tillcast.sources.tables import read_named_tables, read_table, read_tables

_SALES_TABLES = ("history_days", "holdout_days")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each input column before filtering or imputation."""
    tables = read_named_tables(
        spark, data_dir, *_SALES_TABLES, "planned_days", "stores"
    )
    return union_with_label(
        {name: quality.count_missing_values(df) for name, df in tables.items()}
    )


def fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's fill value and number of imputed values, computed separately for each table."""
    tables = read_named_tables(spark, data_dir, *_SALES_TABLES)
    reports = {
        name: quality.build_imputation_report(clean_days(df), DAY_FILL_RULES)
        for name, df in tables.items()
    }
    reports["stores"] = quality.build_imputation_report(
        read_table(spark, data_dir, "stores"), STORE_FILL_RULES
    )
    return union_with_label(reports)


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values that would silently reach the features, such as wrong weekdays and negative footfall."""
    tables = read_named_tables(spark, data_dir, *_SALES_TABLES)
    return union_with_label(
        {name: quality.count_rule_violations(df) for name, df in tables.items()}
    )


def store_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and null dates in each store's history."""
    return quality.compute_day_coverage(read_table(spark, data_dir, "history_days"))


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history and holdout rows by outcome: retained, or dropped by the sales filter or the store join."""
    tables = read_named_tables(spark, data_dir, *_SALES_TABLES)
    return quality.count_rows_by_outcome(
        tables, "history_days", read_table(spark, data_dir, "stores")
    )


def unscorable_holdout_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holdout stores that cannot be scored, with the reason and the total sales excluded."""
    return quality.find_unscorable_stores(
        *read_tables(spark, data_dir, *_SALES_TABLES, "stores")
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category frequencies in history and holdout, including values unseen or absent at scoring time."""
    return drift.compute_category_drift(
        *read_tables(spark, data_dir, *_SALES_TABLES, "stores"),
        DEFAULT_ENCODING.one_hot
    )


def store_traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's training and holdout footfall to detect stale values of the saved feature."""
    return drift.compute_footfall_drift(
        *read_tables(spark, data_dir, *_SALES_TABLES, "stores")
    )


def target_scale_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the label distribution on the original and three log scales to help choose a target transform."""
    return sales.profile_label(read_table(spark, data_dir, "history_days"))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's sales uplift on promotion days with the typical uplift for its store type."""
    return sales.compute_uplift_by_store(
        *read_tables(spark, data_dir, "history_days", "stores")
    )


def sales_by_months_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales relative to each store's baseline in the months around a competitor opening or promotion start."""
    return sales.compute_sales_index_by_months_open(
        *read_tables(spark, data_dir, "history_days", "stores")
    )


def weekly_sales_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and footfall by ISO week and store type to show seasonality."""
    return sales.weekly_totals(*read_tables(spark, data_dir, "history_days", "stores"))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities in the training data to help choose encoders."""
    history, stores = read_tables(spark, data_dir, "history_days", "stores")
    columns = (
        *STORE_DAY_KEY,
        "customers",
        *DEFAULT_ENCODING.one_hot,
        "competition_distance",
    )
    exprs = {name: F.col(name) for name in columns}
    exprs["store_day"] = F.when(
        F.col("sale_date").isNotNull(), F.xxhash64(*STORE_DAY_KEY)
    )
    return estimates.estimate_distinct_counts(
        join_stores(filter_selling_days(history), stores), exprs
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sales, footfall and competitor distance to detect outliers and drift."""
    distances = read_table(spark, data_dir, "stores").select(
        "store_id", "competition_distance"
    )
    columns = (LABEL_COLUMN, "customers", "competition_distance")
    return union_with_label(
        {
            name: estimates.estimate_column_percentiles(
                join_stores(filter_selling_days(df), distances), columns, range(1, 100)
            )
            for name, df in read_named_tables(spark, data_dir, *_SALES_TABLES).items()
        }
    )


def approx_frequent_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store IDs that account for at least 1% of rows with positive sales and would dominate training."""
    return estimates.find_frequent_stores(
        filter_selling_days(read_table(spark, data_dir, "history_days"))
    )
