"""Queries that fit categorical encoders on the history, without imputation, and apply them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.categories import (
    CategoryTables,
    category_tally,
    label_aggregates,
)
from tillcast.operators.cleaning import clean_days
from tillcast.operators.fills import FillRules, tally
from tillcast.operators.vectors import nonzero_positions
from tillcast.plans.encoding import ONE_HOT, EncodingPlan, FittedEncoding, encoded_name
from tillcast.sources.scratch import new_scratch_path, stored
from tillcast.sources.tables import read_table, read_tables

CATEGORIES = ("store_id", "store_type", "assortment", "promo_interval", "state_holiday")
DAY_CATEGORIES = ("store_id", "day_of_week", "state_holiday")
FULL_PLAN = {
    "one_hot": ["store_type", "assortment", "state_holiday"],
    "label": ["promo_interval"],
    "frequency": ["store_id"],
    "target": ["day_of_week"],
}


def encode_holdout(spark: SparkSession, data_dir: str, plan: EncodingPlan) -> DataFrame:
    """Fit a plan on the history, save and reload it, and apply it to the holdout rows with sales."""
    encoded_df, encoding = _join_and_encode(spark, data_dir, plan)
    return encoded_df.select(*STORE_DAY_KEY, LABEL_COLUMN, *encoding.plan.outputs)


def _join_and_encode(
    spark: SparkSession, data_dir: str, plan: EncodingPlan
) -> tuple[DataFrame, FittedEncoding]:
    history, holdout, stores = read_tables(
        spark, data_dir, "history_days", "holdout_days", "stores"
    )
    encoding = plan.fit(
        category_tally(history, stores, plan.columns),
        new_scratch_path(spark, "encoding"),
    )
    return encoding.transform_joined(clean_days(holdout), stores), encoding


def fit_day_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CategoryTables]:
    """Return the history rows with sales, including unknown stores, and lookup tables for `DAY_CATEGORIES`."""
    daily_df = clean_days(read_table(spark, data_dir, "history_days"))
    stats_df = stored(
        tally(daily_df, FillRules(), DAY_CATEGORIES, label_aggregates(daily_df)),
        "category-tally",
    )
    return daily_df, CategoryTables.fit(
        stats_df, DAY_CATEGORIES, new_scratch_path(spark, "shares"), ranked=False
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the holdout, including `store_id`, and return the positions of the active indicators."""
    encoded_df, encoding = _join_and_encode(
        spark, data_dir, EncodingPlan(one_hot=CATEGORIES)
    )
    return encoding.with_sparse_one_hot(encoded_df).select(
        *STORE_DAY_KEY,
        LABEL_COLUMN,
        F.lit(sum(encoding.widths.values())).cast("bigint").alias("n_indicators"),
        nonzero_positions(F.col(ONE_HOT)).cast("array<bigint>").alias("hot_positions"),
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout categories as their rank among the training values, or -1 if null or unseen."""
    plan = EncodingPlan(
        label=("store_id", "store_type", "promo_interval", "state_holiday")
    )
    return encode_holdout(spark, data_dir, plan)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode holdout categories as their mean training sales, smoothed toward the global mean."""
    plan = EncodingPlan(
        target=("store_id", "store_type", "day_of_week", "state_holiday")
    )
    return encode_holdout(spark, data_dir, plan)


def encode_with_full_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the holdout with a configured plan that uses all four encoders."""
    return encode_holdout(spark, data_dir, EncodingPlan.from_config(FULL_PLAN))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode store, weekday and holiday code as relative frequencies for each history row with sales."""
    daily_df, tables = fit_day_categories(spark, data_dir)
    df = daily_df.select(*STORE_DAY_KEY, "day_of_week", "state_holiday")
    for column in DAY_CATEGORIES:
        df = tables.attach(
            df, column, **{encoded_name(column, "frequency"): "row_share"}
        )
    return df


def fit_encoder_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the label code, relative frequency and target encoding of every category."""
    stats_df = category_tally(
        *read_tables(spark, data_dir, "history_days", "stores"), CATEGORIES
    )
    return CategoryTables.fit(
        stats_df, CATEGORIES, new_scratch_path(spark, "encoder-tables")
    ).lookups(*CATEGORIES)
