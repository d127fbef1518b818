"""Data quality reports on missing values, rule violations, duplicates and dropped rows in the input tables."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import weekday
from tillcast.functions.sales import has_positive_sales
from tillcast.functions.values import is_finite, nan_to_null, total
from tillcast.layouts import LABEL_COLUMN, STORE_DAY_KEY
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.fills import FillRules, compute_fill_statistics, tally
from tillcast.operators.reshape import explode_entries, union_with_label
from tillcast.sources.tables import create_small_df

FLAG_COLUMNS = ("is_open", "promo", "school_holiday")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count each column's null or NaN values and the stores for which the column is entirely missing."""
    count_aliases = {name: f"present_{index}" for index, name in enumerate(df.columns)}
    store_counts_df = df.groupBy("store_id").agg(
        F.count("*").alias("n_rows"),
        *[
            F.count(nan_to_null(df, name)).alias(alias)
            for name, alias in count_aliases.items()
        ],
    )
    has_store = F.col("store_id").isNotNull()
    n_rows = F.col("n_rows")
    totals_df = store_counts_df.agg(
        total("n_rows").alias("n_rows"),
        *[
            total(n_rows - F.col(alias)).alias(f"{alias}_gaps")
            for alias in count_aliases.values()
        ],
        *[
            F.count_if(has_store & (F.col(alias) == 0)).alias(f"{alias}_stores")
            for alias in count_aliases.values()
        ],
    )
    entries = {
        name: {
            "n_rows": n_rows,
            "n_missing": F.col(f"{alias}_gaps"),
            "missing_share": F.try_divide(f"{alias}_gaps", n_rows),
            "n_stores_all_missing": F.col(f"{alias}_stores"),
        }
        for name, alias in count_aliases.items()
    }
    return totals_df.select(explode_entries("column_name", entries))


def build_imputation_report(df: DataFrame, rules: FillRules) -> DataFrame:
    """Return the imputation strategy, counts and fill value for each column in `rules`, even if `df` is empty."""
    strategies_df = create_small_df(
        df.sparkSession, rules.strategies.items(), "column_name string, strategy string"
    )
    stats_df = compute_fill_statistics(tally(df, rules), rules)
    return strategies_df.join(stats_df, "column_name", "left").fillna(
        0, ["n_present", "n_missing"]
    )


def get_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each sales validation rule. Null and NaN values are not violations."""
    sales = F.col(LABEL_COLUMN)
    is_open = F.col("is_open")
    return {
        "wrong_weekday": F.col("day_of_week") != weekday(F.col("sale_date")),
        "negative_sales": sales < 0,
        "negative_customers": F.col("customers") < 0,
        "sold_while_shut": (is_open == 0) & has_positive_sales(),
        "open_without_sales": (is_open == 1) & (sales == 0),
        "odd_flag": reduce(or_, [~F.col(flag).isin(0, 1) for flag in FLAG_COLUMNS]),
    }


def count_rule_violations(sales_df: DataFrame) -> DataFrame:
    """Return the total row count, violation count and number of affected stores for each rule."""
    rules = get_violation_conditions()
    store_counts_df = sales_df.groupBy("store_id").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(is_violation).alias(name) for name, is_violation in rules.items()],
    )
    has_store = F.col("store_id").isNotNull()
    totals_df = store_counts_df.agg(
        *[total(name).alias(name) for name in ("n_rows", *rules)],
        *[
            F.count_if(has_store & (F.col(name) > 0)).alias(f"{name}_stores")
            for name in rules
        ],
    )
    entries = {
        name: {
            "n_rows": F.col("n_rows"),
            "n_violations": F.col(name),
            "n_stores": F.col(f"{name}_stores"),
        }
        for name in rules
    }
    return totals_df.select(explode_entries("rule_name", entries))


def compute_day_coverage(sales_df: DataFrame) -> DataFrame:
    """Summarize date coverage per store, counting undated rows and distinct, duplicate and missing dates."""
    sale_date, gap = F.col("sale_date"), F.col("gap")
    daily_counts_df = (
        sales_df.filter(F.col("store_id").isNotNull())
        .groupBy(*STORE_DAY_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    # Pre-aggregation limits each window partition to one row per date, regardless of the store's row count.
    previous_date = F.lag(sale_date).over(
        Window.partitionBy("store_id").orderBy(sale_date)
    )
    return (
        daily_counts_df.withColumn(
            "gap", F.datediff(sale_date, previous_date).cast("bigint") - 1
        )
        .groupBy("store_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total(F.when(sale_date.isNull(), F.col("n_rows"))).alias("n_undated"),
            F.min(sale_date).alias("first_date"),
            F.max(sale_date).alias("last_date"),
            F.count(sale_date).alias("n_days"),
            F.count_if(sale_date.isNotNull() & (F.col("n_rows") > 1)).alias(
                "n_repeated_days"
            ),
            total(gap).alias("n_missing_days"),
            F.coalesce(F.max(gap), F.lit(0)).alias("longest_gap_days"),
        )
    )


def count_rows_by_outcome(
    tables: Mapping[str, DataFrame], history_name: str, stores_df: DataFrame
) -> DataFrame:
    """Count rows per table and outcome, showing which are used and which the sales filter or store join drops."""
    sales = F.col(LABEL_COLUMN)
    invalid_reason = F.when(sales.isNull() | ~is_finite(sales), "no_sales_value").when(
        sales <= 0, "not_positive"
    )
    counts_df = union_with_label(
        {
            name: df.groupBy("store_id", invalid_reason.alias("fault")).count()
            for name, df in tables.items()
        }
    )
    has_history_sales = (F.col("table_name") == history_name) & F.col("fault").isNull()
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("store_id").isNull(), "no_store")
        .when(F.col("known").isNull(), "unknown_store")
        .when(F.bool_or(has_history_sales).over(Window.partitionBy("store_id")), "used")
        .otherwise("untrained_store")
    )
    return (
        counts_df.join(_flag_known_stores(stores_df), "store_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("table_name", "outcome")
        .agg(F.sum("count").alias("n_rows"), F.count("store_id").alias("n_stores"))
        .withColumn(
            "row_share",
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("table_name")),
        )
    )


def find_unscorable_stores(
    history_df: DataFrame, holdout_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Return holdout stores that a model trained on this history cannot score, with the reason and affected sales."""
    selling_days_df = filter_selling_days(holdout_df).filter(
        F.col("store_id").isNotNull()
    )
    holdout_totals_df = selling_days_df.groupBy("store_id").agg(
        F.count("*").alias("n_rows"),
        F.sum(LABEL_COLUMN).alias("sales_total"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    history_counts_df = history_df.groupBy("store_id").agg(
        F.count_if(has_positive_sales()).alias("n_sold")
    )
    reason = (
        F.when(F.col("known").isNull(), "unknown_store")
        .when(F.col("n_sold").isNull(), "no_history")
        .when(F.col("n_sold") == 0, "never_sold")
    )
    return (
        holdout_totals_df.join(_flag_known_stores(stores_df), "store_id", "left")
        .join(history_counts_df, "store_id", "left")
        .select(
            "store_id",
            reason.alias("reason"),
            "n_rows",
            "sales_total",
            "first_date",
            "last_date",
        )
        .filter(F.col("reason").isNotNull())
    )


def _flag_known_stores(stores_df: DataFrame) -> DataFrame:
    return stores_df.select("store_id", F.lit(True).alias("known"))
