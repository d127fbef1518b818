"""Data drift reports comparing the holdout data with the history used to fit the features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import total
from tillcast.operators.cleaning import clean_days
from tillcast.operators.columns import existing_columns
from tillcast.operators.footfall import footfall_tally, compute_store_footfall
from tillcast.operators.joins import join_stores
from tillcast.operators.reshape import explode_entries, union_with_label
from tillcast.sources.scratch import stored


def compute_category_drift(
    history_df: DataFrame,
    holdout_df: DataFrame,
    stores_df: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return each dataset's row count and share per column and category, with a new, absent or shared status."""
    group_keys = ["store_id", *existing_columns(columns, history_df.columns)]
    datasets = {"history": history_df, "holdout": holdout_df}
    combined_df = union_with_label(
        {side: clean_days(df).select(*group_keys) for side, df in datasets.items()},
        "side",
    )
    counts_df = combined_df.groupBy(*group_keys).agg(
        *[F.count_if(F.col("side") == side).alias(f"n_{side}") for side in datasets]
    )
    joined_df = join_stores(stored(counts_df, "category-counts"), stores_df)

    categories = explode_entries(
        "column_name",
        {name: {"category": F.col(name).cast("string")} for name in columns},
    )
    shares = {
        f"{side}_share": F.try_divide(
            f"n_{side}", joined_df.agg(total(f"n_{side}")).scalar()
        )
        for side in datasets
    }
    status = (
        F.when(F.col("n_history") == 0, "new")
        .when(F.col("n_holdout") == 0, "absent")
        .otherwise("shared")
    )
    return (
        joined_df.select(categories, "n_history", "n_holdout")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(*[F.sum(f"n_{side}").alias(f"n_{side}") for side in datasets])
        .withColumns({**shares, "status": status})
    )


def compute_footfall_drift(
    history_df: DataFrame, holdout_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Return separately imputed history and holdout footfall, and their ratio, for known stores with sales in both."""

    def compute_footfall(sales_df: DataFrame, side: str) -> DataFrame:
        return compute_store_footfall(
            stored(footfall_tally(sales_df), "footfall-tally")
        ).select(
            "store_id",
            F.col("customers_total").alias(f"{side}_customers"),
            F.col("open_count").alias(f"{side}_days_counted"),
            F.col("customer_per_day").alias(f"{side}_per_day"),
        )

    joined_df = compute_footfall(history_df, "history").join(
        compute_footfall(holdout_df, "holdout"), "store_id"
    )
    ratio = F.try_divide("holdout_per_day", "history_per_day")
    return joined_df.join(stores_df, "store_id", "left_semi").withColumn(
        "traffic_ratio", ratio
    )
