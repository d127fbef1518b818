"""Average store footfall, measured in customers per reported day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import WIDE_INTEGER_TYPE, floor_divide, truncating_divide
from tillcast.operators.cleaning import filter_selling_days
from tillcast.operators.fills import FillRules, tally

FOOTFALL_SUM_COLUMNS = ("n_rows", "customers_sum", "customers_count", "open_count")
CUSTOMER_FILL_RULES = FillRules(mean=("customers",))


def open_count() -> Column:
    """Count the days with a non-null `is_open`, including days when it is zero."""
    return F.count("is_open").alias("open_count")


def footfall_tally(sales_df: DataFrame) -> DataFrame:
    """Aggregate `FOOTFALL_SUM_COLUMNS` per store over days with positive sales, including a null `store_id`.

    Missing `customers` values are counted rather than imputed, so the tally can be extended or corrected later
    even if the imputation mean has changed.
    """
    return tally(
        filter_selling_days(sales_df),
        CUSTOMER_FILL_RULES,
        by=["store_id"],
        extra=[open_count()],
    )


def mean_customers(tally_df: DataFrame) -> Column:
    """Return the truncated mean of `customers` over the whole tally as a scalar subquery."""
    return tally_df.select(
        truncating_divide(F.sum("customers_sum"), F.sum("customers_count"))
    ).scalar()


def customers_total(fill_value: Column) -> Column:
    """Return the total customers for a tally row, imputing missing values with `fill_value`."""
    n_missing = F.col("n_rows") - F.col("customers_count")
    return F.floor(
        F.coalesce("customers_sum", F.lit(0))
        + n_missing * fill_value.cast(WIDE_INTEGER_TYPE)
    )


def compute_store_footfall(
    tally_df: DataFrame, fill_value: Column | None = None
) -> DataFrame:
    """Compute `n_rows`, `customers_total`, `open_count` and `customer_per_day` per store from a footfall tally.

    Missing values are imputed with `fill_value`, which defaults to the tally's mean. `customer_per_day` is
    rounded down, and is null for stores whose `is_open` is always null.
    """
    customers = customers_total(
        mean_customers(tally_df) if fill_value is None else fill_value
    )
    return tally_df.withColumn("customers", customers).select(
        "store_id",
        "n_rows",
        F.col("customers").cast("bigint").alias("customers_total"),
        "open_count",
        floor_divide(F.col("customers"), F.col("open_count")).alias("customer_per_day"),
    )


def compute_known_store_footfall(tally_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute footfall for the stores in `stores`. Unmatched tally rows still contribute to the imputation mean."""
    return compute_store_footfall(tally_df).join(stores, "store_id", "left_semi")
