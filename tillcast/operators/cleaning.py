"""Row filters and value normalization for sales tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.sales import holiday_code, has_positive_sales
from tillcast.layouts import LABEL_COLUMN


def filter_selling_days(sales_df: DataFrame) -> DataFrame:
    """Keep rows with finite, positive sales, the only ones for which percentage error is defined."""
    return sales_df.filter(has_positive_sales())


def normalize_holidays(sales_df: DataFrame) -> DataFrame:
    """Normalize "no holiday" values to a single code, if the `state_holiday` column exists."""
    if "state_holiday" not in sales_df.columns:
        return sales_df
    return sales_df.withColumn("state_holiday", holiday_code(F.col("state_holiday")))


def clean_days(sales_df: DataFrame) -> DataFrame:
    """Filter to positive sales and normalize holidays. Planned days have no sales column and are not filtered."""
    return normalize_holidays(
        filter_selling_days(sales_df) if LABEL_COLUMN in sales_df.columns else sales_df
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain any null or NaN."""
    return df.dropna(how="any")
