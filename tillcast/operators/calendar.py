"""Calendar features and date range filters for sales data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import iso_week, months_since_month, months_since_week

NO_MONTH = "none"
# Maps each feature name to its function and that function's input columns.
CALENDAR_FEATURES = {
    "competition_open": (
        months_since_month,
        ("sale_date", "competition_open_since_year", "competition_open_since_month"),
    ),
    "promo_open": (
        months_since_week,
        ("sale_date", "promo2_since_year", "promo2_since_week"),
    ),
    "week_of_year": (iso_week, ("sale_date",)),
}


def calendar_features(columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions for the calendar features whose inputs are all present in `columns`."""
    return {
        name: feature_fn(*map(F.col, input_cols))
        for name, (feature_fn, input_cols) in CALENDAR_FEATURES.items()
        if set(input_cols) <= set(columns)
    }


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add months since the competitor opened, months since the promotion started, and the ISO week."""
    return df.withColumns(calendar_features(df.columns))


def sale_month() -> Column:
    return F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit(NO_MONTH))


def in_date_range_of(df: DataFrame) -> Column:
    """Return a predicate for the inclusive `sale_date` range of `df`. Scans use it to skip files outside the range."""
    min_day, max_day = df.agg(
        F.min(F.unix_date("sale_date")), F.max(F.unix_date("sale_date"))
    ).first()
    if min_day is None:
        return F.lit(False)
    return F.col("sale_date").between(
        *[F.date_from_unix_date(F.lit(day)) for day in (min_day, max_day)]
    )
