"""Mean and mode imputation of missing values.

Fitting has two steps. `tally` aggregates rows into counts and sums, which are additive across stores, batches
and days. `compute_fill_statistics` then derives the fill values from that tally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillcast.exceptions import NothingToFillError
from tillcast.functions.values import exact_sum, nan_to_null, quote_identifier
from tillcast.operators.columns import existing_columns, unique


@dataclass(frozen=True)
class FillRules:
    """Columns to impute with the mean (truncated toward zero) or the mode (ties go to the smallest value)."""

    mean: Sequence[str] = ()
    mode: Sequence[str] = ()

    @property
    def strategies(self) -> dict[str, str]:
        return {**dict.fromkeys(self.mean, "mean"), **dict.fromkeys(self.mode, "mode")}

    def limited_to(self, columns: Sequence[str]) -> "FillRules":
        return FillRules(
            existing_columns(self.mean, columns), existing_columns(self.mode, columns)
        )


DAY_FILL_RULES = FillRules(
    mean=("day_of_week", "customers"), mode=("promo", "school_holiday", "state_holiday")
)
STORE_FILL_RULES = FillRules(
    mean=(
        "competition_distance",
        "competition_open_since_month",
        "competition_open_since_year",
        "promo2_since_week",
        "promo2_since_year",
    ),
    mode=("promo_interval",),
)


def tally(
    df: DataFrame,
    rules: FillRules,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate counts and sums, grouped by `by` and the mode columns.

    The result has `n_rows`, `<name>_sum` and `<name>_count` for each mean column, and the `extra` aggregates.
    """
    keys = [nan_to_null(df, name).alias(name) for name in unique([*by, *rules.mode])]
    sums = [exact_sum(df, name).alias(f"{name}_sum") for name in rules.mean]
    counts = [
        F.count(nan_to_null(df, name)).alias(f"{name}_count") for name in rules.mean
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *sums, *counts, *extra)


def add_tallies(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all remaining columns."""
    return tallies.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in tallies.columns if name not in keys]
    )


def compute_fill_statistics(
    tally_df: DataFrame, rules: FillRules, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_present`, `n_missing` and `fill_value` for each `by` group and `column_name`.

    `fill_value` is a string, or null if all values are missing.
    """
    entries = [_mean_entry(name) for name in rules.mean] + [
        _mode_entry(tally_df, name) for name in rules.mode
    ]
    column_name = F.get(F.lit([*rules.mean, *rules.mode]), "pos").alias("column_name")
    long_df = tally_df.select(*by, "n_rows", F.posexplode(F.array(*entries)))
    counts_df = add_tallies(
        long_df.select(*by, "n_rows", column_name, "col.*"),
        [*by, "column_name", "number", "text"],
    )
    mode = (
        "min_by(text, struct(-n_present, number, text)) FILTER (WHERE text IS NOT NULL)"
    )
    truncated_mean = "string(sum(value_sum) DIV nullif(sum(n_present), 0))"
    return counts_df.groupBy(*by, "column_name").agg(
        F.expr("sum(n_present) AS n_present"),
        F.expr("sum(n_rows - n_present) AS n_missing"),
        F.expr(f"coalesce({mode}, {truncated_mean}) AS fill_value"),
    )


def _mean_entry(name: str) -> Column:
    return _statistics_entry(
        n_present=quote_identifier(f"{name}_count"),
        value_sum=quote_identifier(f"{name}_sum"),
    )


def _mode_entry(tally_df: DataFrame, name: str) -> Column:
    value = quote_identifier(name)
    numeric_value = (
        value if isinstance(tally_df.schema[name].dataType, NumericType) else "NULL"
    )
    return _statistics_entry(
        n_present=f"if({value} IS NULL, 0, n_rows)", number=numeric_value, text=value
    )


def _statistics_entry(
    n_present: str, value_sum: str = "NULL", number: str = "NULL", text: str = "NULL"
) -> Column:
    """Build one column's statistics struct for a tally row. `number` lets tied numeric values sort numerically."""
    return F.expr(
        f"struct(double({number}) AS number, string({text}) AS text, {n_present} AS n_present, "
        f"CAST({value_sum} AS DECIMAL(38, 6)) AS value_sum)"
    )


def fills_from_tally(tally_df: DataFrame, rules: FillRules) -> dict[str, str]:
    """Return each column's fill value as a string. Raise `NothingToFillError` listing any columns with no values."""
    if not rules.strategies:
        return {}
    fill_values = dict(
        compute_fill_statistics(tally_df, rules)
        .select("column_name", "fill_value")
        .collect()
    )
    empty_cols = [name for name in rules.strategies if fill_values.get(name) is None]
    if empty_cols:
        raise NothingToFillError(
            f"no value to fill from in the column {', '.join(empty_cols)}"
        )
    return {name: fill_values[name] for name in rules.strategies}


def fit_fills(df: DataFrame, rules: FillRules) -> dict[str, str]:
    """Compute fill values in a single pass, for the columns in `rules` that exist in `df`."""
    rules = rules.limited_to(df.columns)
    return fills_from_tally(tally(df, rules), rules)


def apply_fills(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls and NaNs with the fill values, preserving column types and skipping missing columns."""
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(df, name),
                F.lit(fill_values[name]).cast(df.schema[name].dataType),
            )
            for name in existing_columns(fill_values, df.columns)
        }
    )


def fill_gaps(df: DataFrame, rules: FillRules) -> DataFrame:
    """Impute missing values using fill values fitted on the same DataFrame."""
    return apply_fills(df, fit_fills(df, rules))


def count_missing(df: DataFrame, names: Sequence[str]) -> Column:
    """Count the null or NaN values in each row across the given columns."""
    return sum((nan_to_null(df, name).isNull().cast("int") for name in names), F.lit(0))
