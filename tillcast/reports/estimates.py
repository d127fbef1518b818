"""Single-pass approximate statistics that use fixed-size sketches to avoid shuffling every distinct value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sketches import find_frequent_items, aggregate_sketches
from tillcast.reports.accuracy import add_predicted_sales

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_distinct_counts(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each named expression."""
    entries = []
    for name, column in columns.items():
        # Hash first so that the sketch supports any data type and counts empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION_BITS
        )
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(column).alias("n_values"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return aggregate_sketches(df, F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


def estimate_column_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact non-null count and an estimate per column and percentile (null if there are no values)."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            _approx_percentiles(F.col(name), percentiles),
        )
        for name in columns
    ]
    column_stats_df = aggregate_sketches(df, F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )
    return _explode_percentiles(column_stats_df, "column_name", "n_values", percentiles)


def estimate_error_percentiles(
    prediction_log_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the valid row count and approximate absolute percentage error per model and percentile."""
    abs_pct_error = 100 * F.abs(F.col("ratio") - 1)
    per_model = add_predicted_sales(prediction_log_df).groupBy("model_name")
    per_model = per_model.agg(
        F.count("ratio").alias("n_rows"),
        _approx_percentiles(abs_pct_error, percentiles),
    )
    return _explode_percentiles(
        per_model.filter(F.col("n_rows") > 0), "model_name", "n_rows", percentiles
    )


def find_frequent_stores(sales_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all stores with at least `min_share` of the rows. False positives have at least half that share."""
    frequent_df = find_frequent_items(sales_df, F.col("store_id"), 0.75 * min_share)
    return frequent_df.toDF("store_id", "n_rows", "share_estimate")


def _approx_percentiles(column: Column, percentiles: Sequence[int]) -> Column:
    fractions = [percentile / 100 for percentile in percentiles]
    return F.percentile_approx(
        column.cast("double"), fractions, PERCENTILE_ACCURACY
    ).alias("estimates")


def _explode_percentiles(
    df: DataFrame, key_col: str, count_col: str, percentiles: Sequence[int]
) -> DataFrame:
    exploded_df = df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("at", "percentile_no")
    )
    return exploded_df.select(
        key_col, "percentile_no", count_col, F.get("estimates", "at").alias("estimate")
    )
