"""Fixed-size sketches that summarize an entire table."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import get_shuffle_partitions

MAX_TASK_WAVES = 4


def aggregate_sketches(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate all rows into sketches, with the task count bounded by cluster size rather than input size.

    All partial sketches are merged in a single task. With one task per input split, a large table would send
    it hundreds of thousands of sketches.
    """
    return df.coalesce(MAX_TASK_WAVES * get_shuffle_partitions(df.sparkSession)).agg(
        *aggregates
    )


def find_frequent_items(df: DataFrame, item: Column, min_share: float) -> DataFrame:
    """Return up to `1 / min_share` non-null items whose estimated `share` of `n_rows` is at least `min_share`.

    No per-item data is shuffled. The sketch has ten counters for each item that could qualify, which keeps the
    estimation error within a third of `min_share`.
    """
    n_items = ceil(1 / min_share) + 1
    sketch = F.call_function(
        "approx_top_k", "item", F.lit(n_items), F.lit(10 * n_items)
    )
    return (
        aggregate_sketches(
            df.select(item.alias("item")),
            F.count("*").alias("n_rows"),
            sketch.alias("items"),
        )
        .select("n_rows", F.inline("items"))
        .select("item", "n_rows", (F.col("count") / F.col("n_rows")).alias("share"))
        .filter(F.col("item").isNotNull() & (F.col("share") >= min_share))
    )
