"""Skew-aware joins between a large table with hot keys and a lookup table with one row per key."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sketches import find_frequent_items
from tillcast.session import get_shuffle_partitions

# Keys below this share of rows are left to adaptive query execution, so at most 1,000 keys are salted.
HOT_KEY_MIN_SHARE = 0.001
# Salt buckets are hash-partitioned, so each must be much smaller than a task's share to balance the load.
SALT_BUCKETS_PER_TASK = 8
# Shuffling a table this many times larger than the lookup costs far more than broadcasting a size-capped lookup.
BROADCAST_SIZE_RATIO = 20
MAX_LOPSIDED_BYTES = 128 << 20

# Maps each hot key's hash to its share of rows. Hashes are strings so the mapping can be saved as JSON.
KeyShares = Mapping[str, float]


def join_stores(
    sales_df: DataFrame, stores: DataFrame, hot_stores: KeyShares | None = None
) -> DataFrame:
    """Join store attributes onto each row, dropping rows with a null or unknown `store_id`."""
    return join_lookup(sales_df, stores, ["store_id"], hot_keys=hot_stores)


def join_stores_size_aware(
    sales_df: DataFrame, stores: DataFrame, hot_stores: KeyShares | None = None
) -> DataFrame:
    """Join a saved store table like `join_stores`, but also broadcast it when the sales table is much larger.

    Its uncompressed size, estimated from its row count, must be within `MAX_LOPSIDED_BYTES`. Nothing is broadcast
    if the session has broadcast joins disabled.
    """
    stores_bytes = _estimate_size_bytes(stores)
    prefer_broadcast = (
        not sales_df.isStreaming
        and 0
        < _broadcast_threshold(stores)
        < stores_bytes
        <= _estimate_size_bytes(sales_df) // BROADCAST_SIZE_RATIO
    )
    if (
        prefer_broadcast
        and max(stores_bytes, stores.count() * stores._jdf.schema().defaultSize())
        <= MAX_LOPSIDED_BYTES
    ):
        return sales_df.join(F.broadcast(stores), "store_id")
    return join_stores(sales_df, stores, hot_stores)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: KeyShares | None = None,
) -> DataFrame:
    """Perform an 'inner', 'left', 'left_semi' or 'left_anti' join without sending a whole hot key to one task.

    Lookups grow with the number of stores, so they are broadcast only when within the session's broadcast
    threshold. Larger lookups use a shuffle join with salted hot keys. If `hot_keys` is given, `df` is scanned once;
    otherwise an extra pass detects them. Stale hot keys affect performance but never the result.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(
        df,
        lookup_df,
        keys,
        how,
        sketch_hot_keys(df, keys) if hot_keys is None else hot_keys,
    )


def hot_keys_from_tally(
    tally_df: DataFrame, columns: Sequence[str]
) -> dict[str, KeyShares]:
    """Compute each column's exact hot keys, including null, from a table with row counts in `n_rows`."""
    if not columns:
        return {}
    hashes_df = tally_df.select(
        "n_rows", F.posexplode(F.array(*[_key_hash([name]) for name in columns]))
    )
    share = F.col("sum(n_rows)") / tally_df.agg(F.sum("n_rows")).scalar()
    hot_keys_df = (
        hashes_df.groupBy("pos", "col")
        .sum("n_rows")
        .withColumn("share", share)
        .filter(F.col("share") >= HOT_KEY_MIN_SHARE)
    )
    rows = hot_keys_df.collect()
    return {
        name: {str(row.col): row.share for row in rows if row.pos == pos}
        for pos, name in enumerate(columns)
    }


def sketch_hot_keys(df: DataFrame, keys: Sequence[str]) -> KeyShares:
    """Estimate the hot keys of unaggregated data in a single pass without a shuffle."""
    return {
        str(row.item): row.share
        for row in find_frequent_items(df, _key_hash(keys), HOT_KEY_MIN_SHARE).collect()
    }


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Whether Spark's size for the table is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(lookup_df) <= _broadcast_threshold(lookup_df)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: KeyShares,
) -> DataFrame:
    """Perform a shuffle join that splits each hot key into salt buckets and replicates its lookup row to each.

    The salt is derived from the input partition ID. Unlike a random salt it is stable across task retries, and
    unlike a row hash it also distributes exact duplicates.
    """
    key_hash = _key_hash([F.col(name).cast(df.schema[name].dataType) for name in keys])
    total_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket_counts = {
        int(hot_key): ceil(share * total_buckets) for hot_key, share in hot_keys.items()
    }
    bucket_counts = {
        hot_key: n_buckets
        for hot_key, n_buckets in bucket_counts.items()
        if n_buckets > 1
    }
    if not bucket_counts:
        return df.join(lookup_df, list(keys), how)
    bucket_count_map = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    n_salts = F.when(
        key_hash.isin(*bucket_counts), bucket_count_map[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _key_hash(key_cols: Sequence[Column | str]) -> Column:
    """Hash keys as strings, so saved statistics still apply when the key type has a different width."""
    return F.xxhash64(*[F.call_function("string", key_col) for key_col in key_cols])
