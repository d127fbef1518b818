"""Deterministic, hash-based train/validation split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.values import named
from tillcast.session import get_shuffle_partitions

VALID_SHARE = 0.3
SPLIT_SEED = 42
DUPLICATES_PER_CHUNK = 10_000
_HASH_BUCKETS = 1_000_000


def is_train() -> Column:
    return F.col("side") == "train"


def is_valid() -> Column:
    return F.col("side") == "valid"


def with_train_valid_split(
    df: DataFrame, valid_share: float = VALID_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a `side` column of 'train' or 'valid'. The split depends on the data and seed, not on row order.

    Each row is hashed together with its index among its exact duplicates. Without that index, all duplicates
    would fall in the same split, and a heavily duplicated row would skew the split ratio.
    """
    columns = [named(name) for name in df.columns]
    bucket = F.pmod(F.xxhash64(F.lit(seed), "_copy_no", *columns), F.lit(_HASH_BUCKETS))
    split = F.when(bucket < round(valid_share * _HASH_BUCKETS), "valid").otherwise(
        "train"
    )
    return _number_duplicates(df).select(*columns, split.alias("side"))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Count each distinct row and explode it back with a `_copy_no` index, chunking large groups across tasks."""
    counts_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("_n_copies"))
    n_copies = F.col("_n_copies")
    chunk_start = F.col("_first")
    single_chunk_df = counts_df.filter(n_copies <= DUPLICATES_PER_CHUNK).withColumn(
        "_first", F.lit(1)
    )
    multi_chunk_df = (
        counts_df.filter(n_copies > DUPLICATES_PER_CHUNK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), n_copies, F.lit(DUPLICATES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first")
    )
    chunk_end = F.least(chunk_start + (DUPLICATES_PER_CHUNK - 1), n_copies)
    return single_chunk_df.unionByName(multi_chunk_df).withColumn(
        "_copy_no", F.explode(F.sequence(chunk_start, chunk_end))
    )
