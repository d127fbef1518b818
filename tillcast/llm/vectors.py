"""Helpers for converting embeddings to matrices within tasks and querying all rows in blocks of bounded size."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import ragged_from_lists, concat_ranges, find_runs
from tillcast.session import get_shuffle_partitions

# Vector components per shard or query block: 65,536 vectors of 64 dimensions.
VALUES_PER_SHARD = 1 << 22
# A table is sharded across all cores once each shard would have this many rows.
MIN_SHARD_ROWS = 256
TASKS_PER_CORE = 16
# Size of a task's working arrays, which are fastest when they fit in the CPU cache.
VALUES_PER_BATCH = 1 << 18


def is_quantizable(embedding: Column, scale: int) -> Column:
    """Check that a vector is finite and its norm times `scale` is below 2^31, so that products fit in 64 bits."""
    squared_norm = F.aggregate(embedding, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return squared_norm < (2.0**31 / scale) ** 2


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding each row to `dimension`."""
    vectors = ragged_from_lists(embeddings)
    matrix = np.zeros((len(embeddings), dimension))
    matrix[np.arange(dimension) < vectors.sizes[:, None]] = vectors.values
    return matrix


def quantize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int, scale: int
) -> np.ndarray:
    """Zero-pad the vectors to `dimension` and quantise each component x to floor(scale * x)."""
    return np.floor(scale * as_matrix(embeddings, dimension)).astype(np.int64)


def get_max_dimension(*tables: pa.Table) -> int:
    """Return the largest `embedding` dimension across the tables."""
    return max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() for table in tables
    )


def iter_batch_slices(
    n_rows: int, values_per_row: int, values_per_batch: int = VALUES_PER_BATCH
) -> Iterator[slice]:
    batch_size = max(1, values_per_batch // max(values_per_row, 1))
    return (
        slice(start, min(start + batch_size, n_rows))
        for start in range(0, n_rows, batch_size)
    )


def top_k_per_group(groups: np.ndarray, k: int, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the first `k` entries in each group, ordered by group and then by `sort_keys`."""
    sorted_indices = np.lexsort((*reversed(sort_keys), groups))
    return sorted_indices[concat_ranges(0, find_runs(groups[sorted_indices])[1]) < k]


def choose_shard_count(
    spark: SparkSession, n_rows: int, dimension: int | None, values_per_shard: int
) -> int:
    """Return a shard count that limits each shard to about `values_per_shard` components and keeps the cores busy."""
    min_shards_for_memory = ceil(n_rows * (dimension or 1) / values_per_shard)
    return max(
        1,
        min_shards_for_memory,
        min(spark.sparkContext.defaultParallelism, ceil(n_rows / MIN_SHARD_ROWS)),
    )


def with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Add a `shard` column by hashing `vec_id`, so frequent vectors or labels do not cause skew."""
    return df.withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards).cast("int"))


def query_all_shards(
    vectors: DataFrame,
    n_shards: int,
    queries: DataFrame,
    query_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    values_per_block: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Call `query_fn(shard, block)` once for each tile, that is, each pair of a vector `shard` and a query block.

    `queries` should be materialised. It can be as large as `vectors`, since nothing is broadcast. Queries are split
    into blocks of about `values_per_block` components, and tiles are assigned to tasks round-robin to balance the load.
    """
    n_queries, dimension = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_blocks = max(1, ceil(n_queries * (dimension or 1) / values_per_block))
    n_tasks = min(
        n_shards * n_blocks,
        TASKS_PER_CORE * get_shuffle_partitions(vectors.sparkSession),
    )

    def group_by_tile(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        task_id = (
            (F.col("shard").cast("long") * n_blocks + F.col("block")) % n_tasks
        ).cast("int")
        # Both sides may derive from the same DataFrame, so alias the columns to avoid ambiguous references.
        tiles = replicated.select(
            task_id.alias("task"),
            *[F.col(name).alias(name) for name in replicated.columns]
        )
        return tiles.repartitionById(n_tasks, "task").groupBy("task", "shard", "block")

    def process_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            query_fn(shard, block)
            if shard.num_rows and block.num_rows
            else pa.table({})
        )

    query_blocks = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )
    return (
        group_by_tile(vectors, "block", n_blocks)
        .cogroup(group_by_tile(query_blocks, "shard", n_shards))
        .applyInArrow(process_tile, schema)
    )
