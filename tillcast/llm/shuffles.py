"""Two skew-resistant shuffles that co-locate related rows in bounded-size groups, even for hot keys."""

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    Ragged,
    from_bytes,
    sizes_to_offsets,
    find_runs,
    splitmix64,
    split_batches_by_bytes,
)
from tillcast.llm.documents import materialize_lookup
from tillcast.session import get_shuffle_partitions

ENTRIES_PER_SHARD = 500_000
# Tiles are hash-partitioned across tasks, so each task needs tiles from several shards to balance the load.
MIN_SHARDS_PER_TASK = 4
# Only entries with shared keys are shuffled back by owner, so one owner group can hold several shards' worth.
SHARDS_PER_OWNER_GROUP = 4

Entries = tuple[np.ndarray, np.ndarray]


def find_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    n_entries: int,
) -> DataFrame:
    """Return the sorted `keys` that each `owner` shares with another owner, omitting owners that share none.

    `extract_entries` returns the 64-bit keys and owners for a batch of texts; `n_entries` estimates the total entry
    count. Most keys occur once, and per-row overhead would far exceed their size, so entries are shuffled as packed
    binary, one row per input block and key shard.

    A map-side combine sends each key to its shard only once per block. Entries for the key's other owners in that
    block are already known to be shared and are salted across all shards. Shards are assigned to tasks round-robin,
    because hash partitioning so few groups would give some tasks several times their share.

    The second shuffle is packed too, one row per shard and owner group. An owner's keys span many shards, so one row
    per shard and owner would scale with the product of two counts that both grow with the input.
    """
    n_tasks = get_shuffle_partitions(texts.sparkSession)
    n_shards = n_tasks * max(1, ceil(n_entries / ENTRIES_PER_SHARD / n_tasks))
    n_groups = max(MIN_SHARDS_PER_TASK * n_tasks, n_shards // SHARDS_PER_OWNER_GROUP)

    def pack_block(block: list[Entries]) -> pa.RecordBatch:
        keys, owners = (np.concatenate(column).view(np.int64) for column in zip(*block))
        keys, owners, shared, is_first = _combine_entries(
            keys, owners, np.zeros(len(keys), bool)
        )
        shards = splitmix64(np.where(is_first, keys, keys + owners)) % n_shards
        return _pack_by_group(
            "shard", shards, n_shards, keys=keys, owners=owners, shared=shared
        )

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[Entries] = []
        for batch in split_batches_by_bytes(batches):
            block.append(extract_entries(batch))
            if sum(len(keys) for keys, _ in block) >= ENTRIES_PER_SHARD:
                yield pack_block(block)
                block = []
        if block:
            yield pack_block(block)

    def filter_shared_entries(shard: pa.Table) -> pa.Table:
        keys, owners = (
            from_bytes(shard[name]).values.view(np.int64) for name in ("keys", "owners")
        )
        keys, owners, shared, _ = _combine_entries(
            keys, owners, from_bytes(shard["shared"]).values.view(bool)
        )
        keys, owners = keys[shared], owners[shared]
        return pa.table(
            _pack_by_group(
                "owner_group",
                splitmix64(owners) % n_groups,
                n_groups,
                keys=keys,
                owners=owners,
            )
        )

    def collect_keys_by_owner(group: pa.Table) -> pa.Table:
        keys, owners = (
            from_bytes(group[name]).values.view(np.int64) for name in ("keys", "owners")
        )
        order = np.lexsort((keys, owners))
        order = order[find_runs(owners[order], keys[order])[0]]
        starts, sizes = find_runs(owners[order])
        return pa.table(
            {
                "owner": owners[order[starts]],
                "keys": Ragged(keys[order], sizes_to_offsets(sizes)).to_arrow(),
            }
        )

    return (
        texts.mapInArrow(
            pack_blocks, "shard int, keys binary, owners binary, shared binary"
        )
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(
            filter_shared_entries, "owner_group int, keys binary, owners binary"
        )
        .groupBy("owner_group")
        .applyInArrow(collect_keys_by_owner, "owner long, keys array<long>")
    )


def _pack_by_group(
    name: str, group_ids: np.ndarray, n_groups: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct group ID, with the group's values in each column packed as binary."""
    order = np.argsort(group_ids.astype(np.min_scalar_type(n_groups)), kind="stable")
    starts, sizes = find_runs(group_ids[order])
    packed = {
        column: Ragged(values[order], sizes_to_offsets(sizes)).to_binary()
        for column, values in columns.items()
    }
    return pa.record_batch({name: group_ids[order[starts]].astype(np.int32), **packed})


def _combine_entries(
    keys: np.ndarray, owners: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate (key, owner) entries, preserving input order.

    Returns the keys, the owners, a mask of entries whose key is shared, and a mask that selects one entry per key.
    """
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    implies_shared = shared[order] | (
        owners[order] != np.repeat(owners[order[starts]], sizes)
    )
    shared_idx = order[
        np.repeat(Ragged(implies_shared, sizes_to_offsets(sizes)).sums() > 0, sizes)
    ]
    shared, is_first = np.zeros((2, len(keys)), bool)
    shared[shared_idx] = True
    is_first[order[starts]] = True
    shared_idx = shared_idx[np.lexsort((owners[shared_idx], keys[shared_idx]))]
    keep_mask = is_first.copy()
    keep_mask[shared_idx[find_runs(keys[shared_idx], owners[shared_idx])[0]]] = True
    return keys[keep_mask], owners[keep_mask], shared[keep_mask], is_first[keep_mask]


def cogroup_in_tiles(
    build_df: DataFrame,
    probe_df: DataFrame,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_weight: int,
    residents_visit: bool = False,
) -> DataFrame:
    """Cogroup by shard so that each pair of build and probe rows is in exactly one `tile_func(build, probe)` call.

    Both DataFrames need the integer columns `shard`, `weight` and `salt`. If one side of a shard has a total weight
    above `max_weight`, it is split by salt into chunks of about that weight, and each chunk is paired with every chunk
    of the other side. Both DataFrames are evaluated twice, the first time only to sum the weights.

    With `residents_visit`, both sides must have the same columns, and every build row also acts as a probe row in its
    own shard (a self-join). It is shuffled a second time only if that shard is split.
    """
    self_probe_weight = F.col("weight") if residents_visit else F.lit(0)
    weights = build_df.select(
        "shard", F.col("weight").alias("rows"), self_probe_weight.alias("columns")
    ).union(probe_df.select("shard", F.lit(0), "weight"))
    tile_grids = materialize_lookup(
        weights.groupBy("shard")
        .agg(
            *[
                F.ceil(F.sum(axis) / max_weight).alias(f"n_{axis}")
                for axis in ("rows", "columns")
            ]
        )
        .filter(F.greatest("n_rows", "n_columns") > 1),
        "tile-grids",
    )
    if residents_visit:
        probe_df = probe_df.unionByName(build_df.join(tile_grids, "shard", "left_semi"))

    def group_by_tile(df: DataFrame, split_axis: str, replica_axis: str):
        n_splits, n_replicas = (
            F.greatest(f"n_{name}s", F.lit(1)) for name in (split_axis, replica_axis)
        )
        tiles = (
            df.join(tile_grids, "shard", "left")
            .withColumn(f"tile_{split_axis}", F.pmod(F.xxhash64("salt"), n_splits))
            .withColumn(
                f"tile_{replica_axis}", F.explode(F.sequence(F.lit(0), n_replicas - 1))
            )
            .withColumns(
                {"is_whole": F.col("n_rows").isNull()} if residents_visit else {}
            )
            .drop("n_rows", "n_columns", "weight", "salt")
        )
        # Both sides may derive from the same DataFrame, so alias the columns to avoid ambiguous references.
        tiles = tiles.select(*[F.col(name).alias(name) for name in tiles.columns])
        return tiles.groupBy("shard", "tile_row", "tile_column")

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if residents_visit and left.num_rows and left["is_whole"][0].as_py():
            right = pa.concat_tables([left, right], promote_options="default")
        return (
            tile_func(left, right) if left.num_rows and right.num_rows else pa.table({})
        )

    return (
        group_by_tile(build_df, "row", "column")
        .cogroup(group_by_tile(probe_df, "column", "row"))
        .applyInArrow(process_tile, schema)
    )
