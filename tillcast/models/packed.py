"""Gradient boosting for large datasets, which Spark caches as blocks of packed bin indices.

MLlib keeps several objects per row, on the order of a hundred bytes in total. Once they exceed executor memory, every
level of every tree rereads them from disk. Here a row takes a few bytes plus its residual. The bins, split criterion
and resulting model type are MLlib's. Each tree level is one job that aggregates all rows by node and bin; tasks return
only these histograms, whose size depends on the tree rather than the row count.
"""

import pickle
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import closing
from copy import copy
from functools import partial
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel, TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.flags import unpack_flag_columns
from tillcast.models.binned import BinnedLearner
from tillcast.models.boosting import BoostingSettings
from tillcast.models.ensembles import RoundError
from tillcast.models.histograms import (
    N_CODES,
    Binning,
    RowBlock,
    TreeRouter,
    HistogramAccumulator,
    Tree,
    find_best_splits,
    looked_up,
)
from tillcast.operators.splits import is_train
from tillcast.session import arrow_batches_by_rows, reduce_task_latency
from tillcast.sources.scratch import (
    Workspace,
    checkpointed,
    delete_rdd_checkpoint,
    get_shared_folder,
)

# Below this row count MLlib's data fits in memory, and its jobs start faster because they need no Python worker.
LEAST_PACKED_ROWS = 1_000_000
# Rows are packed from dense batches, which would use too much memory with high-cardinality one-hot features.
MAX_PACKED_INPUTS = 1000
ROWS_PER_BLOCK = 20_000
# Small blocks balance better across partitions, but long arrays aggregate faster.
BLOCKS_PER_BATCH = 8
ROWS_PER_TASK = (500_000, 8_000_000)
# Every task's closure includes the compressed trees added since the last checkpoint.
TREES_PER_CHECKPOINT = 16
# With more tasks than this, histograms are merged on the executors before being collected.
HISTOGRAMS_PER_SUM = 32
# Optional column holding `features` as a struct of doubles and bitmasks, which is much faster to pack.
INPUTS = "inputs"
_PACKED_SCHEMA = "turn int, task long, on_train boolean, block binary, residuals binary"

SparseHistogram = tuple[np.ndarray, np.ndarray]


def should_pack(df: DataFrame, settings: BoostingSettings) -> bool:
    if settings.bins > N_CODES or df.count() < LEAST_PACKED_ROWS:
        return False
    return 0 < len(df.first().features) <= MAX_PACKED_INPUTS


def fit_binning(df: DataFrame, settings: BoostingSettings) -> Binning:
    """Compute MLlib's bin edges from a sample of the training set, using the same sample size as MLlib."""
    train_df = df.filter(is_train())
    fraction = min(1.0, max(settings.bins**2, 10_000) / max(1, train_df.count()))
    with Workspace(df.sparkSession):
        sample = train_df.filter(F.rand(settings.seed) < fraction)
        sample = checkpointed(
            sample.select(
                array_to_vector(_dense_features()).alias("features"),
                F.expr("0d AS label"),
            )
        )
        with closing(BinnedLearner(sample, settings)) as learner:
            return Binning(learner.edges())


class PackedRows:
    """Rows with `features`, `sales_amount`, `side` and `output`, cached as evenly partitioned blocks."""

    def __init__(
        self,
        df: DataFrame,
        binning: Binning,
        settings: BoostingSettings,
        with_labels: bool = False,
    ):
        self._spark = df.sparkSession
        self._binning = binning
        self._settings = settings
        get_shared_folder(self._spark)
        self._n_tasks = _choose_task_count(
            self._spark.sparkContext.defaultParallelism, df.count()
        )
        inputs = f"{INPUTS}.*" if INPUTS in df.columns else _dense_features()
        input_df = df.select(
            settings.label.cast("double"), "output", is_train(), inputs
        )
        packed_df = input_df.mapInArrow(
            partial(_pack_blocks, binning, with_labels), _PACKED_SCHEMA
        )
        with arrow_batches_by_rows(self._spark):
            partitioned_df = packed_df.repartitionById(self._n_tasks, "turn")
            # Blocks are zipped with their residuals by position, so every shuffle read must return the same order.
            self._dealt = partitioned_df.sortWithinPartitions(
                "turn", "task", "on_train"
            ).rdd
        self._inputs = _cache_unbatched(
            self._dealt.map(lambda row: pickle.loads(row.block))
        )
        self._start()

    def twin(self, settings: BoostingSettings) -> "PackedRows":
        """Return a shallow copy with the initial residuals, for other settings with the same bins and target scale.

        Copies share their cached blocks with the original, so close them all together.
        """
        clone = copy(self)
        clone._settings = settings
        clone._start()
        return clone

    def grow(self, seed: int, excluded: Collection[int] = ()) -> Tree:
        """Fit one tree to the residuals, sampling with `seed` and never splitting on `excluded` features.

        Uses histogram subtraction: only the smaller sibling is aggregated, and the other is derived from the parent.
        """
        features, last_bins = self._binning.cuts()
        nodes, rng = np.array([0]), _make_rng(seed)
        sums = self._left_sums(Tree.of_leaves(np.zeros(1, complex)), nodes, seed)
        tree = Tree.of_leaves(sums[:, -1])
        for depth in range(1, self._settings.depth + 1):
            feature_mask = self._offered_inputs(len(nodes), excluded, rng)
            splits, gains = find_best_splits(
                sums, feature_mask[:, features], self._settings.min_leaf_rows
            )
            parents = np.flatnonzero(gains > 0)
            splits = splits[parents]
            children = tree.split(
                nodes[parents],
                features[splits],
                last_bins[splits],
                gains[parents],
                sums[parents, splits],
            )
            if depth == self._settings.depth or not len(children):
                break
            smaller, larger = np.take_along_axis(
                children, np.argsort(tree.cells[children].real), axis=1
            ).T
            smaller_sums = self._left_sums(tree, smaller, seed)
            nodes = np.concatenate([smaller, larger])
            sums = np.vstack([smaller_sums, sums[parents] - smaller_sums])
        return tree

    def add(self, trees: Sequence[tuple[Tree, float]]) -> None:
        """Subtract the trees' weighted predictions from the residuals. This runs lazily, during the next pass."""
        self._superseded.append(self._residuals)
        scorers = [
            (TreeRouter(tree, self._binning), weight * tree.values)
            for tree, weight in trees
        ]
        subtract = partial(
            _update_residuals,
            zlib.compress(pickle.dumps(scorers), 1),
            self._settings.scale.array_to_sales,
        )
        self._hold(self.blocks.mapPartitions(subtract))
        self._n_unsaved_trees += len(trees)
        if self._n_unsaved_trees >= TREES_PER_CHECKPOINT:
            self._residuals.checkpoint()

    def errors(self) -> list[RoundError]:
        """Return the training and validation errors after each tree of the last `add`. Requires `with_labels=True`."""
        sums = self.blocks.map(
            lambda block: (
                block.on_train,
                np.append(block.squared_errors, len(block.labels)),
            )
        )
        totals = sums.reduceByKey(np.add, 1).collectAsMap()
        self._release()
        train, valid = (
            np.sqrt(totals[on_train][:-1] / totals[on_train][-1]).tolist()
            for on_train in (True, False)
        )
        return list(map(RoundError, train, valid))

    def close(self) -> None:
        self._superseded += [self._residuals, self._inputs]
        self._release()
        self._replace_saved(None)
        # Without explicit cleanup, the shuffle files would remain until the next JVM garbage collection.
        self._dealt.cleanShuffleDependencies(blocking=True)

    def _start(self) -> None:
        self._hold(
            self._dealt.map(lambda row: {"residuals": np.frombuffer(row.residuals)})
        )
        self._superseded: list[RDD] = []
        self._saved: RDD | None = None
        self._n_unsaved_trees = 0

    def _hold(self, residuals: RDD) -> None:
        """Cache the residuals separately from their blocks, since nothing else changes between trees."""
        self._residuals = _cache_unbatched(residuals)
        self.blocks = self._inputs.zip(self._residuals).map(
            lambda pair: pair[0]._replace(**pair[1])
        )

    def _offered_inputs(
        self, n_nodes: int, excluded: Collection[int], rng: np.random.Generator
    ) -> np.ndarray:
        n_features = len(self._binning.edges)
        feature_mask = np.tile(
            ~np.isin(np.arange(n_features), list(excluded)), (n_nodes, 1)
        )
        if self._settings.columns_per_split != "all":
            feature_mask &= rng.random(feature_mask.shape).argsort() < ceil(
                self._settings.column_sample * n_features
            )
        return feature_mask

    def _left_sums(self, tree: Tree, nodes: np.ndarray, seed: int) -> np.ndarray:
        size = len(nodes) * sum(self._binning.widths)
        n_partitions = self._n_tasks
        partials = self.blocks.mapPartitions(
            partial(_sum, self._binning, tree, nodes, self._settings.row_sample, seed)
        )
        while n_partitions > HISTOGRAMS_PER_SUM:
            n_partitions = ceil(n_partitions / HISTOGRAMS_PER_SUM)
            shuffled = partials.mapPartitionsWithIndex(
                lambda i, hists: ((i, h) for h in hists)
            ).partitionBy(n_partitions)
            partials = shuffled.values().mapPartitions(
                lambda hists: [_to_sparse_histogram(_merge_histograms(size, hists))]
            )
        histogram = _merge_histograms(size, partials.collect())
        self._release()
        return self._binning.left_sums(histogram)

    def _release(self) -> None:
        """Release superseded caches and checkpoints after a pass has materialized the current blocks."""
        while self._superseded:
            self._superseded.pop().unpersist()
        if (
            self._n_unsaved_trees >= TREES_PER_CHECKPOINT
            and self._residuals.isCheckpointed()
        ):
            self._replace_saved(self._residuals)

    def _replace_saved(self, residuals: RDD | None) -> None:
        if self._saved is not None:
            delete_rdd_checkpoint(self._spark, self._saved)
        self._saved, self._n_unsaved_trees = residuals, 0


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache an RDD without batching. Otherwise `zip` would reserialize both RDDs in Python to align their batches."""
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _dense_features() -> Column:
    return vector_to_array(F.col("features"))


def _choose_task_count(n_cores: int, n_rows: int) -> int:
    """Choose a multiple of the core count that bounds task size, or fewer tasks if they would be too small."""
    min_rows, max_rows = ROWS_PER_TASK
    return max(
        2, min(ceil(n_rows / min_rows), n_cores * ceil(n_rows / max_rows / n_cores))
    )


def _make_rng(seed: int, *key: int) -> np.random.Generator:
    return np.random.default_rng(np.random.SeedSequence(seed % 2**64, spawn_key=key))


def _pack_blocks(
    binning: Binning, with_labels: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for i, batch in enumerate(_coalesce_batches(batches)):
        codes = binning.encode(_input_columns(batch.columns[3:]), len(batch))
        labels, outputs, train_mask = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:3]
        )
        for on_train in np.unique(train_mask).tolist():
            idx = np.flatnonzero(train_mask == on_train)
            block = RowBlock(
                (partition_id, i),
                on_train,
                codes.take(idx, axis=1),
                None,
                labels[idx] if with_labels else None,
            )
            payload = {
                "block": [pickle.dumps(block)],
                "residuals": [(labels - outputs)[idx].tobytes()],
            }
            keys = {
                "turn": pa.array([partition_id + i], pa.int32()),
                "task": [partition_id],
                "on_train": [on_train],
            }
            yield pa.record_batch(keys | payload)


def _input_columns(columns: Iterable[pa.Array]) -> Iterator[np.ndarray]:
    for column in columns:
        if pa.types.is_floating(column.type):
            yield column.to_numpy()
        elif pa.types.is_integer(column.type):
            yield from unpack_flag_columns(column.to_numpy())
        else:
            yield from column.flatten().to_numpy().reshape(len(column), -1).T


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _sum(
    binning: Binning,
    tree: Tree,
    nodes: np.ndarray,
    share: float,
    seed: int,
    blocks: Iterable[RowBlock],
) -> Iterator[SparseHistogram]:
    """Build one partition's histogram of the sampled rows that reach the given leaf nodes."""
    reduce_task_latency()
    router = TreeRouter(tree, binning)
    node_slots = np.full(len(tree.cells), -1)
    node_slots[nodes] = np.arange(len(nodes))
    acc = HistogramAccumulator(binning, len(nodes))
    is_target_node = node_slots >= 0
    blocks = iter(blocks)
    while batch := list(islice(blocks, BLOCKS_PER_BATCH)):
        codes = np.hstack([block.codes for block in batch])
        leaves = router.leaves(codes)
        row_mask = looked_up(is_target_node, leaves)
        if share < 1:
            row_mask &= np.hstack([_sample_mask(block, share, seed) for block in batch])
        idx = np.flatnonzero(row_mask)
        acc.add(
            codes,
            np.hstack([block.residuals for block in batch]),
            idx,
            looked_up(node_slots, looked_up(leaves, idx)),
        )
    yield _to_sparse_histogram(acc.histogram())


def _sample_mask(block: RowBlock, share: float, seed: int) -> np.ndarray:
    """Return a mask that samples rows with probability `share`, comparing 24-bit draws without converting to float."""
    n_rows = len(block.residuals)
    draws = (
        _make_rng(seed, *block.key)
        .bit_generator.random_raw(ceil(n_rows / 2))
        .view(np.uint32)[:n_rows]
    )
    return draws < ceil(np.float32(share) * 2**24) << 8


def _to_sparse_histogram(histogram: np.ndarray) -> SparseHistogram:
    is_nonempty = histogram.real > 0
    return np.packbits(is_nonempty), histogram[is_nonempty]


def _merge_histograms(size: int, partials: Iterable[SparseHistogram]) -> np.ndarray:
    histogram = np.zeros(size, complex)
    for bitmap, values in partials:
        histogram[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
    return histogram


def _update_residuals(
    trees: bytes, to_sales: Callable, blocks: Iterable[RowBlock]
) -> Iterator[dict[str, np.ndarray]]:
    reduce_task_latency()
    scorers = pickle.loads(zlib.decompress(trees))
    blocks = iter(blocks)
    while batch := list(islice(blocks, BLOCKS_PER_BATCH)):
        codes = np.hstack([block.codes for block in batch])
        residuals = np.hstack([block.residuals for block in batch])
        residual_views = np.split(
            residuals, np.cumsum([len(block.residuals) for block in batch])[:-1]
        )
        sales = [
            None if block.labels is None else to_sales(block.labels) for block in batch
        ]
        errors = np.zeros((len(batch), len(scorers)))
        for (router, values), tree_errors in zip(scorers, errors.T):
            residuals -= looked_up(values, router.leaves(codes))
            for i, (block, block_residuals, actual) in enumerate(
                zip(batch, residual_views, sales)
            ):
                if actual is not None:
                    tree_errors[i] = np.square(
                        to_sales(block.labels - block_residuals) / actual - 1
                    ).sum()
        yield from (
            {"residuals": view, "squared_errors": sums}
            for view, sums in zip(residual_views, errors)
        )
