"""Hard negative mining for contrastive training, using a secondary sort.

Each scored pair is encoded as a composite key of anchor, descending score and id. A single shuffle partitions the keys
by anchor and sorts them, and an iterator then scans each anchor's scores: a positive opens a score window below its own
score, and a negative is emitted for every open window it falls in. An anchor's rows are never all held in memory.
"""

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import ragged_from_lists, concat_ranges
from tillcast.llm.vectors import (
    VALUES_PER_SHARD,
    quantize_vectors,
    query_all_shards,
    top_k_per_group,
    is_quantizable,
    get_max_dimension,
    choose_shard_count,
    with_shard,
    iter_batch_slices,
)
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import releases_scratch, stored

TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_PAIRS_SCHEMA = "anchor_id long, score long, vec_id long"
# Adding this bias makes the big-endian bytes of signed integers sort in numeric order.
_SIGN_BIAS = 1 << 63
_INT64_MIN = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningRule:
    """Mining settings. A hard negative scores between `low_percent` and `high_percent` of its positive's score.

    Lower-scoring negatives give little training signal, and higher-scoring ones are often mislabelled positives. Scores
    are inner products of the vectors, with each component x quantized to floor(`scale` * x).
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("the counts and the scale must be at least 1")
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")

    def window(self, score):
        """Return the inclusive score bounds of a hard negative, for a scalar or an array, without overflow."""
        quotient, remainder = divmod(score, 100)
        low, high = self.low_percent, self.high_percent
        return (
            quotient * low - (-remainder * low // 100),
            quotient * high + remainder * high // 100,
        )


@releases_scratch
def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    shard_values: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return the top hard negatives for each positive, given rows of `vec_id`, `embedding` and an integer `label`.

    Rows are ranked by descending score, with ties broken by smaller id. An anchor's positives are the top-ranked other
    rows with the same label, and its negatives have a different label. The output has `anchor_id`, `positive_id`, a
    1-based `rank`, `negative_id` and both scores.

    Every anchor is scored against every row in two tiled passes. The first finds its positives, and the second sends
    to the sort only the negatives in their tile's top k for some window. No others can be in the global top k.

    A row is skipped if its id, label or vector is null, a component is null or not finite, or the vector's norm is too
    large for 64-bit scores (2^31 / scale). Vectors with fewer dimensions are zero-padded. A positive with a negative
    score has an empty window. Duplicate rows count separately; among anchors with the same id, the one with the
    smallest label and vector is used. Other columns are ignored, and empty input gives empty output.
    """
    spark = vectors.sparkSession
    id_cols = [F.col(name).cast("long") for name in ("vec_id", "label")]
    rows = vectors.select(*id_cols, "embedding", is_anchor.alias("is_anchor")).dropna(
        subset=["vec_id", "label"]
    )
    rows = rows.filter(is_quantizable(F.col("embedding"), rule.scale))
    n_shards = choose_shard_count(
        spark, *rows.agg(F.count("*"), F.max(F.size("embedding"))).first(), shard_values
    )
    anchors = (
        rows.filter("is_anchor")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("anchor"))
    )
    anchors = stored(anchors.select("vec_id", "anchor.*"), "anchors")

    def score_pairs(queries: DataFrame, choose: Callable) -> DataFrame:
        tile_fn = partial(_score_tile, choose=choose, rule=rule)
        shards = with_shard(rows.drop("is_anchor"), n_shards)
        return query_all_shards(
            shards, n_shards, queries, tile_fn, _PAIRS_SCHEMA, shard_values
        )

    rank = F.row_number().over(
        Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = score_pairs(anchors, _select_top_positives).withColumn("place", rank)
    positives = stored(
        ranked.filter(F.col("place") <= rule.n_positives).drop("place"), "positives"
    )
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("score").alias("positive_scores")
    )
    negatives = score_pairs(
        stored(anchors.join(windows, "vec_id"), "anchor-windows"), _select_top_negatives
    )

    pairs = positives.withColumn("is_positive", F.lit(True)).union(
        negatives.withColumn("is_positive", F.lit(False))
    )
    triples = (
        pairs.rdd.map(lambda pair: (pack_sort_key(*pair[:3]), pair[3]))
        .repartitionAndSortWithinPartitions(
            get_shuffle_partitions(spark), lambda key: zlib.crc32(key[:8])
        )
        .mapPartitions(partial(stream_negatives, rule=rule))
    )
    return stored(
        spark.createDataFrame(triples, TRIPLES_SCHEMA, verifySchema=False),
        "hard-negatives",
    )


def pack_sort_key(anchor_id: int, score: int, vec_id: int) -> bytes:
    """Pack a 24-byte key that sorts by anchor, then by descending score, then by id."""
    return struct.pack(
        ">QQQ", anchor_id + _SIGN_BIAS, ~score + _SIGN_BIAS, vec_id + _SIGN_BIAS
    )


def unpack_key(key: bytes) -> tuple[int, int, int]:
    anchor_id, score, vec_id = struct.unpack(">QQQ", key)
    return anchor_id - _SIGN_BIAS, ~(score - _SIGN_BIAS), vec_id - _SIGN_BIAS


@dataclass
class _OpenWindow:
    positive_id: int
    positive_score: int
    low: int
    high: int
    n_emitted: int = 0


def stream_negatives(
    pairs: Iterable[tuple[bytes, bool]], rule: MiningRule
) -> Iterator[tuple]:
    """Yield training triples from sorted `(key, is_positive)` pairs.

    The only state is the current anchor's windows and a buffer of its first negatives at the current score. The buffer
    is needed because a window can include its positive's own score, and tied negatives with a smaller id arrive before
    that window opens.
    """
    for _, anchor_pairs in groupby(pairs, lambda pair: pair[0][:8]):
        windows, tied_ids, tied_score = [], [], None
        for key, is_positive in anchor_pairs:
            anchor_id, score, vec_id = unpack_key(key)
            if score != tied_score:
                tied_ids, tied_score = [], score
            if is_positive and len(windows) < rule.n_positives:
                windows.append(_OpenWindow(vec_id, score, *rule.window(score)))
                candidates = [(windows[-1], negative_id) for negative_id in tied_ids]
            elif not is_positive and len(tied_ids) < rule.n_negatives:
                tied_ids.append(vec_id)
                candidates = [(window, vec_id) for window in windows]
            else:
                continue
            for window, negative_id in candidates:
                if (
                    window.n_emitted < rule.n_negatives
                    and window.low <= score <= window.high
                ):
                    window.n_emitted += 1
                    yield anchor_id, window.positive_id, window.n_emitted, negative_id, window.positive_score, score


def _score_tile(
    rows: pa.Table, anchors: pa.Table, choose: Callable, rule: MiningRule
) -> pa.Table:
    """Score anchors in batches and return the pairs `choose` selects, by flat index into each batch's score matrix."""
    rows, dimension = rows.sort_by("vec_id"), get_max_dimension(rows, anchors)
    left, right = (
        quantize_vectors(side["embedding"], dimension, rule.scale)
        for side in (anchors, rows)
    )
    # Matrix multiplication is much faster on doubles than on integers, and is exact while every sum is below 2^53.
    if (
        dimension * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(float)
        right = right.astype(float)
    anchor_ids = anchors["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    results = []
    for batch in iter_batch_slices(len(anchors), len(rows)):
        scores = (left[batch] @ right.T).astype(np.int64)
        anchor_idx, row_idx = np.divmod(
            choose(scores, anchors[batch], rows, rule), len(rows)
        )
        pairs = {
            "anchor_id": anchor_ids[batch][anchor_idx],
            "score": scores[anchor_idx, row_idx],
            "vec_id": vec_ids[row_idx],
        }
        results.append(pa.table(pairs))
    return pa.concat_tables(results)


def _select_top_positives(
    scores: np.ndarray, anchors: pa.Table, rows: pa.Table, rule: MiningRule
) -> np.ndarray:
    return _top_k_indices(
        scores,
        _pairwise_equal(anchors, rows, "label")
        & ~_pairwise_equal(anchors, rows, "vec_id"),
        rule.n_positives,
    )


def _select_top_negatives(
    scores: np.ndarray, anchors: pa.Table, rows: pa.Table, rule: MiningRule
) -> np.ndarray:
    positives = ragged_from_lists(anchors["positive_scores"])
    is_negative = ~_pairwise_equal(anchors, rows, "label")
    # Pad anchors that have fewer positives with a sentinel score whose window is empty.
    padded = np.full((positives.sizes.max(), len(anchors), 1), -100)
    padded[concat_ranges(0, positives.sizes), positives.row_numbers, 0] = (
        positives.values
    )
    window_masks = (
        is_negative & (scores >= low) & (scores <= high)
        for low, high in zip(*rule.window(padded))
    )
    return np.unique(
        np.concatenate(
            [
                _top_k_indices(scores, eligible, rule.n_negatives)
                for eligible in window_masks
            ]
        )
    )


def _pairwise_equal(anchors: pa.Table, rows: pa.Table, column: str) -> np.ndarray:
    return anchors[column].to_numpy()[:, None] == rows[column].to_numpy()


def _top_k_indices(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of each anchor's `k` highest eligible scores, breaking ties by row order."""
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(eligible, scores, _INT64_MIN), kth, axis=1)[
        :, kth, None
    ]
    indices = np.flatnonzero(eligible & (scores >= threshold))
    return indices[
        top_k_per_group(indices // scores.shape[1], k, -scores.ravel()[indices])
    ]
