"""Vector bin packing of examples into training sequences.

Each sequence is a bin with three limits: tokens, segments and loss tokens. Bins are filled one at a time using the
dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011): among the examples that still
fit, pick the one whose demand vector has the largest weighted dot product with the remaining capacity.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.arrays import split_batches_by_bytes
from tillcast.llm.tokens import ID_TYPE, Vocabulary

# Number of candidate pieces a task buffers at once. Bounds memory use and the cost of each selection.
POOL_SIZE = 2048
TOKENS_PER_BATCH = 1 << 18
# A sequence within this fraction of the token limit is padded rather than trimmed to a power of two.
MAX_PADDING_RATIO = 0.01
_INT64_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "loss_tokens",
)
PIECES_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _INT64_COLUMNS], ("ids", pa.binary())]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class Piece:
    """A slice of an example's token ids from offset `start`. The example's first `prompt_tokens` are loss-masked."""

    doc_id: int | None
    doc_tokens: int
    prompt_tokens: int
    start: int
    ids: np.ndarray

    @property
    def loss_tokens(self) -> int:
        return max(
            0, min(len(self.ids), self.start + len(self.ids) - self.prompt_tokens)
        )

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def length_within(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both limits."""
        return min(
            max_tokens, len(self.ids) - max(0, self.loss_tokens - max_loss_tokens)
        )

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return replace(self, ids=self.ids[:length]), replace(
            self, start=self.start + length, ids=self.ids[length:]
        )


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    fill_gaps: bool = False,
    powers_of_two: bool = False,
) -> DataFrame:
    """Tokenize and pack the examples, assigning every token to exactly one piece of one sequence.

    An example consists of its prompt tokens, which are loss-masked, followed by its `text` tokens and the end token,
    which count towards the loss. It is split only if it exceeds a limit on its own. With `fill_gaps`, examples are
    also split to fill remaining capacity that no whole example fits into.

    A sequence is underfilled if it hits the segment or loss token limit first, or its partition runs out of rows.
    `powers_of_two` is for trainers that accept such lengths without padding: the sequence is trimmed to a power of
    two, and the remainder is carried over to the start of the next.

    Partitions are packed independently, so there is no shuffle and a failed task can be retried on its own. Sequence
    ids are unique but not consecutive.

    Returns one row per piece: `doc_id`, `start` (token offset in the example), `length`, `doc_tokens`,
    `sequence_id`, `offset` in the sequence, `loss_tokens` (the number of trailing tokens that count towards the loss)
    and `ids` as little-endian unsigned 32-bit integers.

    A null prompt or text is treated as empty, so every example has at least the end token. Each row is a separate
    example, even with a null or duplicate `doc_id`. Ties between equally good fits go to the earlier row. Other
    columns are ignored, and empty input produces empty output.
    """

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = vocabulary.encoder()
        end_token = np.array([vocabulary.end_id], ID_TYPE)
        for batch in split_batches_by_bytes(batches):
            for doc_id, prompt, completion in zip(
                batch["doc_id"].to_pylist(),
                encode(batch["prompt"]),
                encode(batch["text"]),
            ):
                ids = np.concatenate([prompt, completion, end_token])
                remainder = Piece(doc_id, len(ids), len(prompt), 0, ids)
                while (
                    length := remainder.length_within(limits.tokens, limits.loss_tokens)
                ) < len(remainder.ids):
                    head, remainder = remainder.cut(length)
                    yield head
                yield remainder

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(
            fill_sequences(iter_pieces(batches), limits, fill_gaps, powers_of_two),
            first_id,
        )
        while chunk := list(islice(sequences, 1 + TOKENS_PER_BATCH // limits.tokens)):
            rows = [
                row
                for sequence_id, pieces in chunk
                for row in _iter_piece_rows(sequence_id, pieces)
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], PIECES_SCHEMA
            )

    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit("")
    input_df = examples.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        F.col("text").cast("string"),
    )
    return input_df.mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


def fill_sequences(
    pieces: Iterator[Piece],
    limits: SequenceLimits,
    fill_gaps: bool,
    powers_of_two: bool = False,
) -> Iterator[list[Piece]]:
    """Fill sequences one at a time from a pool of pieces. Each piece must fit within the limits on its own."""
    capacity = np.array(astuple(limits), float)
    pool: list[Piece] = []
    carryover: list[Piece] = []
    while pool := pool + list(islice(pieces, POOL_SIZE - len(pool))):
        # One column per piece. A packed piece's column is set to NaN so that it is never selected again.
        demands = np.array([piece.demand for piece in pool], float).T.copy()
        # Normalize each dimension by its limit and weight it by the pool's mean demand.
        weights = demands.mean(axis=1) / capacity**3
        n_pending = len(pool)
        refill_threshold = POOL_SIZE // 2 if len(pool) == POOL_SIZE else 0
        while n_pending > refill_threshold:
            sequence = list(carryover)
            remaining = capacity - np.sum([piece.demand for piece in carryover], axis=0)
            while (
                remaining[1]
                and (
                    fits := (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
                ).any()
            ):
                best = np.where(fits, (weights * remaining) @ demands, -1).argmax()
                sequence.append(pool[best])
                remaining -= demands[:, best]
                demands[:, best] = np.nan
                n_pending -= 1
            if fill_gaps and n_pending and remaining[0] and remaining[1]:
                best = np.nanargmax((weights * remaining) @ demands)
                if length := pool[best].length_within(
                    int(remaining[0]), int(remaining[2])
                ):
                    head, pool[best] = pool[best].cut(length)
                    sequence.append(head)
                    demands[:, best] = pool[best].demand
            if powers_of_two:
                sequence, carryover = _trim_to_reduce_padding(sequence, limits)
            yield sequence
        pool = [pool[i] for i in np.flatnonzero(~np.isnan(demands[0]))]
    while carryover:
        sequence, carryover = _trim_to_reduce_padding(carryover, limits)
        yield sequence


def _trim_to_reduce_padding(
    sequence: list[Piece], limits: SequenceLimits
) -> tuple[list[Piece], list[Piece]]:
    """Split a sequence into its longest power-of-two prefix and the remainder. Nearly full sequences are not split."""
    ends = list(accumulate(len(piece.ids) for piece in sequence))
    if ends[-1] >= (1 - MAX_PADDING_RATIO) * limits.tokens:
        return sequence, []
    length = 1 << ends[-1].bit_length() - 1
    last = bisect_left(ends, length)
    if ends[last] == length:
        return sequence[: last + 1], sequence[last + 1 :]
    head, tail = sequence[last].cut(len(sequence[last].ids) - (ends[last] - length))
    return [*sequence[:last], head], [tail, *sequence[last + 1 :]]


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids` and per-segment `lengths` and `loss_tokens`."""
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            F.aggregate(
                "segments.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("segments.length").alias("lengths"),
            "segments.loss_tokens",
        )
    )


def _iter_piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        length, ids = len(piece.ids), piece.ids.tobytes()
        yield piece.doc_id, piece.start, length, piece.doc_tokens, sequence_id, offset, piece.loss_tokens, ids
        offset += length
