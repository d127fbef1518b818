"""NumPy views of Arrow batches, for the work that tasks do on many rows at once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes per byte of text, so tasks take their texts in slices of this size.
SLICE_BYTES = 1 << 20
ROW_BYTES = 64


@dataclass(frozen=True)
class Ragged:
    """Rows of different lengths: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def sums(self) -> np.ndarray:
        """The sum of each row, modulo 2^64."""
        running = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, dtype=np.uint64, out=running[1:])
        return np.diff(running[self.offsets])

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Each row as the bytes of its values."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def ragged_from_lists(lists: pa.Array) -> Ragged:
    """An Arrow array of lists of numbers; a null list is empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return Ragged(
        pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
    )


def from_bytes(cells: pa.Array | pa.ChunkedArray) -> Ragged:
    """The bytes of an Arrow array of texts or binaries without nulls."""
    cells = cells.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offset_buffer, data = cells.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(cells) + 1, 8 * cells.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_padded_bytes(texts: pa.Array, before: int, after: int) -> Ragged:
    """The UTF-8 bytes of each text between so many spaces; a null text is empty."""
    return from_bytes(
        pc.binary_join_element_wise(
            " " * before, texts.cast(pa.string()).fill_null(""), " " * after, ""
        )
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element `i` is `data[i:i + 8]` as a little-endian number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    numbers = np.repeat(starts - offsets[:-1], sizes)
    numbers += np.arange(offsets[-1])
    return numbers


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of positions at which all columns stay the same."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def find_in_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of 64-bit numbers in which every bit affects every other."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def range_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """A polynomial hash of each `hashes[start:start + length]` that does not depend on where the range lies."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=running[1:])
    return splitmix64((running[starts + lengths] - running[starts]) * inverses[starts])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each slice holds about `max_bytes` of `text` and at most one text more."""
    # The worker outlives its tasks. With one allocator, NumPy and Arrow reuse what the other has freed.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        for start, n_rows in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // max_bytes)):
            yield batch.slice(start, n_rows)
    pa.default_memory_pool().release_unused()
