"""Vectorized word splitting for batches of texts. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    Ragged,
    sliding_uint64_view,
    sizes_to_offsets,
    to_padded_bytes,
    concat_ranges,
    splitmix64,
)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        positions = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        bytes_left = (np.repeat(self.ends, n_chunks) - positions).view(np.uint64)
        chunks = sliding_uint64_view(self.data)[positions] << 8 * (
            8 - np.minimum(bytes_left, 8)
        )
        return Ragged(
            splitmix64(chunks + bytes_left * 0xD6E8FEB86659FD93),
            sizes_to_offsets(n_chunks),
        ).sums()

    def phrases(self, start_indices: np.ndarray, n_words: np.ndarray) -> pa.Array:
        """Extract the phrase of `n_words` words starting at each word index, preserving the original whitespace."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + n_words - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in bounds], pa.binary()).view(
            pa.string()
        )


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. Null texts produce no words."""
    padded = to_padded_bytes(texts, 0, 8)
    data = padded.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, padded.offsets))


class WordCache:
    """Applies an expensive per-word function to texts, caching the result for each distinct word.

    `word_fn` maps an array of words to one row of values per word, with no values for the empty string. The cache is
    cleared once it exceeds `max_words`. Words are stored in a single Arrow array, which is far smaller than a dict.
    """

    def __init__(self, word_fn: Callable[[pa.Array], Ragged], max_words: int = 600_000):
        self._expand, self._max_words = word_fn, max_words
        self._clear()

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return one row per text with the values of its words concatenated in order."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        word_values = self._values_of(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            word_values.values, word_values.offsets[word_lists.offsets.to_numpy()]
        )

    def _values_of(self, distinct_words: pa.Array) -> Ragged:
        if (
            len(self._words) > self._max_words
            or len(self._table.values) > 16 * self._max_words
        ):
            self._clear()
        distinct_words = distinct_words.cast(self._words.type)
        # Look up the cached words in the smaller batch to avoid building a hash table of the whole cache on every call.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), distinct_words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._table = self._table.followed_by(self._expand(new_words))
        return self._table.take(cache_indices)

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._table = self._expand(self._words)
