"""Partition-based signatures for an exact set similarity join on shingle sets.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). Two sets
that meet the similarity threshold differ in at most `h` shingles. Shingles are hash-partitioned into segments. If the
two sets' subsets in a segment are unequal, they differ in at least one shingle; if neither subset is a 1-deletion of
the other (the same subset with one shingle removed), they differ in at least two. A pair can therefore be pruned once
any choice of segments proves `h + 1` differences.

The number of segments depends on the size band. A pair is compared in the band of its smaller set, so each set is
assigned to its own band and, if it could have matches there, to the band below.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    Ragged,
    find_in_sorted,
    sizes_to_offsets,
    range_hashes,
    concat_ranges,
    find_runs,
    splitmix64,
)
from tillcast.llm.words import split_words

BAND_RATIO = 1.5
# Using more than the required `h + 1` segments lets a set skip those that are empty or frequent.
SEGMENT_SURPLUS, EXTRA_SEGMENTS = 1.15, 4


@dataclass(frozen=True)
class Segments:
    """Sets partitioned into segments. A placement is a (set, band) pair; `subsets` has one row per segment of each."""

    rows: np.ndarray
    is_own_band: np.ndarray
    n_segments: np.ndarray
    max_difference: np.ndarray
    max_difference_to_smaller: np.ndarray
    subsets: Ragged
    signatures: np.ndarray

    @property
    def placements(self) -> np.ndarray:
        """The placement index of each segment."""
        return np.repeat(np.arange(len(self.rows)), self.n_segments)

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return inverted index keys and set rows for every subset in a set's own band and for its 1-deletions."""
        deletions, deletion_segments = self._deletions()
        keys = np.concatenate(
            [
                _posting_list_key(self.signatures, False),
                _posting_list_key(deletions, True),
            ]
        )
        placements = np.concatenate(
            [self.placements, self.placements[deletion_segments]]
        )
        in_own_band = self.is_own_band[placements]
        return keys[in_own_band], self.rows[placements[in_own_band]]

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each probe's key, segment and depth. Depth 1 finds equal subsets, depth 2 those one shingle apart."""
        deletions, deletion_segments = self._deletions()
        segments = np.arange(len(self.signatures))
        keys = [
            _posting_list_key(self.signatures, False),
            _posting_list_key(self.signatures, True),
            _posting_list_key(deletions, False),
        ]
        depths = np.repeat([1, 2], [len(segments), len(segments) + len(deletions)])
        return (
            np.concatenate(keys),
            np.concatenate([segments, segments, deletion_segments]),
            depths,
        )

    def open_steps(
        self, shared_signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a (depth, segment) mask of probe steps that need a cost lookup, and how many each placement can skip.

        A non-empty subset occurs in an unrelated set only if its signature is in `shared_signatures`. For the other
        non-empty subsets, the depth-1 probe is free and the depth-2 probe is likely to be cheap. Elsewhere, depth 2
        is considered only if it may help a set avoid the long posting lists of empty subsets.
        """
        placements = self.placements
        n_required = self.max_difference_to_smaller + 1
        is_nonempty = self.subsets.sizes > 0
        is_free = is_nonempty & (
            find_in_sorted(np.sort(shared_signatures), self.signatures.view(np.int64))
            < 0
        )
        n_nonempty, n_free = (
            np.bincount(placements[mask], minlength=len(self.rows))
            for mask in (is_nonempty, is_free)
        )
        allows_depth_2 = (
            is_free | is_nonempty & (n_nonempty + n_free < n_required)[placements]
        )
        n_steps = self.n_segments + np.bincount(
            placements[allows_depth_2], minlength=len(self.rows)
        )
        return (
            np.stack([~is_free, allows_depth_2]) & (n_free < n_required)[placements],
            n_steps - n_required,
        )

    def _deletions(self) -> tuple[np.ndarray, np.ndarray]:
        segments = self.subsets.row_numbers
        return self.signatures[segments] - self.subsets.values, segments


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is between 1 and 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased, unhashed shingles. A text with fewer than `shingle_words` words yields one."""
        words = text.lower().split()
        return set(
            zip(
                *[words[shift:] for shift in range(min(self.shingle_words, len(words)))]
            )
        )

    def links(self, n_common, size, other_size):
        return 100 * n_common >= self.percent * (size + other_size - n_common)

    def texts_link(self, text: bytes, other_text: bytes) -> bool:
        shingles = self.shingles(text)
        other_shingles = self.shingles(other_text)
        return self.links(
            len(shingles & other_shingles), len(shingles), len(other_shingles)
        )

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted, deduplicated 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths, words.counts - widths + 1, 0)
        hashes = range_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], counts),
            np.repeat(widths, counts),
        )
        shingles = Ragged(hashes, sizes_to_offsets(counts))
        for row in shingles:
            row.sort()
        distinct_indices, _ = find_runs(hashes, shingles.row_numbers)
        return Ragged(
            hashes[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def segments(self, sets: Ragged) -> Segments:
        """Partition each non-empty set into segments, once for every band it is assigned to."""
        upper_bounds = self._band_tops()
        own_bands = np.searchsorted(upper_bounds, sets.sizes)
        lower_bands = np.searchsorted(
            upper_bounds, -(-sets.sizes * self.percent // 100)
        )
        own_rows = np.flatnonzero(sets.sizes)
        lower_rows = np.flatnonzero(lower_bands < own_bands)
        rows = np.concatenate([own_rows, lower_rows])
        bands = np.concatenate([own_bands[own_rows], lower_bands[lower_rows]])
        placed_sets = sets.take(rows)
        max_sizes = upper_bounds[bands]
        sizes = placed_sets.sizes
        is_own_band = np.arange(len(rows)) < len(own_rows)
        band_max_difference = self._max_difference(
            max_sizes, max_sizes * 100 // self.percent
        )
        n_segments = (SEGMENT_SURPLUS * band_max_difference).astype(
            np.int64
        ) + EXTRA_SEGMENTS
        offsets = sizes_to_offsets(n_segments)
        # Each segment covers a hash range, so a sorted set is already ordered by segment.
        segment_ids = (placed_sets.values >> 32) * np.repeat(n_segments, sizes).view(
            np.uint64
        ) >> 32
        subset_sizes = np.bincount(
            np.repeat(offsets[:-1], sizes) + segment_ids.view(np.int64),
            minlength=offsets[-1],
        )
        subsets = Ragged(placed_sets.values, sizes_to_offsets(subset_sizes))
        return Segments(
            rows,
            is_own_band,
            n_segments,
            self._max_difference(
                sizes, np.where(is_own_band, sizes * 100 // self.percent, max_sizes)
            ),
            self._max_difference(sizes, np.minimum(sizes, max_sizes)),
            subsets,
            subsets.sums() + splitmix64(concat_ranges((bands + 1) << 40, n_segments)),
        )

    def _max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that no set has matches two bands below."""
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(BAND_RATIO, 100 / self.percent))
            )
        return np.array(upper_bounds)


def _posting_list_key(signatures: np.ndarray, is_deletion: bool) -> np.ndarray:
    """Build posting list keys whose lowest bit separates full subsets from 1-deletions."""
    return (signatures << 1 | int(is_deletion)).view(np.int64)
