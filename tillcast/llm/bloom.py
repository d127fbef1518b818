"""A size-bounded Bloom filter, built with Spark and queried inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 256
MAX_BITS = 1 << 28
# At this many keys, a maximum-size filter has a false positive rate of about 5%.
MAX_KEYS = MAX_BITS // 8


@dataclass(frozen=True)
class BloomFilter:
    """Each half of a 64-bit key sets one bit. There are no false negatives; false positives increase as it fills."""

    cells: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        maybe_present = self._has_bit(keys)
        maybe_present[maybe_present] = self._has_bit(keys[maybe_present] >> 32)
        return maybe_present

    def _has_bit(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[(hashes >> 6) & (len(self.cells) - 1)] >> (hashes & 63) & 1
        ).astype(bool)


def build_bloom_filter(keys: DataFrame, n_keys: int) -> BloomFilter:
    """Build a Bloom filter from the `key` column, sized for about `n_keys` keys and capped at `MAX_BITS`."""
    n_cells = min(1 << (n_keys * BITS_PER_KEY // 64).bit_length(), MAX_BITS // 64)
    nonzero_cells = (
        keys.select(F.explode(F.array("key", F.shiftright("key", 32))).alias("half"))
        .groupBy(F.shiftright("half", 6).bitwiseAND(n_cells - 1).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(half & 63))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells)
