"""Bit-pack binary flags into integer bitmasks, which are much cheaper to store and transfer than arrays.

Each mask stores its flags starting at the least significant bit, followed by a sentinel bit that marks the end.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS_PER_MASK = 30


def pack_flags(flags: Column, n_flags: int) -> list[Column]:
    """Pack an `array<int>` of `n_flags` binary flags into bitmask columns."""
    masks = []
    for offset in range(0, n_flags, FLAGS_PER_MASK):
        width = min(FLAGS_PER_MASK, n_flags - offset)
        bits = [F.shiftleft(flags[offset + bit], bit) for bit in range(width)]
        masks.append(
            reduce(lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(1 << width))
        )
    return masks


def unpack_flags(masks: Sequence[Column | str], n_flags: int) -> Column:
    """Unpack bitmask columns into the original `array<int>` of flags."""
    bit_positions = (
        divmod(flag_index, FLAGS_PER_MASK) for flag_index in range(n_flags)
    )
    return F.array(
        *[
            F.shiftright(masks[mask_index], bit).bitwiseAND(1)
            for mask_index, bit in bit_positions
        ]
    ).cast("array<int>")


def unpack_flag_columns(masks: np.ndarray) -> list[np.ndarray]:
    """Unpack a non-empty NumPy array of bitmasks into one array per flag."""
    return [masks >> bit & 1 for bit in range(int(masks[0]).bit_length() - 1)]
