"""A set of hashes in a bit table of fixed size, small enough for every task."""

from __future__ import annotations

import copy

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27
"""A table has 2**FILTER_BITS bits, 16 MB; 15 at least."""


class BitFilter:
    """Tells which hashes may be among the given ones; it takes some others for them, but misses none.

    ``hashes`` has one column of non-negative numbers with ``width`` bits, of which
    the highest ones choose the place in the table. The more hashes there are,
    the more others pass, so callers must stay right if all do.
    """

    def __init__(self, hashes: DataFrame, width: int, size: int = FILTER_BITS):
        place = hashes.select(F.shiftright(F.col(hashes.columns[0]), width - size).alias("place"))
        blocks = place.groupBy(F.shiftright("place", 15).alias("block")).agg(F.bitmap_construct_agg(F.expr("place & 32767")).alias("bits"))
        self.shift, self.bits = np.uint64(width - size), np.zeros(1 << size - 3, np.uint8)
        for block, bits in blocks.toLocalIterator():
            self.bits[block << 12 : block + 1 << 12] = np.frombuffer(bits, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes.astype(np.uint64) >> self.shift).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def __or__(self, other: BitFilter) -> BitFilter:
        """A filter of the same size that takes what either takes."""
        both = copy.copy(self)
        both.bits = self.bits | other.bits
        return both
