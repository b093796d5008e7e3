"""Small sides of joins: broadcasts behind a check of their size, and sets as bitmaps of a fixed size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of at most this many narrow rows (up to three numbers each) are broadcast.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` marked for a broadcast join if counting shows few enough; else they are joined by shuffling."""
    return F.broadcast(rows) if rows.count() <= limit else rows


#: The bitmap of a set has two to the power of this many bits (8 MB).
FILTER_BITS = 26


class Filter:
    """Whether a 64-bit name may be in a set; never wrong about names that are.

    However large the set, its bitmap has the same size. The fuller it gets, the more strangers pass, so it
    may only save work: what passes has to be looked up exactly afterwards.
    """

    def __init__(self, names: DataFrame):
        """``names`` has the set as column ``name``, hashes whose leading bits are spread evenly."""
        place = F.shiftrightunsigned("name", 64 - FILTER_BITS) + 1
        found = (names.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        self.bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for row in found:
            self.bits[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)

    def may_have(self, names: np.ndarray) -> np.ndarray:
        place = names >> np.uint64(64 - FILTER_BITS)
        return self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
