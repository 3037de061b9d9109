"""A bounded table of bits that tells which hashes belong to a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has 2 ** BITS bits, 16 MB, however many hashes there are.
BITS = 27
PAGE = 4096 * 8


def bit_table(hashes: DataFrame) -> np.ndarray:
    """The table for a set of hashes (h bigint), with a bit for the leading ``BITS`` of each.

    Tasks use it to drop most of what surely isn't in the set before they
    shuffle the rest.  Some other hashes pass too, the more of them the fuller
    the table is, so an exact join or comparison has to follow.
    """
    slot = F.shiftrightunsigned("h", 64 - BITS) + 1  # Spark's bitmaps count from 1
    pages = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    table = np.zeros(((1 << BITS) // PAGE, PAGE // 8), dtype=np.uint8)
    for page, bits in pages.collect():
        table[page - 1] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel()


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table has the bits of ``hashes`` (64-bit integers)."""
    slot = hashes.astype(np.uint64) >> np.uint64(64 - BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
