"""A filter of fixed size for 64-bit hashes: tasks drop most keys that cannot matter before a shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_filter(keys: DataFrame, column: str, bits: int = 27) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits (16 MB) in which every value of ``column`` has its bit set.

    The bits are set on the executors, and at most ``2 ** (bits - 6)`` words of them come back, however many
    keys there are.  More keys only let more strangers through.
    """
    slot = F.shiftrightunsigned(column, 64 - bits)
    words = (keys.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter; each one that is in it is among them."""
    slot = keys >> np.uint64(64 - 6 - (len(bitmap).bit_length() - 1))
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
