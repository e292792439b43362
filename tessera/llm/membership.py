"""A set of 64-bit keys folded into a fixed number of bits, small enough to send to every task.

It never misses a member; keys that only share a bit with one pass too, and an
exact join afterwards (or an operator that they can't disturb) takes them out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def folded_set(keys: DataFrame) -> np.ndarray:
    """The first column of ``keys`` as 2 MB of bits, whatever its number of rows."""
    name = keys.columns[0]
    words = (keys.select(F.shiftrightunsigned(name, 64 - BITS).alias("bit")).distinct()
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << (BITS - 6), dtype=np.int64)
    out[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    return out.view(np.uint64)


def among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` (unsigned 64-bit) may be in the set."""
    bit = keys >> np.uint64(64 - BITS)
    return (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
