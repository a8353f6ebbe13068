"""A filter of 64-bit hashes with a fixed size, for dropping rows before a shuffle.

It may let other hashes pass, more of them the more it holds, but never drops one that it was built from; the join
behind it decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^25 bits, or 4 MB, at any number of hashes.
FILTER_BITS = 25


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The bit map of a column of hashes.  Rows are merged by machine word on the cluster, so that at most
    2^(FILTER_BITS - 6) of them reach the driver."""
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    merged = hashes.select(F.shiftright(slot, 6).alias("place"),
                           F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit")) \
        .groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[merged.column("place").to_numpy()] = merged.column("bits").to_numpy()
    return out.view(np.uint64)


def passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """True for each hash that the filter may hold."""
    slot = hashes.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
