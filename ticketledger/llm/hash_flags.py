"""Which hashes occur in a table, as flags small enough to send with every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes share this many slots; their flags take two megabytes, however many hashes there are.
SLOTS = 1 << 24


def slot_flags(df: DataFrame, hashed: Column) -> np.ndarray:
    """Packed flags of the slots into which the column's 64-bit hashes fall."""
    slot = hashed.bitwiseAND(F.lit(SLOTS - 1)) + 1
    found = df.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    flags = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for row in found.toLocalIterator():
        if row["bucket"] is not None:
            flags[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return flags.ravel()


def flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table: always true if it is, and seldom if it is not."""
    slot = hashes.astype(np.int64, copy=False) & (SLOTS - 1)
    return (flags[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
