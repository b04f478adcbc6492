"""A bit filter of bounded size that lets tasks skip keys which can't matter.

Each key sets two bits in one 64-bit word. Keys that were added always pass; a few
others pass too, which costs work and never changes a result. The size follows the
corpus up to ``MOST_WORDS``, so what is sent to the tasks is at most 64 MB.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_WORDS = 1 << 23


def filter_words(rows: int, per_row: int = 4) -> int:
    """Words for a corpus of ``rows`` rows: a power of two."""
    return min(MOST_WORDS, max(1 << 10, 1 << (rows * per_row).bit_length()))


def key_filter(keys: DataFrame, column: str, words: int) -> Broadcast:
    """Broadcast the filter of a column of well-mixed 64-bit keys."""
    held = keys.groupBy(F.expr(f"cast(`{column}` & {words - 1} as int)").alias("word")).agg(
        F.bit_or(F.expr(f"(1L << cast(`{column}` >>> 58 as int)) | (1L << cast(`{column}` >>> 52 & 63 as int))")).alias("bits"))
    found = held.toArrow()
    table = np.zeros(words, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def marks(keys: np.ndarray) -> np.ndarray:
    """The two bits that each unsigned 64-bit key sets in its word."""
    one, low = np.uint64(1), np.uint64(63)
    return (one << (keys >> np.uint64(58))) | (one << ((keys >> np.uint64(52)) & low))


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter."""
    bits = marks(keys)
    return (table[(keys & np.uint64(len(table) - 1)).astype(np.int64)] & bits) == bits
