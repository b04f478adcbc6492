"""Words and word hashes of Arrow text batches, computed a batch at a time.

A batch repeats most of its words, so each text is split by Arrow, the words are
dictionary-encoded, and work in Python is done once per different word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` text bytes; one longer text is a slice of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts between spaces and ASCII white space (tab to carriage return).

    Returns the different words, the word number of every position, and the
    positions at which each text starts, with the end last. A null has no words.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(texts, r"[\t\x0b\x0c\r]")).as_py():
        texts = pc.replace_substring_regex(texts, r"[\t\x0b\x0c\r]", " ")
    parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    starts = parts.offsets.to_numpy()
    blank = np.flatnonzero(words == "")
    if len(blank):
        kept = codes != blank[0]
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return words, codes, starts


def hash_words(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(words, categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def _joined(hashes: np.ndarray, n: int) -> np.ndarray:
    if n == 1:
        return hashes
    half = n // 2
    left = _joined(hashes, half)
    right = left if n == 2 * half else _joined(hashes, n - half)
    count = len(hashes) - n + 1
    return left[:count] * _power(n - half) + right[half:half + count]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, as far as ``n`` words are left."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    return mix(_joined(hashes, n))


def text_of(starts: np.ndarray) -> np.ndarray:
    """The text number of every word position."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def whole(starts: np.ndarray, n: int) -> np.ndarray:
    """For each position with ``n`` words left in the batch: whether they belong to one text."""
    ends = np.repeat(starts[1:], np.diff(starts))
    count = max(0, len(ends) - n + 1)
    return np.arange(count) + n <= ends[:count]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])
