"""Removal of passages that an earlier document, or the same one earlier, already has.

Documents are factored against the corpus itself, as in relative Lempel-Ziv parsing. The
reference is indexed in blocks of ``window`` words, each with the first place that has it.
A factor starts at the first word whose block stands earlier in the corpus, and goes on
block by block while its source goes on too; where the source ends, the next factor starts
with another one. Blocks that cross the border between two factors are checked as well, so
that exactly the words of blocks which start earlier lie in factors.

Only blocks that can repeat are indexed. Every block has a seed, the smallest hash of
``SEED`` neighbouring words in it; equal blocks have equal seeds, and blocks whose
seed stands in one place only are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidewater.llm.key_filter import filter_words, key_filter, passes
from tidewater.llm.words import (byte_slices, hash_words, ngram_hashes, sliding_min, split_words,
                                 text_of, whole)

SEED = 10
RANK = "_rank"
BODY = "_body"
FACTOR = StructType([StructField(name, LongType()) for name in ("start", "end", "source", "source_start")])


def blocks(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word position, hash and seed of every block of ``window`` words within one text."""
    at = np.flatnonzero(whole(starts, window))
    seed = min(SEED, window)
    return at, ngram_hashes(hashes, window)[at], sliding_min(ngram_hashes(hashes, seed), window - seed + 1)[at]


def changes(texts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions whose text or value differs from the one before."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])]))


def times_in_text(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For the first of equal blocks in a text how many there are, and 0 for the others."""
    order = np.lexsort((hashes, texts))
    firsts = changes(texts[order], hashes[order])
    times = np.zeros(len(order), np.int64)
    times[order[firsts]] = np.diff(firsts, append=len(order))
    return times


def lookups(at: np.ndarray, earlier: np.ndarray, window: int) -> np.ndarray:
    """The blocks whose sources are needed: of each run of earlier blocks every ``window``-th and the last."""
    hits = np.flatnonzero(earlier)
    new = np.diff(at[hits], prepend=-2) != 1
    number = np.arange(len(hits))
    since = number - np.maximum.accumulate(np.where(new, number, 0))
    return hits[(since % window == 0) | np.append(new[1:], True)[:len(hits)]]


def factors(places: list[tuple[int, int, int]], window: int) -> list[dict[str, int]]:
    """Join blocks, given by position, source and position there, to factors that don't overlap."""
    found: list[dict[str, int]] = []
    for at, source, source_at in sorted(places):
        last, start = found[-1] if found else None, at
        if last and at <= last["end"]:
            if (source, source_at - at) == (last["source"], last["source_start"] - last["start"]):
                last["end"] = at + window
                continue
            start = last["end"]
        if start < at + window:
            found.append({"start": start, "end": at + window, "source": source, "source_start": source_at + start - at})
    return found


def drop_repeated_passages(documents: DataFrame, window: int = 20, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """Remove every word that lies in ``window`` words which start earlier in the corpus.

    Earlier means a smaller key, or the same document further left; null keys come last, in an
    order of their texts. Returns the key, ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by one space) and ``factors``: word positions removed (end exclusive), the key of a
    document that has the same words (a number of its own where the key is null), and where they
    start there. Null and empty texts have no words. Keys should be unique: rows that share a key,
    and equal texts without one, count as one document, so none of them takes words from another.
    Other columns are ignored.
    """
    # Keys are ordered as numbers; rows without one come after them.
    body = F.xxhash64(F.col(text))
    rank = F.coalesce(F.col(key).cast("long"), F.shiftrightunsigned(body, 2) + F.lit(1 << 62))
    ranked = documents.select(key, text, rank.alias(RANK), body.alias(BODY))
    words = filter_words(documents.count())

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text):
                different, codes, starts = split_words(part.column(text))
                at, _, seed = blocks(hash_words(different)[codes], starts, window)
                new = changes(text_of(starts)[at], seed)
                yield pa.RecordBatch.from_arrays([pa.array(seed[new].view(np.int64))], ["seed"])

    def repeatable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text):
                different, codes, starts = split_words(part.column(text))
                at, hashes, seed = blocks(hash_words(different)[codes], starts, window)
                texts = text_of(starts)[at]
                times = times_in_text(texts, hashes)
                found = np.flatnonzero((times > 1) | (times == 1) & passes(repeated.value, seed))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found].view(np.int64)), pa.array(part.column(RANK).to_numpy()[texts[found]]),
                     pa.array((at[found] - starts[texts[found]]).astype(np.int32))], ["block", RANK, "at"])

    def earlier_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text):
                different, codes, starts = split_words(part.column(text))
                at, hashes, seed = blocks(hash_words(different)[codes], starts, window)
                texts, owned = text_of(starts)[at], part.column("owned")
                # Blocks of this slice and the owned ones, made comparable across its texts.
                salt = (np.arange(part.num_rows, dtype=np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
                lengths = owned.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                own = owned.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ np.repeat(salt, lengths)
                maybe = np.flatnonzero(passes(repeated.value, seed))
                earlier = times_in_text(texts, hashes) == 0
                earlier[maybe] |= ~np.isin(hashes[maybe] ^ salt[texts[maybe]], own)
                found = lookups(at, earlier, window)
                row = texts[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[found].view(np.int64)), pa.array(part.column(RANK).to_numpy()[row]),
                     part.column(BODY).take(pa.array(row)), pa.array((at[found] - starts[row]).astype(np.int32))],
                    ["block", RANK, BODY, "at"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text):
                different, codes, starts = split_words(part.column(text))
                rows = []
                for a, b, own, places in zip(starts[:-1], starts[1:], part.column(BODY).to_pylist(),
                                             part.column("places").to_pylist()):
                    spans = factors([(p["at"], p["source"], p["source_at"]) for p in places or () if p[BODY] == own], window)
                    kept = np.ones(b - a, bool)
                    for span in spans:
                        kept[span["start"]:span["end"]] = False
                    rows.append((b - a, b - a - np.count_nonzero(kept), " ".join(different[codes[a:b][kept]]), spans))
                types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([(f, pa.int64()) for f in FACTOR.names])))
                columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(key), *columns],
                                                 [key, "n_words", "n_removed", "kept_text", "factors"])

    shared = ranked.select(text).mapInArrow(seeds, "seed long").groupBy("seed").count().filter("count > 1")
    repeated = key_filter(shared, "seed", words)
    index = (ranked.select(RANK, text).mapInArrow(repeatable, f"block long, {RANK} long, at int")
             .groupBy("block").agg(F.min(RANK).alias("source"), F.min_by("at", RANK).alias("source_at")))
    # A document's lists are at most as long as its text.
    owned = index.groupBy(F.col("source").alias(RANK)).agg(F.collect_list("block").alias("owned"))
    wanted = ranked.join(owned, RANK, "left").mapInArrow(earlier_blocks, f"block long, {RANK} long, {BODY} long, at int")
    # Many documents can ask for one block. Joined by another key than the index is grouped by,
    # both sides are shuffled for the join, and Spark can then split the partition of such a block.
    found = wanted.withColumn("_block", F.bitwise_not("block")).drop("block").join(
        index.withColumn("_block", F.bitwise_not("block")).drop("block"), "_block")
    places = found.groupBy(RANK).agg(F.collect_set(F.struct(BODY, "at", "source", "source_at")).alias("places"))
    schema = StructType([documents.schema[key], *StructType.fromDDL("n_words long, n_removed long, kept_text string"),
                         StructField("factors", ArrayType(FACTOR))])
    return ranked.join(places, RANK, "left").mapInArrow(parsed, schema)


def passage_dedup_report(documents: DataFrame) -> DataFrame:
    """Words removed from each document, and a checksum of what it keeps."""
    found = drop_repeated_passages(documents)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
