"""Classes of near-duplicate documents by ProbMinHash over weighted word shingles.

Every shingle of a text sends arrivals of a Poisson process, whose rate is its weight,
to random registers; a register keeps the shingle that arrived first. Two texts agree
in a register with the probability Jaccard similarity of their weighted shingles. A
shingle stops as soon as it comes later than all registers of its text.

Texts that agree in a whole band of registers share a bucket. Its members are first
compared with one leader, on their exact shingles: the member that shares buckets with
most other texts. In a group of edited copies that is the text the copies were made from,
or one close to it. In buckets whose members are then still in different classes, all are
compared with all. That is a matrix product over blocks of members, so no pair is a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.key_filter import filter_words, key_filter, passes
from tidewater.llm.words import BASE, byte_slices, hash_words, mix, ngram_hashes, split_words, text_of, whole
from tidewater.session import materialize, run_folder

REGISTERS = 64
BAND = 4
BLOCK = 512
COLUMNS = 4096
RANK = "_rank"


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text: text number, hash, and how often it occurs.

    A text of fewer than ``words`` words is one shingle; a text without words has none.
    """
    different, codes, starts = split_words(texts)
    hashes, of = hash_words(different)[codes], text_of(starts)
    at = np.flatnonzero(whole(starts, words))
    text, value = of[at], ngram_hashes(hashes, words)[at]
    size = np.diff(starts)
    for n in range(1, words):
        short = np.flatnonzero(size == n)
        if len(short):
            text = np.concatenate([text, short])
            value = np.concatenate([value, ngram_hashes(hashes, n)[starts[:-1][short]]])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    first = np.flatnonzero(new)
    return text[first], value[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers of every text: the shingle that arrived first in each."""
    arrived = np.full((texts, REGISTERS), np.inf)
    holder = np.zeros((texts, REGISTERS), np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        drawn = mix(shingle + np.uint64(turn * int(BASE) % 2**64))
        time = time - np.log(((drawn >> np.uint64(11)) + 0.5) / 2.0**53) / weight
        register = text * REGISTERS + (drawn % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(arrived.reshape(-1), register, time)
        first = time == arrived.reshape(-1)[register]
        holder.reshape(-1)[register[first]] = shingle[first]
        live = np.unique(text)
        last = np.zeros(texts)
        last[live] = arrived[live].max(axis=1)
        stays = time < last[text]
        text, shingle, weight, time = text[stays], shingle[stays], weight[stays], time[stays]
    return holder


def bucket_keys(holder: np.ndarray) -> np.ndarray:
    """One key for each band of each text."""
    bands = holder.reshape(len(holder), -1, BAND)
    key = np.zeros(bands.shape[:2], np.uint64)
    for i in range(BAND):
        key = mix(key * BASE + bands[:, :, i])
    return mix(key + np.arange(bands.shape[1], dtype=np.uint64))


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8, words: int = 5,
                           key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: the key and ``class_id``, the smallest key of its class.

    Two texts are linked if the Jaccard similarity of their shingles of ``words`` words is
    ``threshold`` or more, and a class is everything connected by links. Equal texts are
    one class and compared once. A text without words (null, empty) is a class of its own,
    as is a row without a key, whose ``class_id`` is null if its text has no copy. Rows
    that share a key are one class. Other columns are ignored.
    """
    spark = documents.sparkSession
    ranked = documents.select(text, F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias(RANK))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, text, 4 << 20):
                of, value, count = shingles(part.column(text), words)
                keys = bucket_keys(signatures(of, value, 1 + np.log(count), part.num_rows)).view(np.int64)
                empty = np.ones(part.num_rows, bool)
                empty[of] = False
                ends = np.concatenate([[0], np.cumsum(np.where(empty, 0, keys.shape[1]))]).astype(np.int32)
                buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[~empty].reshape(-1)))
                yield pa.RecordBatch.from_arrays([*part.select(["id", "copy", "copy_too"]).columns, buckets],
                                                 ["id", "copy", "copy_too", "buckets"])

    folder = run_folder(spark, "near-duplicates")
    hashed = ranked.select(F.col(RANK).alias("id"), F.xxhash64(text).alias("copy"),
                           F.xxhash64(F.lit(1), text).alias("copy_too"), text)
    hashed.mapInArrow(signed, "id long, copy long, copy_too long, buckets array<long>").write.parquet(folder)
    rows = spark.read.parquet(folder)
    filled = rows.filter(F.size("buckets") > 0)
    copies = filled.groupBy("copy", "copy_too").agg(F.min("id").alias("first"), F.first("buckets").alias("buckets"))
    members = materialize(copies.select(F.col("first").alias("id"), F.explode("buckets").alias("bucket")))
    members = members.join(members.groupBy("bucket").count().filter("count > 1"), "bucket")
    shared = F.sum("count").over(Window.partitionBy("id"))  # a text has at most one row per band
    members = materialize(members.select("bucket", "id", shared.alias("shared")))

    # Shingles only of documents that share a bucket.
    keep = key_filter(members.select(F.xxhash64("id").alias("mixed")).distinct(), "mixed",
                      filter_words(rows.count(), 1))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = passes(keep.value, batch.column("mixed").to_numpy().view(np.uint64))
            for part in byte_slices(batch.filter(pa.array(found)), text, 4 << 20):
                of, value, _ = shingles(part.column(text), words)
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))]).astype(np.int32)
                # 32 of the 64 bits are enough to tell the shingles of two documents apart.
                short = pa.array((value >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(ends), short)],
                                                 ["id", "shingles"])

    sets_folder = run_folder(spark, "near-duplicate-shingles")
    (ranked.select(F.col(RANK).alias("id"), F.xxhash64(RANK).alias("mixed"), text)
     .mapInArrow(compared, "id long, shingles array<int>").write.parquet(sets_folder))
    sets = spark.read.parquet(sets_folder)

    classes = compare_in_buckets(members, sets, threshold)
    shared = rows.join(copies.select("copy", "copy_too", "first"), ["copy", "copy_too"], "left").select(
        "id", F.when(F.size("buckets") > 0, F.col("first")).otherwise(F.col("id")).alias("first"))
    found = shared.join(classes.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("class_id", "first").alias("class_id"))
    none = F.lit((1 << 63) - 1)
    return found.select(F.nullif("id", none).alias(key), F.nullif("class_id", none).alias("class_id"))


def compare_in_buckets(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The class of every linked document: ``id`` and ``class_id``.

    All members of a bucket meet the one that shares buckets with most texts (``shared``),
    which joins most of a group of copies. What is left in different classes is compared in full.
    """
    leaders = members.groupBy("bucket").agg(F.max_by("id", F.struct("shared", -F.col("id"))).alias("leader"))
    pairs = members.join(leaders, "bucket").filter("id != leader").select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct()
    classes = components(verified(pairs, sets, threshold))
    labelled = materialize(members.join(classes, "id", "left").select(
        "bucket", "id", F.coalesce("class_id", "id").alias("class_id")))
    # Classes are joined, not documents: one link between two classes is enough.
    joined = components(links_between_classes(labelled, sets, threshold)).toDF("class_id", "next")
    return classes.join(joined, "class_id", "full").select(
        F.coalesce("id", "class_id").alias("id"), F.coalesce("next", "class_id").alias("class_id"))


def links_between_classes(labelled: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Classes ``a`` and ``b`` that linked members of one bucket connect.

    A bucket of more than ``BLOCK`` members is dealt into blocks by hash, and every two blocks meet.
    """
    # Two members have met already: one of them was the leader.
    open_buckets = labelled.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members"),
        F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("members > 2 and low != high")
    own = labelled.join(open_buckets.select("bucket", "blocks"), "bucket").withColumn(
        "own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    met = own.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).filter("own != other or blocks = 1")
    met = met.select("bucket", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "id", "class_id")

    def linked(table: pa.Table) -> pa.Table:
        shingle = table.column("shingles").combine_chunks()
        size = shingle.value_lengths().to_numpy(zero_copy_only=False)
        found = linked_classes(table.column("class_id").to_numpy(), size, shingle.flatten().to_numpy(), threshold)
        return pa.table(found, names=["a", "b"])

    return met.join(sets, "id").groupBy("bucket", "x", "y").applyInArrow(linked, "a long, b long")


def linked_classes(label: np.ndarray, size: np.ndarray, shingle: np.ndarray,
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare all texts with each other; each class and the smallest one it is connected with, if another."""
    _, column, times = np.unique(shingle, return_inverse=True, return_counts=True)
    several = times[column] > 1
    row, column = np.repeat(np.arange(len(size)), size)[several], (np.cumsum(times > 1) - 1)[column[several]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    both = np.zeros((len(size), len(size)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        holds = np.zeros((len(size), int(column[part][-1]) + 1 - begin), np.float32)
        holds[row[part], column[part] - begin] = 1
        both += holds @ holds.T
    link = both >= threshold * (size[:, None] + size[None, :] - both.astype(np.float64))
    link |= label[:, None] == label[None, :]
    low = label
    while True:
        lower = np.where(link, low[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == low).all():
            break
        low = lower
    other = low != label
    found = np.unique(np.stack([label[other], low[other]]), axis=1)
    return found[0], found[1]


def verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose shingles have a Jaccard similarity of ``threshold`` or more."""
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    joined = pairs.join(right, "b").join(left, "a")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return joined.filter(both >= threshold * (F.size("of_a") + F.size("of_b") - both)).drop("of_a", "of_b")
