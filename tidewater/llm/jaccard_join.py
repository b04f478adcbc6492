"""Exact Jaccard join of documents by their word shingles, with prefix filtering over groups.

All shingles are put in one order: rare ones first. If two sets are similar enough, the first
shingles of both in this order, their prefixes, have one in common. As prefixes hold rare
shingles, few documents share one by chance.

Documents of one size whose prefixes are equal form a group. The join works on groups: those
that share a prefix shingle and could be similar by their sizes and the shingle's places are
expanded to their documents, whose whole sets are then compared. Only the links that connect
documents matter, so all groups of a shingle first meet one of them, and full comparison is
left to shingles whose documents are then not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.key_filter import filter_words, key_filter, marks, passes
from tidewater.llm.near_duplicates import links_between_classes, shingles, verified
from tidewater.llm.words import BASE, byte_slices, mix
from tidewater.session import materialize, run_folder

# A shingle's rank in the order grows with the number of these counts that it exceeds.
COUNTS = (1, 16, 256, 4096, 65536)
NO_KEY = (1 << 63) - 1
MIDDLE = 1 << 20


def lower_sets(batch: pa.RecordBatch, words: int, size: int = 2 << 20) -> Iterator[tuple]:
    """Parts of a batch of ids and texts, with the text number and hash of every different shingle."""
    for part in byte_slices(batch, "text", size):
        of, value, _ = shingles(pc.ascii_lower(part.column("text")), words)
        yield part, of, value


def summed(of: np.ndarray, value: np.ndarray, texts: int) -> pa.Array:
    """A hash of each text's set, whatever the order."""
    total = np.zeros(texts, np.uint64)
    np.add.at(total, of, mix(value))
    return pa.array(total.view(np.int64))


def rank_filters(documents: DataFrame, words: int) -> list[Broadcast]:
    """One filter for each of ``COUNTS``, of the shingles that more documents hold.

    Counting takes one shuffle, packed into arrays by the lowest bits. These also choose the words
    of the filters, so every part of the shuffle makes its own share of them. Within a part,
    4 bytes hold all other bits that a filter looks at.
    """
    spark = documents.sparkSession
    size = filter_words(documents.count()).bit_length() - 1
    bits = min(10, (8 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length())
    sizes = [max(bits, size - 2 * rank) for rank in range(len(COUNTS))]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, value in lower_sets(batch, words):
                part = value & np.uint64((1 << bits) - 1)
                rest = value >> np.uint64(bits) & np.uint64(MIDDLE - 1) | value >> np.uint64(52) << np.uint64(20)
                shingle, count = np.unique(part << np.uint64(32) | rest, return_counts=True)
                ends = np.searchsorted(shingle >> np.uint64(32), np.arange((1 << bits) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(1 << bits)), pa.ListArray.from_arrays(pa.array(ends), pa.array(shingle.astype(np.uint32).view(np.int32))),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(count.astype(np.int32)))], ["part", "shingle", "count"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, batch.slice(at, 1)) for batch in batches for at, part in enumerate(batch.column("part").to_pylist()))
        for part, group in groupby(rows, key=lambda row: row[0]):
            held = pa.Table.from_batches([row for _, row in group])
            shingle, count = (pc.list_flatten(held.column(c)).to_numpy() for c in ("shingle", "count"))
            order = np.argsort(shingle)
            shingle, count = shingle[order].view(np.uint32).astype(np.uint64), count[order]
            first = np.flatnonzero(np.diff(shingle, prepend=MIDDLE << 12))
            shingle, count = shingle[first], np.add.reduceat(count, first) if len(first) else count
            shingle = shingle >> np.uint64(20) << np.uint64(52) | (shingle & np.uint64(MIDDLE - 1)) << np.uint64(bits)
            for rank, least in enumerate(COUNTS):
                table, more = np.zeros(1 << (sizes[rank] - bits), np.uint64), shingle[count > least]
                np.bitwise_or.at(table, ((more & np.uint64((1 << sizes[rank]) - 1)) >> np.uint64(bits)).astype(np.int64), marks(more))
                if len(more):
                    yield pa.RecordBatch.from_pylist([{"rank": rank, "part": part, "bits": table.tobytes()}])

    parts = documents.select("text").mapInArrow(packed, "part long, shingle array<int>, count array<int>")
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(counted, "rank long, part long, bits binary")
    tables = [np.zeros((1 << (n - bits), 1 << bits), np.uint64) for n in sizes]
    for row in found.toArrow().to_pylist():
        tables[row["rank"]][:, row["part"]] = np.frombuffer(row["bits"], np.uint64)
    return [spark.sparkContext.broadcast(table.reshape(-1)) for table in tables if table.any()]


def prefixes(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Size and prefix of every document's set.

    ``set`` and ``set_too`` are equal for equal sets, ``group`` for equal sizes and prefixes.
    ``prefix`` has the shingles that several documents hold, with their places in the order.
    """
    ranks = rank_filters(documents, words)

    def prefixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, of, value in lower_sets(batch, words):
                rank = np.zeros(len(value), np.int8)
                for held in ranks:
                    rank += passes(held.value, value)
                size = np.bincount(of, minlength=part.num_rows)
                order = np.lexsort((value, rank, of))
                place = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)
                # ceil(percent of the size) shingles must be shared: a set without them all is too small.
                length = size + 1 - -(-percent * size // 100)
                first = place < length[of]
                text, shingle, place, rank = of[first], value[order][first], place[first], rank[order][first]
                group = summed(text, shingle + size[text].astype(np.uint64) * BASE, part.num_rows)
                text, shingle, place = (x[rank > 0] for x in (text, shingle, place))
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.num_rows))]).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(shingle.view(np.int64)), pa.array(place)], ["shingle", "place"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(size), summed(of, value, part.num_rows),
                     summed(of, value ^ BASE, part.num_rows), group, pa.ListArray.from_arrays(pa.array(ends), entries)],
                    ["id", "size", "set", "set_too", "group", "prefix"])

    folder = run_folder(documents.sparkSession, "jaccard-prefixes")
    documents.mapInArrow(prefixed, "id long, size long, set long, set_too long, group long, "
                                   "prefix array<struct<shingle: long, place: long>>").write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def jaccard_components(documents: DataFrame, percent: int = 80, words: int = 5, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Documents connected by links: the key, ``n_shingles`` and ``component_id``, the smallest key reached.

    Two documents are linked if ``percent`` of the different shingles that either holds are
    in both. A shingle is ``words`` words in a row, A to Z in lower case; a shorter text is one
    shingle. A text without words (null, empty) has none and is linked with nothing. A row
    without a key has a component only through documents with a key. Rows that share a key
    are one document of the result's components, each with its own size. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"), F.col(text).alias("text"))
    found = prefixes(rows, words, percent)
    sets = found.filter("size > 0").groupBy("set", "set_too").agg(
        F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("size", "group", "prefix")])
    sets = materialize(sets)
    groups = sets.groupBy("group", "size").agg(
        F.min("first").alias("leader"), F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    entries = groups.select("leader", "size", F.inline("prefix"))
    held = entries.groupBy("shingle").agg(
        F.min_by(F.struct("leader", "size", "place"), F.struct("place", "leader")).alias("head"), F.count("*").alias("groups"),
        F.min("size").alias("least"))
    entries = materialize(entries.join(held.filter("groups > 1"), "shingle"))
    members = sets.join(groups.select("group", "size", "leader"), ["group", "size"]).select("leader", F.col("first").alias("id"))

    # Groups meet the one with the fewest rarer shingles before the shared one; sizes and places tell who can't be similar.
    shared = F.least(F.col("size") - F.col("place"), F.col("head.size") - F.col("head.place"))
    near = entries.filter((F.col("leader") != F.col("head.leader")) & (
        (100 + percent) * shared >= percent * (F.col("size") + F.col("head.size"))))
    pairs = near.select("leader", F.col("head.leader").alias("other")).distinct().join(members, "leader").select("id", "other")
    pairs = pairs.union(members.filter("id != leader").select("id", F.col("leader").alias("other")))
    pairs = materialize(pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())

    # The first shingle that two similar sets share leaves both enough shingles behind it, so sets with fewer can go.
    buckets = entries.filter((100 + percent) * (F.col("size") - F.col("place")) >= percent * (F.col("size") + F.col("least")))
    buckets = buckets.select(F.col("shingle").alias("bucket"), "leader")
    # Copies of a text share many shingles: of those that the same groups hold, one is enough.
    held_by = buckets.groupBy("bucket").agg(F.sum(F.xxhash64("leader") % (1 << 31)).alias("sum"), F.bit_xor(
        F.xxhash64("leader", F.lit(1))).alias("xor"), F.count("*").alias("count"), F.min("leader").alias("least"))
    held_by = held_by.filter("count > 1").groupBy("sum", "xor", "count", "least").agg(F.min("bucket").alias("bucket"))
    buckets = buckets.join(held_by.select("bucket"), "bucket").union(
        groups.filter("members > 2").select(F.col("group").alias("bucket"), "leader"))
    buckets = materialize(buckets.join(members, "leader").select("bucket", "id"))
    keep = key_filter(buckets.select("id").union(pairs.select(F.explode(F.array("a", "b")))).distinct().select(
        F.xxhash64("id").alias("mixed")), "mixed", filter_words(found.count(), 1))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array(passes(keep.value, batch.column("mixed").to_numpy().view(np.uint64)))
            for part, of, value in lower_sets(batch.filter(held), words):
                ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=part.num_rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))], ["id", "shingles"])

    folder = run_folder(spark, "jaccard-sets")
    rows.withColumn("mixed", F.xxhash64("id")).mapInArrow(compared, "id long, shingles array<long>").write.parquet(folder)
    whole = spark.read.parquet(folder)

    # No share of whole numbers lies within this distance below the limit.
    least = percent / 100 - 1e-9
    classes = components(verified(pairs, whole, least))
    labelled = materialize(buckets.join(classes, "id", "left").select("bucket", "id", F.coalesce("class_id", "id").alias("class_id")))
    joined = components(links_between_classes(labelled, whole, least)).toDF("class_id", "next")
    classes = classes.join(joined, "class_id", "full").select(
        F.coalesce("id", "class_id").alias("first"), F.coalesce("next", "class_id").alias("component_id"))

    named = found.join(sets.select("set", "set_too", "first"), ["set", "set_too"], "left").select(
        "id", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("first"))
    result = named.join(classes, "first", "left").withColumn("component_id", F.coalesce("component_id", "first"))
    return result.select(F.nullif("id", F.lit(NO_KEY)).alias(key), F.col("size").alias("n_shingles"),
                         F.nullif("component_id", F.lit(NO_KEY)).alias("component_id"))
