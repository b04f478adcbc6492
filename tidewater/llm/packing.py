"""Packing of tokenised documents into training sequences, best fit first, over the whole corpus.

Where a piece goes depends only on its length, so the windows are planned from the
number of pieces of each length: at most ``size`` numbers, however large the corpus.
The plan is the one that best-fit decreasing gives when it takes the pieces one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.encoders import SpacedWordIds
from tidewater.llm.memory import frees_memory
from tidewater.llm.words import byte_slices
from tidewater.session import materialize, run_folder

# Up to this many rows of 16 bytes, the first numbers of the tasks are sent to every executor instead of shuffling the ids.
SENT_ROWS = 1_000_000
PIECES = "start long, length int, doc_tokens long, ids binary, task int, nth long"
PLAN = "length int, first_piece long, end_piece long, first_sequence long, per_sequence int, first_offset int"


class OpenWindows:
    """A segment tree over remaining capacities that finds the tightest window with room for a piece."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.full = [0] * (2 * self.leaves)

    def add(self, capacity: int, windows: int) -> None:
        node = self.leaves + capacity
        while node:
            self.full[node] += windows
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that some open window has left."""
        node = self.leaves + length
        if self.full[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.full[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.full[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_windows(pieces: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``pieces`` (how many there are of each length).

    A row (length, first piece, end piece, first sequence, pieces per sequence, offset)
    places a run of equal pieces. Windows with equal room are handled together: the
    tightest one takes equal pieces until no more fits, then the next one does.
    """
    tree, groups, plan, sequences = OpenWindows(size), defaultdict(list), [], 0

    def put(capacity: int, first: int, windows: int) -> None:
        if capacity and windows:
            groups[capacity].append((first, windows))
            tree.add(capacity, windows)

    for length in sorted(pieces, reverse=True):
        placed, total = 0, pieces[length]
        while placed < total:
            room = tree.tightest(length)
            if room is None:
                new = -(-(total - placed) // (size // length))
                put(size, sequences, new)
                sequences, room = sequences + new, size
            first, windows = groups[room].pop()
            tree.add(room, -windows)
            each, left = room // length, total - placed
            filled = min(windows, left // each)
            if filled:
                plan.append((length, placed, placed + filled * each, first, each, size - room))
                put(room - each * length, first, filled)
                placed += filled * each
            if filled < windows:
                if rest := total - placed:
                    plan.append((length, placed, total, first + filled, rest, size - room))
                    put(room - rest * length, first + filled, 1)
                    filled, placed = filled + 1, total
                put(room, first + filled, windows - filled)
    return plan


def cut_pieces(documents: DataFrame, vocabulary: str, size: int, end_id: int, key: str, text: str) -> DataFrame:
    """Tokenise each text, add ``end_id``, and cut it into full windows and a rest.

    ``nth`` numbers the pieces of one length within their task.
    """
    schema = StructType([documents.schema[key], *StructType.fromDDL(PIECES)])

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = SpacedWordIds(vocabulary), TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for part in byte_slices(batch, text):
                ids, starts = encoder.encode(part.column(text))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                tokens = np.diff(starts)
                count = -(-tokens // size)
                row = np.repeat(np.arange(len(tokens)), count)
                begin = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
                length = np.minimum(size, tokens[row] - begin)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=size + 1)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                data = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    part.column(key).take(pa.array(row)), pa.array(begin), pa.array(length.astype(np.int32)),
                    pa.array(tokens[row]), data, pa.array(np.full(len(row), task, np.int32)), pa.array(nth),
                ], schema.names)

    return documents.select(key, text).mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` tokens.

    Returns one row per piece: the key, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset`` there. Null and empty texts give a piece with only ``end_id``; a null
    or repeated key is carried along, each row packed as a document of its own; other
    columns are ignored. An empty table gives no rows.
    """
    pieces = stored_pieces(documents, vocabulary, size, end_id, key, text)
    return place_pieces(pieces, size).select(key, "start", "length", "doc_tokens", "ids", "sequence_id", "offset")


def stored_pieces(documents: DataFrame, vocabulary: str, size: int, end_id: int, key: str, text: str) -> DataFrame:
    """The pieces, written once, so that the number of a piece is the same whenever it is read."""
    folder = run_folder(documents.sparkSession, "packing")
    cut_pieces(documents, vocabulary, size, end_id, key, text).write.option("compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def place_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; their other columns are carried along."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = materialize(per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    lengths = {r[0]: r[1] for r in per_task.groupBy("length").agg(F.sum("n")).collect()}
    # A few rows for each length up to ``size``: small at any corpus size.
    plan = spark.createDataFrame(plan_windows(lengths, size), PLAN).groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("end_piece", "first_piece", "first_sequence", "per_sequence",
                                             "first_offset"))).alias("runs"))
    number = F.col("before") + F.col("nth")
    run = F.filter("runs", lambda r: (r.first_piece <= number) & (number < r.end_piece))[0]
    starts = per_task.drop("n")
    if starts.count() <= SENT_ROWS:
        starts = F.broadcast(starts)
    placed = (pieces.join(starts, ["length", "task"]).join(F.broadcast(plan), "length")
              .withColumn("run", run).withColumn("step", number - F.col("run.first_piece")))
    return placed.withColumns({
        "length": F.col("length").cast("long"),
        "sequence_id": F.col("run.first_sequence") + F.floor(F.col("step") / F.col("run.per_sequence")),
        "offset": F.col("run.first_offset") + F.col("step") % F.col("run.per_sequence") * F.col("length")})


def packed_pieces(documents: DataFrame, vocabulary: str, size: int = 1024) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids instead of the ids."""
    pieces = stored_pieces(documents, vocabulary, size, 0, "doc_id", "text")
    packed = place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
