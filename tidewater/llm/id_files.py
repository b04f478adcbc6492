"""Token ids of a corpus in Arrow files of equal-length sequences, and back.

A shard holds the ids of neighbouring documents in one run, cut into sequences of
``SEQUENCE`` ids. A record batch has ``ids`` and ``mask`` (false after the last id of
the shard) as fixed-size lists, so sequence i of a mapped file is row i % ``ROWS`` of
batch i // ``ROWS`` without a copy, and ``documents``: the keys that start in a
sequence, with their place there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.encoders import WordIds
from tidewater.llm.words import byte_slices
from tidewater.session import run_folder

SEQUENCE = 2048
ROWS = 256


def file_schema(largest: int) -> pa.Schema:
    """Columns of a shard; ids take two bytes if the ``largest`` one allows it, else four."""
    return pa.schema([
        ("ids", pa.list_(pa.uint16() if largest < 1 << 16 else pa.uint32(), SEQUENCE)),
        ("mask", pa.list_(pa.bool_(), SEQUENCE)),
        ("documents", pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32())]))),
    ])


class ShardWriter:
    """Collects ids and writes a batch whenever ``ROWS`` sequences are full."""

    def __init__(self, file, largest: int) -> None:
        self.schema = file_schema(largest)
        self.writer = pa.ipc.new_file(file, self.schema)
        self.ids: list[np.ndarray] = []
        self.held = self.total = 0
        self.documents: list[tuple[int | None, int]] = []

    def add(self, ids: np.ndarray, keys: list[int | None], starts: np.ndarray) -> None:
        self.documents += zip(keys, (starts + self.held).tolist())
        self.ids.append(ids)
        self.held, self.total = self.held + len(ids), self.total + len(ids)
        if self.held >= SEQUENCE * ROWS:
            self.flush(self.held // (SEQUENCE * ROWS) * SEQUENCE * ROWS)

    def flush(self, count: int) -> None:
        """Write the first ``count`` ids; only the last flush leaves a sequence with padding."""
        held = np.concatenate(self.ids)
        ids, self.ids, self.held = held[:count], [held[count:]], len(held) - count
        rows = -(-count // SEQUENCE)
        mask = np.arange(rows * SEQUENCE) < count
        ids = np.concatenate([ids, np.zeros(rows * SEQUENCE - count, np.uint32)])
        places = np.array([at for _, at in self.documents], np.int64)
        n = int(np.searchsorted(places, count))
        keys = pa.array([key for key, _ in self.documents[:n]], pa.int64())
        entries = pa.StructArray.from_arrays([keys, pa.array((places[:n] % SEQUENCE).astype(np.int32))], ["key", "at"])
        borders = np.searchsorted(places[:n], np.arange(rows + 1) * SEQUENCE).astype(np.int32)
        self.documents = [(key, at - count) for key, at in self.documents[n:]]
        table = pa.Table.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids, self.schema.field("ids").type.value_type), SEQUENCE),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE),
            pa.ListArray.from_arrays(pa.array(borders), entries),
        ], schema=self.schema)
        self.writer.write_table(table, max_chunksize=ROWS)

    def close(self) -> None:
        if self.held:
            self.flush(self.held)
        self.writer.close()


def write_id_files(documents: DataFrame, folder: str, vocabulary: str, end_id: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write shards in ascending key order.

    ``folder`` must be shared by all executors. Returns the written shards: ``shard``
    (their order), ``path``, ``n_tokens``, ``n_documents``. A null or empty text is only
    ``end_id``; null keys come first; rows with equal keys are ordered by text; other
    columns are ignored. A repeated task writes a new file, and only the file of the
    attempt that succeeded is listed.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (part for batch in batches for part in byte_slices(batch, text))
        if (part := next(batches, None)) is None:
            return
        encoder, shard = WordIds(vocabulary), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path, n_documents = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow", 0
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{path}") as file:
            writer = ShardWriter(file, max(end_id, encoder.tokenizer.get_vocab_size()))
            while part is not None:
                ids, starts = encoder.encode(part.column(text))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                writer.add(ids, part.column(key).to_pylist(), (starts + np.arange(len(starts)))[:-1])
                n_documents += part.num_rows
                part = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{path}"],
                                          "n_tokens": [writer.total], "n_documents": [n_documents]})

    ordered = (documents.select(F.col(key).cast("long").alias(key), text)
               .repartitionByRange(F.col(key).asc_nulls_first())
               .sortWithinPartitions(F.col(key).asc_nulls_first(), text))
    shards = ordered.mapInArrow(written, "shard int, path string, n_tokens long, n_documents long")
    shards.write.parquet(f"{folder}/shards")
    return documents.sparkSession.read.parquet(f"{folder}/shards")


def read_id_files(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every document of the shards: its key, ``start`` (ids of all documents before it) and ``ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(shard["path"])
                with store.open_input_file(path) as file:
                    yield from documents_of(pa.ipc.open_file(file), shard["before"], key)

    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One short row per shard: the running total is taken over file names, not over documents.
    listed = shards.withColumn("before", before).select("path", "before")
    tasks = max(1, listed.sparkSession.sparkContext.defaultParallelism)
    return listed.repartition(4 * tasks, "path").mapInArrow(read, f"{key} long, start long, ids binary")


def documents_of(file: pa.ipc.RecordBatchFileReader, start: int, key: str) -> Iterator[pa.RecordBatch]:
    """The documents of one shard; what a batch ends with is held until the next document starts."""
    keys: list[int | None] = []
    held: list[np.ndarray] = []
    for i in range(file.num_record_batches + 1):
        if i < file.num_record_batches:
            batch = file.get_batch(i)
            ids = batch.column("ids").flatten().to_numpy().astype("<u4")
            ids = ids[:np.count_nonzero(batch.column("mask").flatten().to_numpy(zero_copy_only=False))]
            entries = batch.column("documents")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(entries.offsets.to_numpy()))
            at = rows * SEQUENCE + entries.flatten().field("at").to_numpy()
            new = entries.flatten().field("key").to_pylist()
        else:
            ids, at, new = np.zeros(0, np.uint32), np.zeros(1, np.int64), []
        if not len(at):
            held.append(ids)
            continue
        # Borders of what is complete: the document held so far, and all but the last that starts here.
        head = np.concatenate([*held, ids[:at[0]]]) if held else ids[:0]
        whole = np.concatenate([head, ids[at[0]:at[-1]]])
        sizes = [*([len(head)] if keys else []), *np.diff(at).tolist()]
        done, keys = [*keys, *new][:len(sizes)], new[-1:]
        if sizes:
            ends = np.concatenate([[0], np.cumsum(sizes)])
            data = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(whole))])
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.int64()), pa.array(start + ends[:-1]), data],
                                             [key, "start", "ids"])
            start += int(ends[-1])
        held = [ids[at[-1]:]]


def id_file_round_trip(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Write the corpus to id files, read them back, and report each document's place and checksum."""
    folder = run_folder(documents.sparkSession, "id-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    found = read_id_files(write_id_files(documents, folder, vocabulary))
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))
