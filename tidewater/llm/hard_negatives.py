"""Hard negatives for contrastive training: unlike rows that score nearly as high as the like ones.

The scores of a set of anchors against all rows are a matrix product over whole numbers.
Each task multiplies tiles of its rows with blocks of anchors by Strassen's recursion, and
keeps only the best few rows of every anchor. These short lists merge like heaps: within a
task after every tile, and across tasks by rank.

Two products are needed, because the scores a negative may have follow from the positives.
Anchors are sent to the tasks in groups of bounded size, so memory does not grow with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

LEAF = 32
TILE = 4096
ANCHOR_BLOCK = 512
SENT_BYTES = 64 << 20
NONE = np.iinfo(np.int64).min
LAST = np.iinfo(np.int64).max


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of whole numbers, in floating point wherever that is exact for these values."""
    largest = [max(int(x.max()), -int(x.min())) if x.size else 0 for x in (a, b)]
    bound = a.shape[1] * largest[0] * largest[1]
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind)).astype(np.int64)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by seven products of their quarters; odd sides are padded with zeros."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * r, 2 * c), np.int64)
    product[:r, :c] = m1 + m4 - m5 + m7
    product[:r, c:] = m3 + m5
    product[r:, :c] = m2 + m4
    product[r:, c:] = m1 - m2 + m3 + m6
    return product[:rows, :columns]


class Best:
    """The ``size`` highest scores of each of ``rows`` lists, ties by the smaller id."""

    def __init__(self, rows: int, size: int):
        self.score = np.full((rows, size), NONE)
        self.id = np.full((rows, size), LAST)

    def offer(self, begin: int, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile of scores into the lists from ``begin`` on; ``NONE`` marks what may not enter."""
        size = self.score.shape[1]
        least = self.score[begin:begin + len(score), -1]
        if len(ids) > size and (least == NONE).any():
            at = len(ids) - size
            least = np.maximum(least, np.partition(score, at, axis=1)[:, at])
        row, column = np.nonzero((score >= least[:, None]) & (score != NONE))
        if not len(row):
            return
        changed, place = np.unique(row, return_inverse=True)
        held = np.repeat(np.arange(len(changed)), size)
        all_rows = np.concatenate([held, place])
        all_scores = np.concatenate([self.score[begin + changed].reshape(-1), score[row, column]])
        all_ids = np.concatenate([self.id[begin + changed].reshape(-1), ids[column]])
        order = np.lexsort((all_ids, ~all_scores, all_rows))
        first = np.searchsorted(all_rows[order], np.arange(len(changed)))
        kept = order[first[:, None] + np.arange(size)]
        self.score[begin + changed], self.id[begin + changed] = all_scores[kept], all_ids[kept]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones padded with zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    out[row, column] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def best_of(rows: DataFrame, anchors: pa.Table, width: int, size: int, windows: tuple | None = None) -> DataFrame:
    """For each anchor, the best ``size`` rows of its label; or, with ``windows``, of other labels in each window.

    ``windows`` holds the lowest and highest allowed score, one row per anchor and one column per window.
    Returns ``anchor`` and ``slot`` (the numbers of anchor and window), ``id`` and ``score``.
    """
    held = rows.sparkSession.sparkContext.broadcast((
        anchors.column("id").to_numpy(), anchors.column("label").to_numpy(),
        matrix(anchors.column("vector").combine_chunks(), width), windows))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_id, anchor_label, anchor_vector, window = held.value
        slots = window[0].shape[1] if window else 1
        best = [Best(len(anchor_id), size) for _ in range(slots)]
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                tile = batch.slice(start, TILE)
                ids, label = tile.column("id").to_numpy(), tile.column("label").to_numpy()
                columns = np.ascontiguousarray(matrix(tile.column("vector"), width).T)
                for at in range(0, len(anchor_id), ANCHOR_BLOCK):
                    block = slice(at, at + ANCHOR_BLOCK)
                    score = strassen(anchor_vector[block], columns)
                    same = anchor_label[block, None] == label
                    if window is None:
                        best[0].offer(at, np.where(same & (anchor_id[block, None] != ids), score, NONE), ids)
                        continue
                    score[same] = NONE
                    for slot in range(slots):
                        low, high = window[0][block, slot, None], window[1][block, slot, None]
                        best[slot].offer(at, np.where((score >= low) & (score <= high), score, NONE), ids)
        for slot, found in enumerate(best):
            anchor, place = np.nonzero(found.score != NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.full(len(anchor), slot)), pa.array(found.id[anchor, place]),
                 pa.array(found.score[anchor, place])], ["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(searched, "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """The hardest negatives of every anchor and positive.

    A score is the inner product of two vectors, whose components are first multiplied by
    ``scale`` and rounded down. An anchor's positives are its best other rows of the same
    label. A negative has another label and a score from ``window[0]`` to ``window[1]``
    percent of the positive's. Higher scores come first, equal ones by the smaller key.

    ``is_anchor`` is a condition on the columns of ``vectors``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; an anchor without positives or negatives has no row.

    Rows without a key, label or vector and vectors with a null or non-finite component
    take no part. Shorter vectors count as padded with zeros. Rows that share a key are
    rows of their own but never each other's positives; of anchors that share a key one is
    used. Scores must fit 64 bits. Other columns are ignored.
    """
    broken = F.exists(F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~broken)
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    columns = [F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), scaled.alias("vector")]
    anchors = materialize(rows.filter(is_anchor).select(*columns).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    rows = rows.select(*columns)
    width = max(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (anchors, rows))
    groups = anchors.count() * 8 * max(width, 1) // SENT_BYTES + 1
    found = None
    for group in range(groups):
        sent = anchors.filter(F.expr(f"pmod(xxhash64(id), {groups}) = {group}")).toArrow()
        part = negatives_of(rows, sent, width, positives, negatives, window)
        found = part if found is None else found.union(part)
    return found


def negatives_of(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int,
                 window: tuple[int, int]) -> DataFrame:
    """Positives and negatives of one group of anchors."""
    like = best_of(rows, anchors, width, positives).select("anchor", "rank", "id", "score").toArrow()
    ids = np.full((anchors.num_rows, positives), LAST)
    scores = np.zeros((anchors.num_rows, positives), np.int64)
    # A window that no score can lie in stands for a missing positive.
    low, high = np.full(ids.shape, LAST), np.full(ids.shape, NONE)
    at = like.column("anchor").to_numpy(), like.column("rank").to_numpy() - 1
    ids[at], scores[at] = like.column("id").to_numpy(), like.column("score").to_numpy()
    low[at], high[at] = -(-window[0] * scores[at] // 100), window[1] * scores[at] // 100
    names = pa.table({
        "anchor": np.repeat(np.arange(len(ids)), positives), "slot": np.tile(np.arange(positives), len(ids)),
        "anchor_id": np.repeat(anchors.column("id").to_numpy(), positives),
        "positive_id": ids.reshape(-1), "positive_score": scores.reshape(-1)})
    unlike = best_of(rows, anchors, width, negatives, (low, high))
    named = unlike.join(F.broadcast(rows.sparkSession.createDataFrame(names)), ["anchor", "slot"])
    return named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
