"""Documents that hold passages of a benchmark, word for word or reworded.

Passages are TF-IDF vectors over the words of the benchmark. A randomised singular
value decomposition, summed over the tasks, gives a latent space in which each passage
is compared with every benchmark item by cosine. What comes close is checked on its
words: the longest common subsequence with the item, and for rewordings whether the
item's answer is there too.

Weights depend on how common words are, and a leak in many documents makes its own words
common. So leaks are also searched by the rarer words of each item: who has half of an item
must have some of them, whatever they weigh and however long the item is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.words import byte_slices, hash_words, split_words, text_of

STEP = 32
PASSAGE = 2
RANK = 288
GROUP = 256
MOST_ITEMS = 20_000
#: Pairs of words that a task holds before it adds them to its sum.
MOST_PAIRS = 1 << 21
NEAR = 0.2
COVERED = 0.3
#: Words that stand in more than one of 400 steps tell too little about a passage, except the
#: rarest third of an item, which gets this weight at least, so that every item has a place in the latent space.
LEAST_WEIGHT = 6
WEIGHTED = 1 / 3
#: The part of an item that is searched word by word. It must be more than the part a rewording may lack.
SEARCHED = 0.65
SAME = 0.8
REWORDED = 0.5
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def bare(words: np.ndarray) -> np.ndarray:
    """The words without what isn't a letter or digit at their ends."""
    return np.array([w if w.isalnum() else EDGES.sub("", w) for w in words], object)


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different lower-case words without punctuation at their ends, the words as their
    numbers, and where each text starts."""
    different, codes, starts = split_words(texts, lower=True)
    words = bare(different)
    if (words == "").any():
        kept = (words != "")[codes]
        codes, starts = codes[kept], np.concatenate([[0], np.cumsum(kept)])[starts]
    return hash_words(words), codes, starts


def bare_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without punctuation at their ends, and where each text starts."""
    hashes, codes, starts = coded_words(texts)
    return hashes[codes], starts


@dataclass
class Item:
    """A benchmark item: its id, its words, and those of its answer."""

    key: int | None
    words: list[int]
    answer: set[int]


@dataclass
class LatentSpace:
    """Up to ``GROUP`` items, the latent vector of each term, the items' unit vectors and lengths."""

    items: list[Item]
    terms: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))


@dataclass
class RareWords:
    """For each term the items that have it among their rarer words: ``items[first[t]:first[t + 1]]``.

    A leak of item ``i`` has at least ``needed[i]`` of these words within ``stretch[i]`` words.
    """

    first: np.ndarray
    items: np.ndarray
    needed: np.ndarray
    stretch: np.ndarray


def rarest(item: Item, terms: np.ndarray, seen: np.ndarray, part: float) -> np.ndarray:
    """The terms that make up the rarest part of an item's words, by how often the corpus has them."""
    number = term_numbers(np.array(item.words, np.uint64), terms)
    return np.unique(number[np.lexsort((number, seen[number]))][:math.ceil(part * len(number))])


def rarest_words(items: list[Item], terms: np.ndarray, seen: np.ndarray) -> RareWords:
    """The words by which each item is searched."""
    pairs, needed = [], []
    for i, item in enumerate(items):
        rare, size = rarest(item, terms, seen, SEARCHED), len(item.words)
        missing = size - math.ceil(REWORDED * size)
        needed.append(int(np.isin(np.array(item.words, np.uint64), terms[rare]).sum()) - missing)
        pairs.append(np.stack([rare, np.full(len(rare), i)]))
    term, item = np.concatenate(pairs, axis=1)
    order = np.argsort(term, kind="stable")
    first = np.searchsorted(term[order], np.arange(len(terms) + 1))
    return RareWords(first, item[order], np.array(needed), np.array([stretch_of(i) for i in items]))


def stretch_of(item: Item) -> int:
    """The words among which an item is looked for: a quarter more than it has."""
    return len(item.words) + len(item.words) // 4


def read_items(benchmark: DataFrame, key: str, text: str) -> list[Item]:
    """The benchmark, whose size is checked; items without words can't be found and are left out.

    The answer is what follows the last question mark, or else the last sentence.
    """
    rows = benchmark.select(key, text).dropna(subset=[text]).limit(MOST_ITEMS + 1).collect()
    if len(rows) > MOST_ITEMS:
        raise ValueError(f"a benchmark can have {MOST_ITEMS} items; search a larger one in parts")
    items = []
    for k, whole in rows:
        last = [s for s in re.split(r"\?" if re.search(r"\?\s*\S", whole) else r"[.!?]\s", whole) if s.strip()][-1:]
        words, _ = bare_words(pa.array([whole]))
        answer, _ = bare_words(pa.array(last or [""]))
        if len(words):
            items.append(Item(k, words.tolist(), set(answer.tolist())))
    return items


def term_numbers(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The number of each word among the sorted benchmark terms, or -1."""
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def steps_of(starts: np.ndarray) -> np.ndarray:
    """For each word the running number of its step: ``STEP`` words of one text."""
    sizes = np.diff(starts)
    steps = -(-sizes // STEP)
    within = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    return np.repeat(np.cumsum(steps) - steps, sizes) + within // STEP


def term_frequency(documents: DataFrame, terms: np.ndarray, text: str) -> tuple[np.ndarray, int]:
    """How often each benchmark term occurs in the whole corpus, and the number of words.

    A rare word hardly ever stands twice in one step, so this also tells in how many steps it is.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for part in byte_slices(batch, text):
                different, codes, _ = split_words(part.column(text), lower=True)
                number = term_numbers(hash_words(bare(different)), terms)
                times = np.bincount(codes, minlength=len(different))
                np.add.at(found, number[number >= 0], times[number >= 0])
                found[-1] += len(codes)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.arange(len(found))), "n": pa.array(found)})

    totals = np.zeros(len(terms) + 1, np.int64)
    rows = documents.select(text).mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for term, n in rows.collect():
        totals[term] = n
    return totals[:-1], int(totals[-1])


def word_pairs(number: np.ndarray, step: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of terms that share a step, as ``first * terms + second``, and how often each does."""
    first = np.flatnonzero(np.diff(step, prepend=-1))
    size = np.diff(first, append=len(step))
    times = np.repeat(size, size)
    begin = np.cumsum(times) - times
    other = np.repeat(np.repeat(first, size) - begin, times) + np.arange(times.sum())
    return np.unique(np.repeat(number, times) * terms + number[other], return_counts=True)


def latent_terms(documents: DataFrame, groups: list[LatentSpace], terms: np.ndarray, weight: np.ndarray,
                 text: str) -> None:
    """Fit each group's latent space: a randomised SVD of its items and all passages of the corpus.

    Every task sends A'(A S) for its passages A and one random matrix S. Their sum gives
    the leading right singular vectors (the Nystrom form, which needs one pass). A'A is summed
    as counts of word pairs first, since most pairs occur again and again.
    """
    random = np.random.default_rng(7).standard_normal((len(terms), RANK)).astype(np.float32)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, energy = np.zeros((len(terms), RANK), np.float32), 0.0
        held, size = [], 0

        def add_held() -> None:
            pairs, place = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            times = np.bincount(place, np.concatenate([n for _, n in held]))
            for at in range(0, len(pairs), 1 << 14):
                one, other = np.divmod(pairs[at:at + (1 << 14)], len(terms))
                first = np.flatnonzero(np.diff(one, prepend=-1))
                share = (times[at:at + (1 << 14)] * weight[one] * weight[other]).astype(np.float32)
                total[one[first]] += np.add.reduceat(random[other] * share[:, None], first)

        for batch in batches:
            for part in byte_slices(batch, text, 2 << 20):
                hashes, codes, starts = coded_words(part.column(text))
                number = term_numbers(hashes, terms)
                number = np.where(weight[number] > 0, number, -1)[codes]
                used = np.flatnonzero(number >= 0)
                if len(used):
                    number = number[used]
                    held.append(word_pairs(number, steps_of(starts)[used], len(terms)))
                    size += len(held[-1][0])
                    energy += float((weight[number] ** 2).sum())
                if size > MOST_PAIRS:
                    add_held()
                    held, size = [], 0
        if held:
            add_held()
        yield pa.RecordBatch.from_pydict({"energy": [energy], "total": [total.tobytes()]})

    seen, energy = np.zeros((len(terms), RANK)), 0.0
    # One sum for each core; the shuffle lets all be made at once and fetched one by one.
    cores = documents.sparkSession.sparkContext.defaultParallelism
    sums = documents.select(text).coalesce(cores).mapInArrow(projected, "energy double, total binary").repartition(8)
    for row in sums.toLocalIterator():
        seen += np.frombuffer(row.total, np.float32).reshape(seen.shape)
        energy += row.energy
    for group in groups:
        matrix = np.zeros((len(group.items), len(terms)))
        for row, item in zip(matrix, group.items):
            np.add.at(row, term_numbers(np.array(item.words, np.uint64), terms), 1)
        matrix *= weight
        # The items weigh as much as all passages, so that none is left out of the space.
        scale = max(energy, 1.0) / max(float((matrix**2).sum()), 1e-9)
        sketch = seen + scale * matrix.T @ (matrix @ random)
        shift = 1e-6 * np.linalg.norm(sketch)
        sketch += shift * random
        values, axes = np.linalg.eigh((random.T @ sketch + sketch.T @ random) / 2)
        good = values > values[-1] * 1e-9
        basis, _, _ = np.linalg.svd(sketch @ (axes[:, good] / np.sqrt(values[good])), full_matrices=False)
        group.terms = (basis * weight[:, None]).astype(np.float32)
        latent = matrix @ basis
        group.sizes = np.maximum(np.linalg.norm(latent, axis=1), 1e-9).astype(np.float32)
        group.vectors = (latent / group.sizes[:, None]).astype(np.float32)


def common_subsequence(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, a whole column at a time in the bits of an integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every = row = (1 << len(item)) - 1
    for word in passage:
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & every
    return len(item) - row.bit_count()


def is_leak(item: Item, share: float, near: list[int]) -> bool:
    """Whether ``near``, with this share of the item in order, is a copy or a rewording with the answer."""
    return share >= SAME or share >= REWORDED and item.answer <= set(near)


def check_words(item: Item, words: np.ndarray) -> tuple[float, bool]:
    """The share of the item in its best stretch of ``words``, and whether that makes a leak."""
    size = stretch_of(item)
    hits = np.concatenate([[0], np.cumsum(np.isin(words, np.array(item.words, np.uint64)))])
    begin = int(np.argmax(hits[size:] - hits[:-size])) if len(words) > size else 0
    near = words[max(0, begin - size // 4):begin + size + size // 4].tolist()
    share = common_subsequence(item.words, near) / len(item.words)
    return share, is_leak(item, share, near)


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id") -> DataFrame:
    """One row for each document and benchmark item it holds: both keys, ``cosine`` and ``share``.

    ``share`` is the part of the item's words found in order. Case and punctuation around
    words don't count. Null and empty texts hold nothing, and equal items are all
    reported; rows with a null or repeated document key are searched like others, and
    other columns are ignored. An empty benchmark gives no rows.
    """
    schema = StructType([documents.schema[key], benchmark.schema[item_key],
                         *StructType.fromDDL("cosine double, share double")])
    spark, items = documents.sparkSession, read_items(benchmark, item_key, text)
    if not items:
        return spark.createDataFrame([], schema)
    terms = np.unique(np.array([w for i in items for w in i.words], np.uint64))
    seen, total = term_frequency(documents, terms, text)
    weight = np.log((total / STEP + 1) / (seen + 1)).astype(np.float32)
    # In a small corpus no word is that rare.
    least = np.float32(max(min(LEAST_WEIGHT, float(weight.max()) / 2), 1e-3))
    weight[weight < least] = 0
    kept = np.unique(np.concatenate([rarest(item, terms, seen, WEIGHTED) for item in items]))
    weight[kept] = np.maximum(weight[kept], least)
    rare = rarest_words(items, terms, seen)
    groups = [LatentSpace(items[i:i + GROUP]) for i in range(0, len(items), GROUP)]
    latent_terms(documents, groups, terms, weight, text)
    shared = spark.sparkContext.broadcast((terms, weight, groups, rare))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, groups, rare = shared.value
        for batch in batches:
            for part in byte_slices(batch, text, 2 << 20):
                hashes, starts = bare_words(part.column(text))
                found = leaks_in(hashes, starts, terms, weight, groups, rare)
                rows = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    part.column(key).take(rows), pa.array([f[1] for f in found], item_type),
                    pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64()),
                ], schema.names)

    item_type = pa.int64() if schema[item_key].dataType.simpleString() == "bigint" else None
    return documents.select(key, text).mapInArrow(searched, schema)


def held_items(hashes: np.ndarray, starts: np.ndarray, number: np.ndarray, items: list[Item],
               rare: RareWords) -> Iterator[tuple[int, int, float, int, int]]:
    """Text number, item number, share, and begin and end of the words that hold a leak.

    None is missed that has its part of the item in order, and the answer, within the item's stretch.
    """
    at = np.flatnonzero(number >= 0)
    times = np.diff(rare.first)[number[at]]
    place = np.repeat(at, times)
    begin = np.cumsum(times) - times
    item = rare.items[np.repeat(rare.first[number[at]] - begin, times) + np.arange(len(place))]
    order = np.argsort(item, kind="stable")
    place, item = place[order], item[order]
    last = np.arange(len(item)) + rare.needed[item] - 1
    inside = last < len(item)
    place_of_last = place[np.where(inside, last, 0)]
    text = np.searchsorted(starts, place, "right") - 1
    full = np.flatnonzero(inside & (item[np.where(inside, last, 0)] == item) & (place_of_last < starts[text + 1])
                          & (place_of_last - place < rare.stretch[item]))
    if not len(full):
        return
    place, item, text = place[full], item[full], text[full]
    new = (np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(place) > rare.stretch[item[1:]])
    firsts = np.concatenate([[0], np.flatnonzero(new) + 1])
    for first, last in zip(firsts, np.append(firsts[1:], len(place)) - 1):
        i, t, size = int(item[first]), int(text[first]), int(rare.stretch[item[first]])
        words, least = set(items[i].words), REWORDED * len(items[i].words)
        best = (0.0, 0, 0)
        # Each part overlaps the next by a whole stretch, so that none is cut.
        for begin in range(max(int(starts[t]), int(place[first]) - size + 1), int(place[last]) + 1, size // 2 + 1):
            end = min(int(starts[t + 1]), begin + size + size // 2)
            near = hashes[begin:end].tolist()
            if sum(map(words.__contains__, near)) >= least:
                share = common_subsequence(items[i].words, near) / len(items[i].words)
                if is_leak(items[i], share, near):
                    best = max(best, (share, begin, end))
        if best[0]:
            yield t, i, *best


def near_items(hashes: np.ndarray, starts: np.ndarray, number: np.ndarray, weight: np.ndarray,
               groups: list[LatentSpace]) -> Iterator[tuple[int, int, float, float]]:
    """Text number, item number, cosine and share of the leaks that are close in the latent space."""
    used = np.flatnonzero((number >= 0) & (weight[number] > 0))
    if not len(used):
        return
    number, step = number[used], steps_of(starts)[used]
    first = np.flatnonzero(np.diff(step, prepend=-1))
    owner = text_of(starts)[used[first]]
    step = step[first]
    mass = np.add.reduceat(weight[number] ** 2, first)
    # A passage is a step and the next one of the same text.
    joined = np.append((step[1:] == step[:-1] + 1) & (owner[1:] == owner[:-1]), False)
    size = np.sqrt(mass + np.where(joined, np.append(mass[1:], 0), 0))
    for g, group in enumerate(groups):
        latent = np.add.reduceat(group.terms[number], first)
        latent = latent + np.where(joined[:, None], np.append(latent[1:], latent[:1] * 0, 0), 0)
        along = latent @ group.vectors.T
        cosine = along / size[:, None]
        for row, i in zip(*np.nonzero((cosine >= NEAR) & (along >= COVERED * group.sizes))):
            text, item = int(owner[row]), group.items[i]
            begin = int(used[first[row]]) - len(item.words)
            words = hashes[max(starts[text], begin):min(starts[text + 1], begin + PASSAGE * STEP + 2 * len(item.words))]
            share, leak = check_words(item, words)
            if leak:
                yield text, g * GROUP + int(i), float(cosine[row, i]), share


def leaks_in(hashes: np.ndarray, starts: np.ndarray, terms: np.ndarray, weight: np.ndarray,
             groups: list[LatentSpace], rare: RareWords) -> list[tuple[int, int | None, float, float]]:
    """Text number, item, cosine and share for all leaks in the texts."""
    number = term_numbers(hashes, terms)
    best: dict[tuple[int, int], tuple[float, float, int | None]] = {}
    items = [i for group in groups for i in group.items]
    for text, i, share, begin, end in held_items(hashes, starts, number, items, rare):
        group, row = groups[i // GROUP], i % GROUP
        held = number[begin:end][number[begin:end] >= 0]
        near = float(group.terms[held].sum(axis=0) @ group.vectors[row] / max(np.linalg.norm(weight[held]), 1e-9))
        if share > best.get((text, i), (0, 0.0))[1]:
            best[text, i] = (near, share, items[i].key)
    for text, i, near, share in near_items(hashes, starts, number, weight, groups):
        if share > best.get((text, i), (0, 0.0))[1]:
            best[text, i] = (near, share, items[i].key)
    return [(text, found[2], found[0], found[1]) for (text, _), found in best.items()]
