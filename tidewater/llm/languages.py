"""Language identification with piece probabilities summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, by the forward
algorithm, so no single segmentation has to be right. The probabilities are learnt
with expectation-maximisation from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.memory import frees_memory
from tidewater.llm.words import byte_slices, split_words
from tidewater.session import materialize

WORD_START = "▁"
LONGEST_RUN = 32
RARE = 1e-9
CACHED_RUNS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

Table = dict[str, tuple[float, ...]]


@dataclass
class LanguageModel:
    """The languages in order, and for each piece its probability in each of them."""

    languages: list[str]
    pieces: Table


def vocabulary_pieces(path: str) -> list[str]:
    """Pieces of letters, in lower case, with the mark of a word start where they have it."""
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (library.id_to_piece(i).lower() for i in range(library.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix(WORD_START))})


def letter_runs(word: str) -> list[str]:
    """The runs of letters of a word, each marked and cut to a length that can't underflow."""
    return [(WORD_START if not i else "") + run[i:i + LONGEST_RUN]
            for run in LETTERS.findall(word) for i in range(0, len(run), LONGEST_RUN)]


def expected_pieces(run: str, pieces: dict[str, float], longest: int, count: int, found: dict[str, float]) -> None:
    """Add how often each piece is expected in ``count`` copies of a run, over all its segmentations.

    No piece has more than ``longest`` characters.
    """
    size = len(run)
    ahead, behind, used = [1.0] + [0.0] * size, [0.0] * size + [1.0], []
    for end in range(1, size + 1):
        for start in range(max(0, end - longest), end):
            p = pieces.get(run[start:end])
            if p is None and end - start == 1:
                p = RARE
            if p:
                ahead[end] += ahead[start] * p
                used.append((start, end, p))
    for start, end, p in reversed(used):
        behind[start] += behind[end] * p
    for start, end, p in used:
        if (piece := run[start:end]) in pieces:
            found[piece] += count * ahead[start] * p * behind[end] / ahead[size]


def learn_languages(labelled: DataFrame, vocabulary: str, documents_per_language: int = 500, turns: int = 2,
                    text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit piece probabilities to rows with a text and a language.

    At most about ``documents_per_language`` texts of each language are used, chosen by
    the hash of the text. Rows with a null text or language are left out; without any
    row the model knows no language. The model has one number per piece and language.
    """
    known = labelled.select(text, lang).dropna()
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    languages, pieces = sorted(sizes), vocabulary_pieces(vocabulary)
    if not languages:
        return LanguageModel([], {})
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    sample = known.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share[F.col(lang)] * 1_000_000)
    words = materialize(sample.select(lang, F.explode(F.split(F.lower(text), r"\s+")).alias("word"))
                        .groupBy(lang, "word").count()
                        .repartition(labelled.sparkSession.sparkContext.defaultParallelism))
    model = {k: dict.fromkeys(pieces, 1 / len(pieces)) for k in languages}
    longest = max(map(len, pieces))
    for _ in range(turns):
        shared = labelled.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
            for batch in batches:
                for language, word, count in zip(*(c.to_pylist() for c in batch.columns)):
                    for run in letter_runs(word):
                        expected_pieces(run, shared.value[language], longest, count, found[language])
            for language, counts in found.items():
                yield pa.RecordBatch.from_pydict({"lang": [language] * len(counts), "piece": list(counts),
                                                  "n": list(counts.values())})

        counted = words.mapInArrow(expect, "lang string, piece string, n double")
        totals: dict[str, dict[str, float]] = defaultdict(dict)
        for row in counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
            totals[row.lang][row.piece] = row.n
        for language in languages:
            whole = sum(totals[language].values()) + 0.1 * len(pieces)
            model[language] = {p: (totals[language].get(p, 0.0) + 0.1) / whole for p in pieces}
    return LanguageModel(languages, {p: tuple(model[k][p] for k in languages) for p in pieces})


class Scorer:
    """Log probabilities of words in every language; each run of letters is scored once."""

    def __init__(self, model: LanguageModel) -> None:
        self.languages = model.languages
        self.number = {piece: i for i, piece in enumerate(model.pieces)}
        for piece in model.pieces:
            for end in range(len(piece) - 1, 0, -1):
                if self.number.setdefault(piece[:end], -1) >= 0:
                    break
        # The last row is for a letter that no piece has.
        self.table = np.array([*model.pieces.values(), (RARE,) * len(model.languages)])
        self.known: dict[str, np.ndarray] = {}

    def found(self, runs: list[str]) -> Iterator[int]:
        """The pieces in each run as numbers that sort by end and start, with the run and the piece.

        ``number`` also knows the beginnings of pieces, so a search stops where no piece goes on.
        """
        get, unknown = self.number.get, len(self.table) - 1
        for i, run in enumerate(runs):
            for start in range(len(run)):
                piece = get(run[start], -1)
                yield ((start + 1 << 6 | start) << 24 | i) << 17 | (piece if piece >= 0 else unknown)
                for end in range(start + 2, len(run) + 1):
                    piece = get(run[start:end])
                    if piece is None:
                        break
                    if piece >= 0:
                        yield ((end << 6 | start) << 24 | i) << 17 | piece

    def forward(self, runs: list[str]) -> np.ndarray:
        """Log probability of each run in each language, summed over all its segmentations.

        Pieces found in the runs are put in the order of their end and start, so that each
        step of the forward algorithm is taken for all runs at once.
        """
        found = np.sort(np.fromiter(self.found(runs), np.int64))
        row, piece, step = found >> 17 & 0xFFFFFF, found & 0x1FFFF, found >> 41
        reached = np.zeros((LONGEST_RUN + 2, len(runs), len(self.languages)))
        reached[0] = 1
        edges = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            end, start = divmod(int(step[a]), 64)
            reached[end, row[a:b]] += reached[start, row[a:b]] * self.table[piece[a:b]]
        return np.log(reached[[len(run) for run in runs], np.arange(len(runs))])

    def words(self, words: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language: the sum over its runs of letters."""
        runs = [letter_runs(word) for word in words]
        new = sorted({run for each in runs for run in each if run not in self.known})
        for i in range(0, len(new), 20_000):
            self.known.update(zip(new[i:i + 20_000], self.forward(new[i:i + 20_000])))
        of = np.repeat(np.arange(len(runs)), [len(each) for each in runs])
        total = np.zeros((len(runs), len(self.languages)))
        if len(of):
            np.add.at(total, of, np.array([self.known[run] for each in runs for run in each]))
        return total

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the languages."""
        words, codes, starts = split_words(texts, lower=True)
        if len(self.known) > CACHED_RUNS:
            self.known.clear()
        table = self.words(words)
        total = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            total[:, i] = np.diff(np.concatenate([[0], np.cumsum(table[codes, i])])[starts])
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0)


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole of ``text``.

    A null text or one without letters is ``und`` with score 0, as is every text if the
    model knows no language. Ties go to the first language by name. Columns that already
    have these names are replaced, the others are kept.
    """
    kept = documents.drop("lang_pred", "score")
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @frees_memory
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for part in byte_slices(batch, text):
                names, scores = scorer.score(part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                                 [*part.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, *StructType.fromDDL("lang_pred string, score double")])
    return kept.mapInArrow(identified, schema)


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    rows = documents.select("doc_id", held_out().alias("held_out"), "text", "lang")
    model = learn_languages(rows.filter("not held_out"), vocabulary)
    return identify_languages(rows.drop("lang"), model).drop("text")
