"""Token counts of whole texts under a piece vocabulary, merging only what is not one token.

A vocabulary string that the library encodes, by itself, as exactly one token needs
no merging when it stands between two word borders. These strings are proved once,
when the vocabulary is loaded. Every other word is merged once by the library and
its count kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.llm.words import byte_slices

SPACE_MARK = "▁"
CACHED_WORDS = 1_000_000


class PieceCounter:
    """Counts tokens word by word; exact because no piece spans the border before a space or line feed."""

    words = re.compile(f"[ {SPACE_MARK}]*[^ {SPACE_MARK}]+|[ {SPACE_MARK}]+")

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        spanning = [p for p in pieces if SPACE_MARK in p.lstrip(SPACE_MARK) or "\n" in p]
        if spanning:
            raise ValueError(f"pieces span words, e.g. {spanning[0]!r}; texts can't be counted word by word")
        self.single = self.proved([p[1:] for p in pieces if p[0] == SPACE_MARK and SPACE_MARK not in p[1:]])
        self.counts = dict(self.single)

    def proved(self, words: list[str]) -> dict[str, int]:
        """The vocabulary strings, written after a space, that encode alone as one token."""
        return {f" {w}": 1 for w, ids in zip(words, self.library.encode(words, num_threads=1)) if len(ids) == 1}

    def merge(self, words: list[str]) -> None:
        """Count words that are not known. The library puts a space of its own before each text."""
        bare = [w[1:] if w[0] in f" {SPACE_MARK}" else w for w in words]
        for word, text, ids in zip(words, bare, self.library.encode(bare, num_threads=1)):
            if word[0] == "\n":
                self.counts[word] = len(ids) - 1
            else:
                self.counts[word] = len(ids) if text else 1

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; a null or empty text has none."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        if pc.any(pc.match_substring_regex(spaced, f"  | $|{SPACE_MARK}|\\x00")).as_py():
            parts = pa.array([[x for w in self.words.findall(t) for x in re.split(r"(?=\n)", w) if x]
                              for t in spaced.to_pylist()], pa.list_(pa.string()))
        else:
            marked = pc.replace_substring(pc.replace_substring(spaced, "\n", "\0\n"), " ", "\0 ")
            parts = pc.split_pattern(marked, "\0")
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.counts) > CACHED_WORDS:
            self.counts = dict(self.single)
        self.counts[""] = 0
        self.merge([w for w in words if w not in self.counts])
        each = np.array([self.counts[w] for w in words], np.int64)[coded.indices.to_numpy(zero_copy_only=False)]
        return np.diff(np.concatenate([[0], np.cumsum(each)])[parts.offsets.to_numpy()])


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add column ``name``: the tokens of ``text`` as the library counts them, without special tokens.

    Nulls and empty texts have 0 tokens; texts are never cut. A column already called
    ``name`` is replaced. ``vocabulary`` is a sentencepiece file every executor can read.
    """
    kept = documents.drop(name)
    schema = StructType([*kept.schema, StructField(name, LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for part in byte_slices(batch, text):
                tokens = pa.array(counter.count(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], [*part.schema.names, name])

    return kept.mapInArrow(counted, schema)


def token_report(documents: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether it is over ``limit`` tokens."""
    counted = count_tokens(documents.select("doc_id", "text"), vocabulary)
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
