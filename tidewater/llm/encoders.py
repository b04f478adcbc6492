"""Token ids of whole text batches with public vocabularies, each different word merged once.

The ids are those of the ``tokenizers`` library. Its merges never cross the borders
at which the texts are cut here, so a word has the same ids wherever it stands.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Learnt words are forgotten beyond this size; a word costs about 200 bytes more than its letters.
CACHED_BYTES = 64 << 20
WORD_BYTES = 200
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PUNCTUATION = r"!-&(-/:-@\[-`{-~"
SPACE = r"\t\n\x0b\x0c\r \x85\xa0  -     　"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printing]
    return {**{b: chr(b) for b in printing}, **{b: chr(256 + i) for i, b in enumerate(rest)}}


class WordIds:
    """Ids of the words between white space, for vocabularies that drop white space and case."""

    plain = re.compile(f"()([{LETTERS}]+)([{PUNCTUATION}]*)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        self.size = 0
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = "|".join(added) or r"^\b$"

    def cut(self, texts: pa.Array) -> pa.ListArray:
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")

    def spelled(self, part: str) -> str:
        return part.lower()

    def part_ids(self, part: str) -> bytes:
        """Ids of letters only or punctuation only, straight from the merges."""
        if part not in self.known:
            written = self.spelled(part).encode().decode("latin-1").translate(self.letters)
            self.known[part] = array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()
        return self.known[part]

    def parts(self, texts: pa.Array) -> pa.ListArray:
        """The texts cut into words. The library splits at added tokens first, so a text with one stays whole."""
        held = pc.match_substring_regex(texts, self.added)
        if not pc.any(held).as_py():
            return self.cut(texts)
        whole = self.cut(pc.if_else(held, "", texts)).to_pylist()
        for i in np.flatnonzero(held.to_numpy(zero_copy_only=False)):
            whole[i] = [texts[i].as_py()]
        return pa.array(whole, pa.list_(pa.string()))

    def merge(self, words: list[str]) -> None:
        """Learn the ids of words not met before."""
        others = []
        for word in words:
            if found := self.plain.fullmatch(word):
                self.known[word] = b"".join([self.part_ids(part) for part in found.groups() if part])
            else:
                others.append(word)
        for word, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("I", e.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text starts among them, with the end last."""
        parts = self.parts(pc.fill_null(texts, ""))
        coded = parts.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if self.size > CACHED_BYTES:
            self.known.clear()
            self.size = 0
        new = [w for w in words if w not in self.known]
        self.merge(new)
        self.size += sum(map(len, new)) + WORD_BYTES * len(new)
        ids = pa.array([self.known[w] for w in words], pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        starts = np.frombuffer(ends, np.int64, len(ids) + 1)[parts.offsets.to_numpy()] // 4
        return np.frombuffer(data or b"", "<u4", int(starts[-1])), starts


class SpacedWordIds(WordIds):
    """Ids of words with the space before them, for byte-level vocabularies that keep every character."""

    plain = re.compile(f"(\n?)( ?[{LETTERS}]+)([{PUNCTUATION}]*)")
    words = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")
    runs = r"[\s\x0b\x{85}\p{Z}]{3}|[\s\x0b\x{85}\p{Z}]{2}$"

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """A space or line feed starts a new word; in longer runs of white space only the last one does."""
        if pc.any(pc.match_substring_regex(texts, self.runs + r"|\x00")).as_py():
            return pa.array([self.words.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(pc.replace_substring(texts, "\n", "\0\n"), " ", "\0 ")
        return pc.split_pattern(marked, "\0")

    def spelled(self, part: str) -> str:
        return part
