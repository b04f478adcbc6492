"""Token counts, packing and id files against the libraries, text by text."""

import os
import zlib
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import pyarrow as pa

from tidewater.llm.encoders import SpacedWordIds, WordIds
from tidewater.llm.id_files import id_file_round_trip
from tidewater.llm.packing import pack_documents, plan_windows
from tidewater.llm.token_counts import PieceCounter, count_tokens

BLOCKS = [*"ab Z.é,'\n\t▁12<|>ß中  \x00", "<|endoftext|>", "<s>", "</s>"]
TEXTS = st.lists(st.lists(st.sampled_from(BLOCKS), max_size=30).map("".join), max_size=6)


def test_counts_are_the_library_s(spark, odd, empty, vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = count_tokens(odd, path).collect()
    assert len(rows) == odd.count() and all(r.n_tokens == len(library.encode(r.text or "")) for r in rows)
    assert count_tokens(empty, path).count() == 0


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_any_text_counts_and_encodes_like_the_library(texts):
    folder = os.environ["TOKENIZER_DIR"]
    column, path = pa.array(texts, pa.string()), f"{folder}/piece_bpe_32k.model"
    counter = CACHE.setdefault("pieces", None) or CACHE.update(pieces=PieceCounter(path)) or CACHE["pieces"]
    assert counter.count(column).tolist() == [len(x) for x in counter.library.encode(texts)]
    for kind, name in ((SpacedWordIds, "byte_bpe_50k.json"), (WordIds, "word_bpe_49k.json")):
        encoder = CACHE.setdefault(name, None) or CACHE.update({name: kind(f"{folder}/{name}")}) or CACHE[name]
        ids, starts = encoder.encode(column)
        for text, a, b in zip(texts, starts, starts[1:]):
            assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


CACHE: dict = {}


def test_packing_keeps_every_id_once(odd, empty, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(odd, path, size=64).collect()
    want = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in odd.collect())
    documents, joined = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.doc_tokens, p.start)):
        documents.setdefault((p.doc_id, p.doc_tokens), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for (_, size), ids in documents.items():
        for i in range(0, len(ids), size):
            joined[tuple(ids[i:i + size])] += 1
    assert sum(want.values()) == sum(joined.values())
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 64 and sorted(filled) == list(range(len(filled)))
    assert pack_documents(empty, path).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_the_plan_is_that_of_piece_by_piece_best_fit(lengths):
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
            room.append(min(fitting) - length)
        else:
            room.append(20 - length)
    used = Counter()
    for length, first, end, sequence, each, _ in plan_windows(Counter(lengths), 20):
        for i in range(end - first):
            used[sequence + i // each] += length
    assert sorted(20 - u for u in used.values()) == sorted(room)


def test_id_files_give_back_every_document(odd, empty, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    at, want = 0, []
    for r in rows:
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((r.doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert [tuple(r) for r in id_file_round_trip(odd, path).orderBy("start").collect()] == want
    assert id_file_round_trip(empty, path).count() == 0
