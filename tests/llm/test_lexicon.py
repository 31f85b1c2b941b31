"""The word automaton and whole-table encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagewise.llm import lexicon as L
from stagewise.llm.bpe import Merges


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_holds_its_words_alone():
    merges = Merges(tokenizer())
    words = [b" talking", b" walking", b" walked", b" talked", b" talk", b" wal", b"z", " été".encode()]
    lexicon = L.Lexicon(L.Lexicon.compile(words, merges))
    assert lexicon(words) == merges.encode(words)
    assert lexicon([b" walk", b"", b" talkings", b"q"]) == [None] * 4
    transitions, _ = L.minimal_automaton(sorted(words))
    assert len(transitions) < len(set(w[:k] for w in words for k in range(1, len(w) + 1)))
    assert L.Lexicon(L.Lexicon.compile([], merges))([b"a"]) == [None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    library = Tokenizer.from_file(tokenizer())
    want = set()
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want.add((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert {tuple(r) for r in L.encoding_query(spark, path).collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string")
    assert L.encode_documents(docs, tokenizer()).collect() == []
