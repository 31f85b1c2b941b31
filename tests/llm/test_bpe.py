"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagewise.llm.bpe import Encoder, Merges

PARTS = [" ", "  ", "\n", "\t", " ", "\x1c", "\x85", "a", "Straße", "x́", "'s", "'LL", "1", "½", "22", ".", "!?", "<|endoftext|>",
         "<|startoftext|>", "\U0001f600", "Σ", "ΑΣ", "İ", "the", "中文", "_", "\r\n", "é", "of,", "K", "क़"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), Encoder(Merges(path))
    own.REMEMBERED = 500
    rng = random.Random(3)
    texts = ["", *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(4000)), "abc" * 3000]
    for k in range(0, len(texts), 700):
        some = texts[k : k + 700]
        want = [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(some)] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_unbroken_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, own = Tokenizer.from_file(path), Encoder(Merges(path))
    rng = random.Random(4)
    texts = ["".join(rng.choices("ACGT", k=1_000_000)), "the" * 60_000, "".join(rng.choices("etaoin shrdluéß中", k=200_000)).replace(" ", "")]
    began = time.monotonic()
    found = own.encode(texts)
    assert time.monotonic() - began < 60
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert all(len(p) < 1000 for p in own.known)
