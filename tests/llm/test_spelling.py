"""Spelling variants against a comparison of all pairs (words are made up for the test)."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from stagewise.llm import spelling
from stagewise.llm.spelling import near_words, spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct(counts, least_length=5, least_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    form, out = {}, []
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None
    for w, n in words.items():
        root = w
        while form[root] is not None:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 20])
def test_equals_all_pairs(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "BLOCK", 64)
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(4, 9))) for _ in range(700)} | {"aaaaa", "aaaaaa", "aaaaaaa", "a" * 300, "a" * 301}
    counts = Counter({w: rng.choice([1, 2, 3, 5, 9, 20, 60]) for w in sorted(words)})
    tokens = [w.upper().replace("É", "é") for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    docs = [(i, " ".join(tokens[i::50]) + " 1ß-É") for i in range(50)] + [(50, None), (51, ""), (51, "")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS n", "2 AS word")
    got = sorted(tuple(r) for r in spelling_variants(df).collect())
    assert got == direct(counts)
    assert any(r[2] not in (r[0], r[1]) for r in got)


def test_any_alphabet_and_short_words(spark):
    rows = [("a", 9), ("b", 4), ("ab", 1), ("δέντρο", 5), ("δέντρα", 3), ("𝔘x", 2), ("𝔙x", 2)]
    got = {tuple(r) for r in near_words(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert got == {
        ("a", 2, "b", 4), ("b", 2, "a", 9), ("ab", 2, "a", 9), ("δέντρο", 1, "δέντρα", 3), ("δέντρα", 1, "δέντρο", 5),
        ("𝔘x", 1, "𝔙x", 2), ("𝔙x", 1, "𝔘x", 2),
    }


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
