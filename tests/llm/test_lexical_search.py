"""Ranked search against a direct evaluation of its formula (all texts are made up for the test)."""

from __future__ import annotations

import math
import random

from stagewise.llm.common import run_counts
from stagewise.llm.lexical_search import TERM, search


def direct(docs, items, k=10):
    counts = [(i, run_counts(t or "", TERM)) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    out = []
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(run_counts(text or "", TERM))
    for item, terms in wanted.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // n_terms
            score = 0
            for t in terms & c.keys():
                df = sum(t in other for _, other in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def test_equals_direct_evaluation(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gämma", "7", "δ", "x_y", "the", "The", "of"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "—?!"), (303, docs[0][1]), (303, docs[0][1]), (None, docs[0][1]), (304, "long " * 5000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(6))) for i in range(12)]
    items += [(12, None), (13, "nowhere"), (3, "more words w1"), (None, "the w2")]
    d = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5).selectExpr("*", "1 AS score", "2 AS n")
    q = spark.createDataFrame(items, "item_id bigint, text string")
    got = sorted((tuple(r) for r in search(d, q).collect()), key=repr)
    assert got == direct(docs, items)
    in_passes = sorted((tuple(r) for r in search(d, q, index_bytes=100).collect()), key=repr)
    assert in_passes == got


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    q = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(d.limit(0), q).collect() == []
    assert search(d, q.limit(0)).collect() == []


def test_pieces_of_long_texts_end_between_runs():
    text = "ab cd-EF " * 50 + "x" * 500
    assert run_counts(text, TERM, size=7) == run_counts(text, TERM)
