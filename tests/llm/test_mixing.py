"""Mixing sources: targets by hand, whole documents, and what a source may give (texts are made up for the test)."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from stagewise.llm import mixing


def direct_targets(sizes, weights, budget, most):
    """Give by weight; whoever is above the limit stops there and the others share the excess."""
    target, full = {}, set()
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * w / free for s, w in weights.items()}
        above = {s for s in target if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("slice_rows", [mixing.SLICE_ROWS, 50])
def test_sources_come_near_their_targets(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rng = random.Random(3)
    rows = []
    for source, count in (("a", 900), ("b", 40), ("é", 300), ("Z", 200), (None, 100)):
        rows += [(len(rows) + i, " \t".join(["w w"] * rng.randrange(0, 30)), source) for i in range(count)]
    rows += [(5000, None, "a"), (5001, "  \n", "b"), (5002, "x " * 300, "é"), (7, "twice the id", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").selectExpr("*", "1 AS size", "2 AS weight")
    weights = mixing.repeating_weights(docs, (5.0, 2.0, 1.0))
    assert {r.source: r.weight for r in weights.collect()} == {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}
    out = mixing.mix_sources(docs, weights)
    got = out.collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert sorted(r.size for r in got) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = direct_targets(sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2}, 1.5 * sum(sizes.values()), 2)
    largest = max(r.size for r in got)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 2 * largest
    again = mixing.mix_sources(docs.repartition(7), weights)
    assert sorted(again.collect(), key=repr) == sorted(got, key=repr)


def test_unweighted_sources_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "c", "y")], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert {(r.doc_id, r.taken) for r in mixing.mix_sources(docs, weights).collect()} == {(1, 4), (2, 0)}
    assert mixing.mix_sources(docs.limit(0), weights).collect() == []
