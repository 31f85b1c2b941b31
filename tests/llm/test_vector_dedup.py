"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stagewise.llm import vector_dedup as V


def brute(rows, least=0.98):
    good = [k for k, (_, v, g) in enumerate(rows) if g is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {k: set() for k in range(len(rows))}
    for g, n in {(rows[k][2], len(rows[k][1])) for k in good}:
        mine = [k for k in good if (rows[k][2], len(rows[k][1])) == (g, n)]
        x = np.array([rows[k][1] for k in mine], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= least), strict=True):
            if a != b:
                links[mine[a]].add(mine[b])
    out, seen = [], {}
    for k in sorted(links, key=lambda k: rows[k][0]):
        todo = [k]
        while todo:
            x = todo.pop()
            if x not in seen:
                seen[x] = rows[k][0]
                todo += links[x]
    for k, (i, _, _) in enumerate(rows):
        out.append((i, len(links[k]), seen[k], seen[k] == i))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, monkeypatch, folder):
    monkeypatch.setattr(V, "CELL", 60)
    path = os.path.join(data_root, folder)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    assert sorted(map(tuple, V.near_vectors_query(spark, path).collect())) == brute(rows)


def test_blocks_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.08).tolist(), i % 2) for i in range(500)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 8, 1), (903, [float("nan")] * 8, 1), (904, [None] * 8, 1), (905, rows[0][1], None), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, rows[0][1], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, V.near_vectors(frame).collect())) == brute(rows)
    nodes = V.distinct_vectors(frame, "vec_id", "embedding", "label")
    one = V.links(nodes, np.zeros((0, 0)), 0.98).groupBy("node").sum("linked")
    many = V.links(nodes, base / np.linalg.norm(base, axis=1, keepdims=True), 0.98, block=20).groupBy("node").sum("linked")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert V.near_vectors(frame.limit(0)).collect() == []
