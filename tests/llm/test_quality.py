"""Importance resampling: held-out labels, exact share, odd rows."""

from __future__ import annotations

import random

from stagewise.llm import quality as Q


def test_prefers_target_like_texts(spark):
    rng = random.Random(2)
    good, bad = [f"good{k}" for k in range(50)], [f"bad{k}" for k in range(50)]
    both = [f"both{k}" for k in range(50)]
    rows = [(i, " ".join(rng.choices((good if i % 2 else bad) + both, k=rng.randint(20, 60))), "x") for i in range(600)]
    rows += [(None, None, None), (1000, "", None), (1001, " \n", None), (1, rows[1][1], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = Q.resample(docs, labels, 0.5).collect()
    assert len(got) == 604 and sum(r.kept for r in got) == 302
    held_out = [r for r in got if r.doc_id and 200 <= r.doc_id < 600]
    assert sum(r.kept == bool(r.doc_id % 2) for r in held_out) > 0.95 * len(held_out)
    assert all(r.weight == 0 for r in got if r.doc_id in (None, 1000, 1001))
    assert Q.resample(docs.limit(0), labels).collect() == []
    assert sum(r.kept for r in Q.resample(docs, labels.limit(0), 0.5).collect()) == 302
