"""The similarity join against brute force."""

from __future__ import annotations

import os
import random
import re

import pytest

from stagewise.llm import shingle_join as J

UPPER = {c: c + 32 for c in range(65, 91)}


def brute(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    for k, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(k)
    for k, s in enumerate(sets):
        for j in {j for x in s for j in holders[x] if j < k}:
            n = len(s & sets[j])
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                parent[root(k)] = root(j)
    first = {}
    for k, (i, _) in enumerate(rows):
        first[root(k)] = min(i, first.get(root(k), i))
    return sorted((i, len(sets[k]), first[root(k)]) for k, (i, _) in enumerate(rows))


def copies(seed, n=400):
    """Texts with many edited copies and a passage that all share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    bases = [[word() for _ in range(rng.choice([1, 2, 3, 9, 12, 40, 150]))] for _ in range(25)]
    passage = [word() for _ in range(60)]
    rows = []
    for i in range(n):
        w = list(rng.choice(bases if rng.random() < 0.7 else bases[:2]))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            w[rng.randrange(len(w))] = word()
        rows.append((i * 3, " ".join(w + passage if rng.random() < 0.2 else w)))
    return rows


@pytest.mark.parametrize(("frequent", "words", "percent"), [(500, 3, 90), (3, 3, 90), (-1, 3, 80), (10, 1, 60)])
def test_same_as_brute_force(spark, monkeypatch, frequent, words, percent):
    monkeypatch.setattr(J, "FREQUENT", frequent)
    rows = copies(frequent + percent)
    counts = J.frequencies(spark.createDataFrame(rows, "doc_id long, text string"), "text", words)
    # Executors import the module afresh, so the signatures themselves are tested here.
    import pyarrow as pa

    sets = J.shingle_sets(pa.array([t for _, t in rows]), words)
    made = [set(J.signatures(s, counts, frequent, percent)[0].tolist()) for s in sets]
    for k, s in enumerate(sets):
        for j in range(k):
            n = len(set(s.tolist()) & set(sets[j].tolist()))
            if 100 * n >= percent * (len(s) + len(sets[j]) - n) and len(s) > 1 and n < max(len(s), len(sets[j])):
                assert made[k] & made[j]
    got = J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(6), words=words, percent=percent)
    assert sorted(map(tuple, got.collect())) == brute(rows, words, percent)


def test_texts_of_one_template(spark):
    rng = random.Random(4)
    template = [f"t{k}" for k in range(90)]
    rows = []
    for i in range(700):  # enough that the template's shingles are frequent
        own = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([4, 9, 12, 15, 30]))]
        rows.append((i, " ".join(template[: rng.choice([90, 90, 80])] + own)))
    rows += [(700 + i, f"{text} end") for i, text in rows[:40]]
    want = brute(rows, 5, 80)
    assert 1 < len({c for _, _, c in want}) < len(rows)
    assert sorted(map(tuple, J.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    assert sorted(map(tuple, J.near_duplicates_query(spark, path).collect())) == brute(rows, 3, 90)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(5, text, "x"), (2, text + " end", "y"), (None, text, "z"), (7, None, "a"), (8, "", "b"), (9, " \t", None), (2, "other words", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = {(r.doc_id, r.n_shingles): r.component_id for r in J.near_duplicates(docs).collect()}
    assert got == {(5, 56): 2, (2, 57): 2, (None, 56): None, (7, 0): 7, (8, 0): 8, (9, 0): 9, (2, 1): 2}
    assert J.drop_near_duplicates(docs).count() == 6
    assert J.near_duplicates(docs.limit(0)).collect() == []


def test_rows_that_share_an_id(spark):
    text, other = " ".join(map(str, range(60))), " ".join(map(str, range(100, 160)))
    rows = [(1, text), (5, text + " end"), (5, "a clean text"), (7, other), (7, other + " end"), (8, "stored twice"), (8, "stored twice"), (None, text)]
    left = J.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:7]) for r in left) == [(0, text[:7]), (1, text[:7]), (5, "a clean"), (7, other[:7]), (8, "stored ")]
