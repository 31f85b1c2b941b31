"""Exact duplicates against reference SQL and hand-made rows."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duckdb_for

from stagewise.llm import exact_dedup as D


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    assert_same(D.exact_duplicates_query(spark, path), duckdb_for(path), D.EXACT_DUPLICATES_SQL)


ROWS = [(5, "a \t b", "x"), (3, "a b", "y"), (3, "a b", "z"), (None, "a b", "n"), (7, None, "e"), (8, "", "f"), (None, "only", "o")]


def test_ties_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, keep string").repartition(5)
    got = D.exact_duplicates(docs, fan_in=2).collect()
    assert len(got) == len(ROWS)
    by_text = {}
    for r in got:
        by_text.setdefault(r.text_sha256, []).append(r)
    assert sorted((len(v), sum(r.kept for r in v), v[0].keep_id, v[0].group_size) for v in by_text.values() if v[0].keep_id) == [(2, 1, 7, 2), (4, 1, 3, 4)]
    kept = D.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "only"), (3, "a b"), (7, "")]


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert D.exact_duplicates(docs).collect() == []
    assert D.drop_exact_duplicates(docs).collect() == []
