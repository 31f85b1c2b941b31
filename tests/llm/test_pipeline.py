"""The whole corpus pipeline on small tables."""

from __future__ import annotations

import os

import corpus_pipeline as P


def test_every_stage(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for k, (name, stage) in enumerate(P.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if k < 4:
            assert docs.dtypes == columns
            now = docs.count()
            assert 0.7 * before < now <= before
            before = now
    assert docs.select("doc_id").distinct().count() == before


def written(spark, docs, labels, folder):
    """The pieces packed from ``docs``, whose rows may hold anything."""
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return P.run(spark, str(folder)).collect()


def test_odd_rows_and_clashing_columns(spark, data_root, tmp_path):
    labels = spark.read.parquet(os.path.join(data_root, "odd", "labels.parquet"))
    large = 1 << 60
    # Texts made up for the test; the other columns have names that the stages use themselves.
    rows = [(None, "a text without an id", 1), (None, None, 2), (large + 1, None, 3), (large + 3, "", 4), (large + 5, "some words about bridges", 5), (large + 7, "some words about bridges", 6)]
    rows += [(large + 9, "word " * 50_000, 7), (large + 11, "x" * 100_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id int").selectExpr("*", "id AS row", "id AS set", "id AS score", "id AS kept", "id AS length", "id AS ids")
    got = written(spark, docs, labels, tmp_path)
    # Null and empty texts are copies of each other, and so are the two about bridges.
    assert {r.doc_id for r in got} >= {large + 1, large + 5, large + 9, large + 11}
    assert not {r.doc_id for r in got} & {large + 3, large + 7}
    assert all(r.length <= 2048 for r in got)


def test_empty_tables(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet").limit(0) for name in ("documents", "labels"))
    assert written(spark, docs, labels, tmp_path) == []
