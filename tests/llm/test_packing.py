"""Sequence packing: library ids, whole documents, gapless sequences, tight packing."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from stagewise.llm import packing as P


def check_layout(rows: pd.DataFrame, size: int) -> None:
    assert (rows["length"] <= size).all() and (rows["length"] > 0).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= size


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = P.packing_query(spark, path).toPandas()
    check_layout(rows, 2048)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for r in spark.read.parquet(f"{path}/documents.parquet").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        want += [(r.doc_id, k // 2048, k, len(c := ids[k : k + 2048]), zlib.crc32(np.array(c, "<u4").tobytes())) for k in range(0, len(ids), 2048)]
    assert sorted(want) == sorted(rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None))
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 2048) + 1


def test_several_islands_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    pieces = spark.createDataFrame([(i, None if i % 50 == 0 else i % 7, int(n)) for i, n in enumerate(rng.integers(1, 101, 3000))], "item long, id long, length long")
    rows = P.pack(pieces, 100, island=500).toPandas()
    assert len(rows) == 3000
    check_layout(rows, 100)
    assert rows["sequence_id"].nunique() <= 1.03 * rows["length"].sum() / 100
    assert P.pack(pieces.limit(0), 100).count() == 0


def test_large_ids_beside_null_ones(spark):
    ids = [1152921504606846977, 1152921504606846979, None]
    docs = spark.createDataFrame([(i, "a b c") for i in ids], "doc_id long, text string")
    rows = P.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert {r.doc_id for r in rows} == set(ids)


def test_crossover_keeps_every_length():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 60, 500).tolist()
    a, b = P.best_fit(sorted(lengths, reverse=True), [], 100), P.best_fit(lengths, [], 100)
    child = P.crossover(a, b, 100, rng)
    assert sorted(n for c in child for n in c) == sorted(lengths)
    assert max(map(sum, child)) <= 100
