"""Separator scans over small blocks against a plain loop."""

from __future__ import annotations

import numpy as np
import pytest

from stagewise.llm.token_counts import count_tokens


def plain(ids, name):
    out, start = [], 0
    for k, x in enumerate(ids):
        if x == 0:
            out.append((name, len(out), start, k - start, True))
            start = k + 1
    return out + ([(name, len(out), start, len(ids) - start, False)] if start < len(ids) else [])


def test_documents_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(1)
    want = []
    for k in range(6):
        ids = rng.integers(0, [2, 5, 30, 400, 9, 9][k], 203 if k else 200).astype("<u2")
        if k == 4:
            ids[:] = 7
        if k == 5:
            ids = ids[:0]
        (tmp_path / f"part-{k}").write_bytes(ids.tobytes())
        want += plain(ids.tolist(), k)
    for block in (1, 7, 1000):
        rows = count_tokens(spark, str(tmp_path), block=block).collect()
        assert sorted((int(r.file[-1]), *r[1:]) for r in rows) == sorted(want)


def test_any_name_and_no_whole_files(spark, tmp_path):
    ids = np.array([5, 0, 7, 7, 256, 0, 1], "<u2")
    for name in ("train.bin", "part-0", "_SUCCESS"):
        (tmp_path / name).write_bytes(ids.tobytes())
    limit = spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    # Stands for a file that is too large to be one value.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "4")
    try:
        every = count_tokens(spark, str(tmp_path)).collect()
        some = count_tokens(spark, str(tmp_path), names="*.bin").collect()
    finally:
        spark.conf.set("spark.sql.sources.binaryFile.maxLength", limit)
    assert sorted((r.file.rsplit("/")[-1], *r[1:]) for r in every) == sorted(plain(ids.tolist(), "part-0") + plain(ids.tolist(), "train.bin"))
    assert sorted((r.file.rsplit("/")[-1], *r[1:]) for r in some) == plain(ids.tolist(), "train.bin")


def test_file_of_many_splits(spark, tmp_path):
    ids = np.ones(40_000_000, "<u2")
    ids[999_999::1_000_000] = 0
    (tmp_path / "a b%20c.bin").write_bytes(ids.tobytes())
    rows = count_tokens(spark, str(tmp_path)).collect()
    assert sorted((r.document, r.start, r.n_tokens, r.complete) for r in rows) == [(k, k * 1_000_000, 999_999, True) for k in range(40)]


def test_files_beyond_two_gigabytes(spark, tmp_path):
    path = tmp_path / "huge.bin"
    ends = [5, 600_000_000, 1_200_000_000]
    with path.open("wb") as f:  # a sparse file: only the written blocks take space
        f.truncate(2_400_000_002)
        for end in ends:
            f.seek(2 * end)
            f.write(b"\7\0")
    rows = count_tokens(spark, str(tmp_path), separator=7).collect()
    assert sorted((r.document, r.start, r.n_tokens, r.complete) for r in rows) == [(0, 0, 5, True), (1, 6, 599_999_994, True), (2, 600_000_001, 599_999_999, True)]


def test_no_files_and_half_tokens(spark, tmp_path):
    (tmp_path / "empty").write_bytes(b"")
    assert count_tokens(spark, str(tmp_path)).collect() == []
    (tmp_path / "odd").write_bytes(b"\1\0\0\0\5")
    for block in (1, 2, 1000):
        with pytest.raises(Exception, match="half a token"):
            count_tokens(spark, str(tmp_path), block=block).collect()
