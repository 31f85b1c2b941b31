"""Streaming staging and profiles: restart without loss or repeats."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from stagewise.streaming.staging import profile_stream, read_profile, stage_stream


def _split(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    # the last part repeats the first rows of the table, as a sheet loaded twice
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    chunks.append(table.slice(0, min(20, n)))
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part{i}.parquet")
        pq.write_table(c, p)
        paths.append(p)
    return paths


def test_report_covers_every_trigger_and_folders_do_not_grow_with_load_ids(spark, scratch):
    src = os.path.join(scratch, "many_src")
    os.makedirs(src)
    # Made-up staged rows: a file for each of 105 loads, the last five as the first five.
    for i in range(105):
        table = pa.table({"LOAD_ID": [f"L{i % 100}"] * 2, "TC_ID": ["A", "A"], "STAGED_AT": pa.array([0, 0], pa.timestamp("us"))})
        pq.write_table(table, os.path.join(src, f"f{i:03}.parquet"))
    base = os.path.join(scratch, "many")
    staged = stage_stream(spark, src, f"{base}/out", f"{base}/ckpt", trigger_bytes=1)
    assert len(staged.dropped_per_trigger) >= 105 and sum(staged.dropped_per_trigger) == 110
    profile_stream(spark, src, f"{base}/s", f"{base}/p", f"{base}/c")
    assert {(r.row_count, r.distinct_items) for r in read_profile(spark, f"{base}/p").collect()} == {(2, 1), (4, 1)}
    assert len(os.listdir(f"{base}/s/batch=0")) <= 2 * 64 + 2
