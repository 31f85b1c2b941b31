"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from stagewise.workspace import fresh_path

#: Bytes of text that vectorised task code looks at together.
SLICE_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the session's shared folder and read it back.

    Later steps read the files, so a lost executor never repeats the work above.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``size`` bytes of text, so memory stays bounded.

    A text longer than ``size`` makes a piece of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        sizes = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets (one more than rows) of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_counts(text: str, runs: re.Pattern[str], size: int = SLICE_BYTES) -> Counter[str]:
    """How often each match of ``runs`` occurs in ``text``, of which only A-Z is lower-cased.

    ``runs`` must match maximal runs of one class of characters. The text is searched
    in pieces that end between runs, so a huge text never becomes one huge list.
    """
    text = text.encode().lower().decode()  # on bytes, lower() changes A-Z alone
    found: Counter[str] = Counter()
    at = 0
    while at < len(text):
        end = at + size
        inside = runs.match(text, end) if end < len(text) else None
        end = inside.end() if inside else end
        found.update(runs.findall(text, at, end))
        at = end
    return found
