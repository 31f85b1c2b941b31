"""Token counts of documents in flat token files that have no index.

A file holds 16-bit token ids one after another; a separator id ends each document.
Tasks read blocks of the files and search each block as one array, so one file may be
larger than any task's memory. A prefix scan over the blocks of a file carries the
number of documents and the last separator on to the next block, so that documents
may span any number of blocks.

Files are opened by the tasks themselves: their folder must be mounted on every executor
or be of a kind that Arrow's file systems reach. Defined cases: two separators in a row
enclose an empty document; tokens after the last separator are a document with
``complete`` false; an empty file has no rows; names that begin with a dot or underscore
are no token files; a file with half a token at its end is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.common import saved
from stagewise.workspace import local_path

#: Tokens searched at once.
BLOCK = 1 << 20
#: Blocks that one task reads.
TASK_BLOCKS = 16


def separators(files: DataFrame, separator: int, block: int) -> DataFrame:
    """file, start (a block's first token), ends (tokens up to and with each separator) and size.

    ``files`` has file and length in bytes. Blocks without separators are left out, except for a
    file's last one, which alone has the file's ``size`` in tokens.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, path = (fs.LocalFileSystem(), local_path(file)) if file.startswith("file:") else fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    data = source.read_at(2 * block, 2 * start)
                if len(data) % 2:
                    raise ValueError(f"{file} ends with half a token")
                ends = np.flatnonzero(np.frombuffer(data, "<u2") == separator) + (start + 1)
                size = length // 2 if 2 * (start + block) >= length else None
                if len(ends) or size is not None:
                    row = [[file], [start], pa.array([ends], pa.list_(pa.int64())), pa.array([size], pa.int64())]
                    yield pa.RecordBatch.from_arrays([pa.array(row[0]), pa.array(row[1]), *row[2:]], ["file", "start", "ends", "size"])

    count = F.ceil(F.col("length") / (2 * block))
    tasks = (files.agg(F.sum(count)).first()[0] or 0) // TASK_BLOCKS + 1
    blocks = files.select("file", "length", F.explode(F.transform(F.sequence(F.lit(0), count - 1), lambda k: k * block)).alias("start"))
    return blocks.repartition(tasks).mapInArrow(search, "file string, start long, ends array<long>, size long")


def count_tokens(spark: SparkSession, folder: str, separator: int = 0, block: int = BLOCK, names: str = "*") -> DataFrame:
    """One row per document: file, document (from 0), start, n_tokens (without separator), complete.

    ``names`` is a pattern for the names of the token files in ``folder``.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    files = listed.where("length > 0").select(F.col("path").alias("file"), "length")
    found = saved(separators(files, separator, block), "separators")
    # The scan over a file's blocks sees two numbers of each, never the separators themselves.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("file", "start", F.size("ends").alias("closed"), F.array_max("ends").alias("last")).select(
        "file",
        "start",
        "closed",
        F.coalesce(F.sum("closed").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open"),
    )
    stitched = found.join(carried, ["file", "start"])
    # The end of the file closes its last document, if tokens are left.
    rest = F.filter(F.array("size"), lambda size: size > F.coalesce(F.array_max("ends"), F.col("open")))
    edges = F.concat(F.array("open"), "ends", rest)
    rows = stitched.select("file", "documents", "closed", edges.alias("edges")).select(
        "file", "documents", "closed", "edges", F.posexplode(F.slice("edges", F.lit(2), F.size("edges"))).alias("k", "end")
    )
    start = F.element_at("edges", F.col("k") + 1)
    complete = F.col("k") < F.col("closed")
    return rows.select(
        "file", (F.col("documents") + F.col("k")).alias("document"), start.alias("start"), (F.col("end") - start - complete.cast("int")).alias("n_tokens"), complete.alias("complete")
    )
