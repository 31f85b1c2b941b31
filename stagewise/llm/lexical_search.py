"""Ranked lexical search turned round: the items asked for are indexed, the documents stream by.

A set of items (questions, benchmark passages) is small next to a corpus. So each task
gets an inverted index over the items' terms, passes its documents through it and keeps,
for every item, a heap of the best documents it has seen; the heaps are then merged.
No index of the corpus is built, and only the counts of terms that items hold leave a task.

A document's score for an item adds, over the item's terms (each once),
``weight * (10**9 * tf // (1000 * tf + 8 * m))``, where ``weight`` is
``floor(1000 * ln((2N + 2) / (2df + 1)))`` and ``m = 10 + 90 * n * N // L``, for N documents
with terms, L terms in all, n terms in the document, tf of them this one, and df documents
that hold it. It is BM25 with k1 = 0.8 and b = 0.9 in whole numbers, so results don't
depend on the order of additions.

Defined cases: null and empty texts hold no terms and are never found. Rows with the same
document id are documents of their own. Rows with the same item id make one item. Null
document ids rank last among equal scores. Items without a matching document give no rows.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.common import read, run_counts, saved, text_slices

#: Letters and digits of ASCII and everything beyond ASCII.
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Item text that one index covers; more items are searched in several passes over the documents.
INDEX_BYTES = 4 << 20
#: Scores (documents x items) that a task holds at once.
CELLS = 1 << 18
#: Heaps of this many tasks are merged first, so that no task merges those of all.
MERGE = 64


@dataclass
class ItemIndex:
    """Terms of a block of items: ``number`` of each term, and the ``items`` from ``start[t]`` to ``start[t + 1]`` that hold it."""

    ids: pa.Array
    number: dict[str, int]
    start: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, rows: pa.Table) -> ItemIndex:
        ids, texts = rows.column(0).combine_chunks(), rows.column(1).to_pylist()
        place, first, holders = {}, [], defaultdict(set)
        for row, item in enumerate(ids.to_pylist()):
            if item not in place:
                place[item] = len(first)
                first.append(row)
            for term in run_counts(texts[row] or "", TERM):
                holders[term].add(place[item])
        start = np.cumsum([0, *map(len, holders.values())])
        items = np.array([i for held in holders.values() for i in sorted(held)], np.int64)
        return cls(ids.take(pa.array(first, pa.int64())), {t: i for i, t in enumerate(holders)}, start, items)


def item_blocks(items: DataFrame, item_column: str, text_column: str, size: int) -> Iterator[ItemIndex]:
    """Indexes that cover about ``size`` bytes of item text each (one item is never split)."""
    rows = items.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // size + 1
    for block in range(blocks):
        yield ItemIndex.build(rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())


def matched_terms(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """(doc_id, n, terms, tfs) of every document with terms: how many, and which of the index's, how often."""
    shared = docs.sparkSession.sparkContext.broadcast(index.number)
    out = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("tfs", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for piece in text_slices(batches, "text"):
            rows = []
            for doc, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                found = run_counts(text, TERM) if text else None
                if found:
                    held = {number[t]: tf for t, tf in found.items() if t in number}
                    rows.append((doc, found.total(), list(held), list(held.values())))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, tfs array<bigint>")


def best_in_task(index: ItemIndex, weight: np.ndarray, documents: int, terms: int, k: int, schema: pa.Schema):
    """A task's work: stream term counts through the index into one heap of ``k`` documents per item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(index.ids)
        heaps: list[list[tuple[int, float]]] = [[] for _ in range(width)]
        least = np.ones(width, np.int64)  # the score that a document needs to enter a heap
        step = max(1, CELLS // max(1, width))
        holders = np.diff(index.start)
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                docs = part.column(0).to_pylist()
                m = np.array([10 + 90 * n * documents // terms for n in part.column(1).to_pylist()], np.int64)
                row = np.repeat(np.arange(len(docs)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term = part.column(2).flatten().to_numpy(zero_copy_only=False)
                tf = part.column(3).flatten().to_numpy(zero_copy_only=False)
                gain = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                # Every (document, term) meets every item that holds the term.
                times = holders[term]
                inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                item = index.items[np.repeat(index.start[term], times) + inner]
                scores = np.zeros(len(docs) * width, np.int64)
                np.add.at(scores, np.repeat(row * width, times) + item, np.repeat(gain, times))
                scores = scores.reshape(len(docs), width)
                for d, i in np.argwhere(scores >= least).tolist():
                    entry = (int(scores[d, i]), -math.inf if docs[d] is None else -docs[d])
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                    if len(heaps[i]) == k:
                        least[i] = heaps[i][0][0]
        kept = [(i, None if doc == -math.inf else -doc, score) for i, heap in enumerate(heaps) for score, doc in heap]
        items, ids, scores = zip(*kept, strict=True) if kept else ([], [], [])
        columns = [index.ids.take(pa.array(items, pa.int64())), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())]
        yield pa.record_batch(columns, schema=schema)

    return search


def merge_heaps(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each item, with their ``rank``: first among a few tasks' heaps, then over all."""

    def ranked(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = found.withColumn("part", F.floor(F.spark_partition_id() / MERGE))
    return ranked(ranked(near, "item_id", "part"), "item_id")


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """The ``k`` best documents of every item: ``(item_id, rank, doc_id, score)``, equal scores by document id.

    Document ids must be whole numbers. See the module's text for scores and defined cases.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    found = None
    for index in item_blocks(items, item_column, item_text_column, index_bytes):
        counted = saved(matched_terms(texts, index), "matched_terms")
        documents, terms = counted.agg(F.count("*"), F.sum("n")).first()
        weight = np.zeros(len(index.number), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        schema = pa.schema([("item_id", index.ids.type), ("doc_id", pa.int64()), ("score", pa.int64())])
        kind = items.schema[item_column].dataType.simpleString()
        task = best_in_task(index, weight, documents, terms or 1, k, schema)
        best = merge_heaps(counted.mapInArrow(task, f"item_id {kind}, doc_id bigint, score bigint"), k)
        found = best if found is None else found.unionByName(best)
    return found.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
