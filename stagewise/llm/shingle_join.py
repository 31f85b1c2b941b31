"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. All sets share one order of shingles, rare ones first. Similar sets then
share a shingle early in that order, so only a short prefix of each set is indexed.
A rare shingle is a signature by itself. Frequent ones fall into classes, and two
of one class make a signature together; the prefix grows by as much as keeps the
guarantee that linked sets share a signature.

Large groups never turn into all their pairs. Equal sets become one. In each
signature's bucket every set is compared with the one that was edited least, which
joins nearly all copies. Only sets that are still apart are then compared with the
rest of their buckets. No link between different texts is lost.

Frequencies come from a sketch of fixed size over all documents. It decides the
order and hence the speed, never the result. Defined cases: documents without words,
null texts included, and rows without an id link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved, string_bytes, text_slices
from stagewise.llm.components import components

SLOTS = 1 << 20
#: Occurrences beyond the average of a sketch slot from which a shingle is frequent.
FREQUENT = 500
#: Bytes of text hashed together.
SLICE = 1 << 20

BASE, MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
LETTERS[65:91] = LETTERS[97:123]
SEPARATOR = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words, and where each text's words begin and end among them."""
    data, offsets = string_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    inside = ~SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # Sums of letter times power of position give every word's hash in one pass.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * inside * powers(BASE, len(data)))])
    word = mixed((sums[end] - sums[begin]) * powers(pow(BASE, -1, 1 << 64), len(data))[begin])
    return word, np.searchsorted(begin, offsets)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``words`` lower-cased words."""
    word, bounds = word_hashes(column)
    joined = word[: max(0, len(word) - words + 1)].copy()
    for k in range(1, words):
        joined = mixed(joined * MIX + word[k : k + len(joined)])
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(joined[a : b - words + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for k in range(a, b):
                whole = mixed(whole * MIX + word[k])
            out.append(whole)
    return out


def frequencies(docs: DataFrame, text: str, words: int, blocks: int = 64) -> np.ndarray:
    """How many documents hold shingles of each sketch slot."""
    width = SLOTS // blocks

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for part in text_slices(batches, "text", SLICE):
            sets = shingle_sets(part.column(0), words)
            total += np.bincount((np.concatenate(sets) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(range(blocks)), pa.array([total[k * width : (k + 1) * width].tobytes() for k in range(blocks)])], ["block", "counts"])

    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for part in block.column("counts"):
            total += np.frombuffer(part.as_py(), np.int64)
        return pa.table({"block": block.column("block")[:1], "counts": [total.tobytes()]})

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "block long, counts binary")
    rows = parts.groupBy("block").applyInArrow(add, "block long, counts binary").collect()
    out = np.zeros(SLOTS, np.int64)
    for r in rows:
        out[r.block * width : (r.block + 1) * width] = np.frombuffer(r.counts, np.int64)
    return out


def signatures(shingles: np.ndarray, counts: np.ndarray, frequent: float, percent: int) -> list[np.ndarray]:
    """Signature, place of its first shingle and most shingles that a partner can share, as arrays."""
    n = len(shingles)
    missing = n - -(-percent * n // 100)
    count = counts[(shingles % np.uint64(SLOTS)).astype(np.int64)]
    order = np.argsort(count, kind="stable")
    ordered, often = shingles[order], count[order] > frequent
    rare = int(np.searchsorted(often, True))
    if not n or rare > missing:
        place = np.arange(min(n, missing + 1))
        return [ordered[: len(place)], place, n - place]
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    single = 0
    band = n.bit_length()
    # The smaller set of a pair decides the number of classes; it may lie one band lower.
    for b in {band, band - (-(-percent * n // 100) < 1 << (band - 1))}:
        classes = max(1, (1 << b >> 1) * (100 - percent) // 400)
        group = (ordered[rare:] % np.uint64(classes * 2 + 1) % np.uint64(classes)).astype(np.int64)
        again = np.ones(len(group), bool)
        again[np.unique(group, return_index=True)[1]] = False
        length = int(np.searchsorted(rare + np.cumsum(again), missing + 1)) + 1
        single = rare
        by = np.argsort(group[:length], kind="stable")
        for members in np.split(by, np.flatnonzero(np.diff(group[:length][by])) + 1):
            i, j = np.triu_indices(len(members), 1)
            i, j = members[i] + rare, members[j] + rare
            pair = mixed(mixed(ordered[i]) + ordered[j] * MIX + np.uint64(b))
            # Sets that also share a rare shingle meet in its bucket, so none counts as shared here.
            found.append((pair, i, np.full(len(i), n - rare)))
    place = np.arange(single)
    found.append((ordered[:single], place, n - place))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def indexed_sets(docs: DataFrame, counts: Broadcast, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """id, row (hash of the text), n (set size), set (hash of the set, null when empty) and its signatures."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        frequent = table.mean() + FREQUENT
        for part in text_slices(batches, "text", SLICE):
            sets = shingle_sets(part.column(1), words)
            made = [signatures(s, table, frequent, percent) for s in sets]
            ends = pa.array(np.cumsum([0, *(len(m[0]) for m in made)]), pa.int32())
            flat = [np.concatenate([m[k] for m in made]) for k in range(3)]
            lists = [pa.ListArray.from_arrays(ends, pa.array(flat[0].view(np.int64)))]
            lists += [pa.ListArray.from_arrays(ends, pa.array(flat[k].astype(np.int32))) for k in (1, 2)]
            whole = pa.array([set_hash(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(map(len, sets), pa.int64()), whole, *lists], ["id", "row", "n", "set", "signature", "place", "reach"]
            )

    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("row"))
    return narrow.mapInArrow(run, f"id {kind}, row long, n long, set long, signature array<long>, place array<int>, reach array<int>")


def set_hash(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, by their whole sets."""
    asked = pairs.select("a").union(pairs.select("b")).distinct().toDF("set")
    holders = sets.join(asked, "set").groupBy("set").agg(F.min("id").alias("id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE):
            found = shingle_sets(part.column(1), words)
            # Rows that repeat an id may hold another text.
            keep = [k for k, (s, want) in enumerate(zip(found, part.column(0).to_pylist(), strict=True)) if set_hash(s) == want]
            shingles = pa.array([found[k].view(np.int64) for k in keep], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(keep, pa.int64())), shingles], ["set", "shingles"])

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(holders, "id").select("set", "text")
    whole = saved(texts.mapInArrow(run, "set long, shingles array<long>").dropDuplicates(["set"]), "shingles")
    both = pairs.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return shared.where(100 * F.col("n") >= percent * (F.col("total") - F.col("n"))).select("a", "b")


def linked_sets(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """(node, component) over the hashes of sets that link with another set."""
    entries = sets.where("set IS NOT NULL AND id IS NOT NULL").select("set", "n", F.inline(F.arrays_zip("signature", "place", "reach")))
    # The smaller set of a similar pair can share enough even with a set of its own size. Texts
    # that have only a template in common can't, so they are never paired with each other.
    able = 100 * F.col("reach").cast("long") >= percent * (2 * F.col("n") - F.col("reach"))
    least_edited = F.col("place").cast("long") * (1 << 32) + F.pmod("set", F.lit(1 << 32))
    shared = entries.groupBy("signature").agg(F.min("set").alias("low"), F.max("set").alias("high"), F.bool_or(able).alias("any_able"), *(F.min_by(c, least_edited).alias(f"hub_{c}") for c in ("set", "n", "reach")))
    shared = shared.where("low < high AND any_able").drop("low", "high", "any_able").withColumnRenamed("hub_set", "hub")
    buckets = saved(entries.join(shared, "signature").dropDuplicates(["signature", "set"]), "buckets")

    def similar(n: str, reach: str) -> F.Column:
        most = F.least("reach", reach)
        return (100 * F.least("n", n) >= percent * F.greatest("n", n)) & (100 * most >= percent * (F.col("n") + F.col(n) - most))

    def check(pairs: DataFrame) -> DataFrame:
        return saved(verified(saved(pairs.distinct(), "pairs"), sets, docs, doc_id, text, words, percent), "similar")

    to_hub = check(buckets.where(F.col("set") != F.col("hub")).where(similar("hub_n", "hub_reach")).select(F.col("set").alias("a"), F.col("hub").alias("b")))
    near = components(to_hub)
    placed = buckets.join(near.toDF("set", "of_set"), "set", "left").join(near.toDF("hub", "of_hub"), "hub", "left")
    placed = saved(placed.select("signature", "set", "n", "reach", F.coalesce("of_set", "set").alias("part"), F.coalesce("of_hub", "hub").alias("main")), "placed")
    # Of two sets in different parts, one at least is outside the part of the hub.
    apart = placed.where("part <> main")
    others = [F.col(c).alias(f"other_{c}") for c in ("n", "reach", "part")]
    others = ["signature", F.col("set").alias("other"), *others]
    met = apart.where(able).join(placed.select(*others), "signature").unionByName(apart.where(~able).join(placed.where(able).select(*others), "signature"))
    left = met.where(F.col("part") != F.col("other_part")).where(similar("other_n", "other_reach"))
    rest = check(left.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")))
    return components(to_hub.union(rest))


def grouped_rows(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """One row per input row: id, row (hash of the text), n (set size) and first (smallest id and its row reachable by links)."""
    if not 50 < percent <= 100:
        raise ValueError("percent must lie above 50 and up to 100")
    counts = docs.sparkSession.sparkContext.broadcast(frequencies(docs, text, words))
    sets = saved(indexed_sets(docs, counts, doc_id, text, words, percent), "sets")
    parts = linked_sets(docs, sets, doc_id, text, words, percent)
    rows = sets.select("id", "row", "n", "set").join(parts.withColumnRenamed("node", "set"), "set", "left")
    rows = rows.select("id", "row", "n", F.coalesce("component", "set").alias("part"))
    first = rows.where("part IS NOT NULL AND id IS NOT NULL").groupBy("part").agg(F.min(F.struct("id", "row")).alias("first"))
    return rows.join(first, "part", "left").select("id", "row", "n", "first")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: id, n_shingles, component_id (smallest id reachable by links)."""
    return grouped_rows(docs, doc_id, text, words, percent).select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("first.id", "id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked rows: that of the smallest id, and among rows of that id any one text."""
    rows = grouped_rows(docs, doc_id, text, words, percent).where("id IS NOT NULL AND first IS NOT NULL")
    rows = saved(rows.groupBy("id", "row").agg(F.first("first").alias("first"), F.count("*").alias("n")).where("n > 1 OR first <> struct(id, row)"), "copies")
    # An id may stand on several texts, so a row is known by both.
    marks = rows.select(F.col("id").alias("__id"), F.col("row").alias("__row"), (F.col("first") == F.struct("id", "row")).alias("__tied"))
    same = (F.col(doc_id) == F.col("__id")) & (F.xxhash64(text) == F.col("__row"))
    kept = docs.join(marks, same, "left_anti")
    tied = marks.where("__tied")
    if tied.isEmpty():
        return kept
    # Rows that share id and text are told apart only where there are any.
    once = docs.join(tied, same).dropDuplicates(["__id", "__row"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return kept.unionByName(once)


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read(spark, folder, "documents"), words=3, percent=90)
