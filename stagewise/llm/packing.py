"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. Pieces that fill a sequence stand
alone; all others are packed by a grouping genetic algorithm. An individual is a
set of bins. Crossover takes the well-filled bins of one parent whole, keeps the
other parent's bins that share no document with them, and best-fits the displaced
documents. Documents are spread over islands of bounded size that evolve as
separate tasks. After each epoch nearly full bins are settled, and the remaining
bins of every island's best individual migrate, whole, to fewer new islands.

Documents of equal length are interchangeable, so the search works on lengths and
deals out documents at its end. Defined cases: a null or empty text is its end
mark alone; rows that repeat an id are packed as separate documents; ids, null
ones included, come back as they are.
"""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.bpe import worker_encoder
from stagewise.llm.common import read, saved, text_slices

SEQUENCE = 2048
END = (0).to_bytes(4, "little")
#: Documents that one island evolves at once.
ISLAND = 20_000
#: Free tokens up to which a bin is settled.
SLACK = 4

Bins = list[list[int]]


def cut_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Token pieces of at most ``size`` ids, each document closed by id 0: item, id, piece, start, length, ids_crc32."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for part in text_slices(batches, "text"):
            rows, piece, length, crc = [], [], [], []
            for row, ids in enumerate(encoder.encode(t or "" for t in part.column(1).to_pylist())):
                ids += END
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    one = ids[at : at + 4 * size]
                    rows.append(row)
                    piece.append(k)
                    length.append(len(one) // 4)
                    crc.append(zlib.crc32(one))
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * size), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    narrow = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    pieces = narrow.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")
    return pieces.select(F.monotonically_increasing_id().alias("item"), "*")


def best_fit(lengths: list[int], bins: Bins, size: int) -> Bins:
    """Put each length into the fullest bin that still takes it, else into a new one."""
    spaces: list[list[int]] = [[] for _ in range(size + 1)]
    free = 0
    for k, b in enumerate(bins):
        space = size - sum(b)
        spaces[space].append(k)
        free |= 1 << space
    for length in lengths:
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            k = spaces[space].pop()
            if not spaces[space]:
                free ^= 1 << space
            bins[k].append(length)
            space -= length
        else:
            k, space = len(bins), size - length
            bins.append([length])
        spaces[space].append(k)
        free |= 1 << space
    return bins


def crossover(donor: Bins, other: Bins, size: int, rng: np.random.Generator) -> Bins:
    """Inject the donor's well-filled bins, drop what they duplicate, best-fit the displaced."""
    left = Counter(n for b in other for n in b)
    child = []
    for b in donor:
        if size - sum(b) <= SLACK and rng.random() < 0.9:
            child.append(list(b))
            left.subtract(b)
    for b in other:
        if size - sum(b) <= SLACK and rng.random() < 0.95 and all(left[n] >= k for n, k in Counter(b).items()):
            child.append(list(b))
            left.subtract(b)
    displaced = sorted(left.elements(), reverse=True)
    if rng.random() < 0.5:
        # Another order of similar lengths finds other combinations.
        noisy = np.array(displaced) * rng.uniform(0.8, 1.0, len(displaced))
        displaced = [displaced[i] for i in np.argsort(-noisy)]
    return best_fit(displaced, child, size)


def fitness(bins: Bins, size: int) -> tuple[int, float]:
    """Fewer bins win, then uneven filling, which leaves room in few bins."""
    return -len(bins), sum((sum(b) / size) ** 2 for b in bins)


def evolve(start: list[Bins], size: int, generations: int, rng: np.random.Generator) -> Bins:
    least = math.ceil(sum(map(sum, start[0])) / size)
    ranked = sorted(start, key=lambda b: fitness(b, size), reverse=True)
    for _ in range(generations):
        if len(ranked[0]) == least:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[min(a, b)], ranked[max(a, b)], size, rng)
        ranked = sorted([*ranked, child], key=lambda b: fitness(b, size), reverse=True)[: len(start)]
    return ranked[0]


def pack_island(rows: pd.DataFrame, size: int = SEQUENCE, generations: int = 12) -> pd.DataFrame:
    """Assign ``sequence_id`` (smallest item of the bin) and ``offset`` to one island's rows."""
    rows = rows.sort_values("item", ignore_index=True)
    rng = np.random.default_rng(len(rows))
    lengths = rows["length"].tolist()
    migrated = [g.tolist() for _, g in rows.groupby("sequence_id")["length"]]
    down = sorted(lengths, reverse=True)
    noisy = np.array(down) * rng.uniform(0.7, 1.0, len(down))
    best = evolve([migrated, best_fit(down, [], size), best_fit([down[i] for i in np.argsort(-noisy)], [], size)], size, generations, rng)
    holders: dict[int, list[int]] = {}
    for k, n in enumerate(lengths):
        holders.setdefault(n, []).append(k)
    items = rows["item"].to_numpy()
    sequence, offset, full = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
    for b in best:
        mine = [holders[n].pop() for n in b]
        sequence[mine] = items[mine].min()
        offset[mine] = np.cumsum([0, *b[:-1]])
        full[mine] = size - sum(b) <= SLACK
    return rows.assign(sequence_id=sequence, offset=offset, settled=full)


def packed_table(rows: pa.Table, size: int) -> pa.Table:
    """One island's rows packed. Only numbers that are never null pass through pandas, so ids stay as they are."""
    rows = rows.drop_columns("island").sort_by("item")
    found = pack_island(rows.select(["item", "length", "sequence_id"]).to_pandas(), size)
    for name in ("sequence_id", "offset", "settled"):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(found[name]))
    return rows


def pack(pieces: DataFrame, size: int = SEQUENCE, island: int = ISLAND, epochs: int = 3) -> DataFrame:
    """``pieces`` with the sequence and the offset in it that each piece takes."""
    start = pieces.withColumns({"sequence_id": F.col("item"), "offset": F.lit(0).cast("long"), "settled": F.col("length") == size})
    done, moving = [start.where("settled")], start.where("NOT settled")
    for epoch in range(epochs):
        islands = max(1, math.ceil(moving.count() / island))
        grouped = moving.withColumn("island", F.pmod(F.xxhash64("sequence_id", F.lit(epoch)), F.lit(islands)))
        packed = grouped.groupBy("island").applyInArrow(lambda rows: packed_table(rows, size), start.schema)
        packed = saved(packed, "packing")
        last = epoch == epochs - 1 or islands == 1
        done.append(packed if last else packed.where("settled"))
        moving = packed.where("NOT settled")
        if last:
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("settled")


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """id, piece, start, length, ids_crc32, sequence_id, offset of every piece of every document."""
    pieces = saved(cut_documents(docs, tokenizer, doc_id, text, size), "pieces")
    return pack(pieces, size).drop("item").withColumnRenamed("id", doc_id)


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
