"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Vectors of one label belong to the cell of their closest centre. A vector close to
a border also visits every cell that may hold a vector within the threshold of it,
so comparing each vector with all members of its own cell finds every link. Cells
larger than a block are compared block by block in separate tasks. Tasks return
counts and ties that hold their links together, never the links themselves.

Equal vectors are compared once. The centres are fitted on a bounded sample; they
decide the speed, not the result. Defined cases: a vector that is null, empty, zero
or holds null or non-finite components, or whose label is null, links with nothing;
vectors of different dimension never link; rows without an id have no component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved
from stagewise.llm.components import components

#: Vectors from which the centres are fitted at most.
SAMPLE = 20_000
#: Vectors of a cell, and vectors that one task compares with as many others.
CELL, BLOCK = 2_000, 2_048


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one dimension as rows of length 1, in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # The largest component goes first, so that extreme vectors neither overflow nor vanish.
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    centres = x[np.random.default_rng(seed).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        size = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def distinct_vectors(vectors: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """One row per label and usable vector: node, label, size, vector, weight (rows that hold it)."""
    rows = vectors.select(F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = rows.where(F.col("label").isNotNull() & usable).groupBy("label", "vector").agg(F.count("*").alias("weight"))
    return rows.select(node_of("label", "vector").alias("node"), "label", F.size("vector").alias("size"), "vector", "weight")


def node_of(label: str, vector: str) -> F.Column:
    return F.xxhash64(label, vector)


def in_cells(nodes: DataFrame, centres: np.ndarray, least: float) -> DataFrame:
    """``nodes`` with cell and home; a vector appears in each cell where it may have a neighbour."""
    reach = math.sqrt(2 - 2 * least) + 1e-9
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) if len(centres) else np.zeros((0, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy()
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                part = batch.take(pa.array(rows))
                if len(centres) and n == centres.shape[1]:
                    near = unit_rows(part.column(3)) @ centres.T
                    own = near.argmax(1)
                    row, cell = np.nonzero(near - near.max(1, keepdims=True) >= -reach * apart[own])
                    home = cell == own[row]
                else:
                    row, cell, home = np.arange(len(rows)), np.full(len(rows), -1), np.ones(len(rows), bool)
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(home)], [*part.schema.names, "cell", "home"])

    return nodes.mapInArrow(run, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema), "cell int, home boolean"]))


def compare(table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of one block pair, the weight that each asking vector links with, and what ties them."""
    asks = np.asarray(table.column("asks"))
    node, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
    x = unit_rows(table.column("vector").combine_chunks())
    ask, member = np.flatnonzero(asks), np.flatnonzero(~asks)
    ids, place = np.unique(node, return_inverse=True)
    tie, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for k in range(0, len(ask), 256):
        some = ask[k : k + 256]
        close = x[some] @ x[member].T >= least
        linked[place[some]] += close @ weight[member]
        for row, hits in zip(some.tolist(), close, strict=True):
            ties = np.unique(np.append(tie[place[member[hits]]], tie[place[row]]))
            if len(ties) > 1:
                tie[np.isin(tie, ties)] = ties[0]
    told = (linked > 0) | (tie != np.arange(len(ids)))
    return ids[told], linked[told], ids[tie[told]]


def links(nodes: DataFrame, centres: np.ndarray, least: float, block: int = BLOCK) -> DataFrame:
    """(node, linked, tie): partial weights and ties of every task."""
    placed = saved(in_cells(nodes, centres, least), "cells")
    keys = ["label", "size", "cell"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod("node", "blocks").cast("int")
    each = placed.join(blocks, keys).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = [*keys, "node", "vector", "weight"]
    asking = each.where("home").select(*columns, own.alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"))
    members = each.select(*columns, F.col("other").alias("i"), own.alias("j"), F.lit(False).alias("asks"))

    def run(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("node", "linked", "tie"), compare(table, least), strict=True)))

    found = asking.union(members).groupBy(*keys, "i", "j").applyInArrow(run, "node long, linked long, tie long")
    return saved(found, "ties")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """One row per input row: id, n_links, component_id (smallest id reachable by links), kept."""
    nodes = saved(distinct_vectors(vectors, vec_id, vector, label), "vectors")
    total = nodes.count()
    share = int(1_000_000 * min(1.0, SAMPLE / max(1, total)))
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share).select("size", "vector").toArrow()
    centres = np.zeros((0, 0))
    if len(sample):
        size = sample.column("size").to_numpy()
        usual = np.bincount(size).argmax()
        centres = spherical_kmeans(unit_rows(sample.column("vector").combine_chunks().filter(pa.array(size == usual))), math.ceil(total / CELL))
    found = links(nodes, centres, least)
    counts = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    parts = components(found.select(F.col("node").alias("a"), F.col("tie").alias("b")))
    rows = vectors.select(F.col(vec_id).alias("id"), F.when(F.col(label).isNotNull(), node_of(label, vector)).alias("node"))
    # Only nodes that were compared count; an unusable vector finds no partner here.
    rows = rows.join(counts, "node", "left").join(parts, "node", "left").select("id", "linked", F.when(F.col("linked").isNotNull(), F.coalesce("component", "node")).alias("part"))
    first = rows.where("part IS NOT NULL").groupBy("part").agg(F.min("id").alias("first"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    return rows.join(first, "part", "left").select(
        F.col("id").alias(vec_id), F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    return near_vectors(read(spark, folder, "embeddings"))
