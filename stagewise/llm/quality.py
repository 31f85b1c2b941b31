"""Choose documents that resemble a target corpus, by importance resampling.

Two generative models of hashed words and word pairs are counted: one over all
documents, one over documents labelled as good. A document's weight is the mean log
ratio of the two over its features, so length alone decides nothing. Gumbel noise
drawn from the document's id is added to the sharpened weight, and the documents
with the highest sums are chosen: a sample without replacement in proportion to the
weights, the same in every run.

The raw model covers every document; the target model a bounded sample of the
labelled ones. Defined cases: texts without words weigh 0; labels other than 1 are
no target; without any target all documents weigh 0 and chance decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from stagewise.llm.common import read, saved, text_slices
from stagewise.llm.shingle_join import MIX, SLICE, mixed, word_hashes

SLOTS = 1 << 16
#: Labelled documents that the target model learns from at most.
TARGET = 20_000
SHARPNESS = 20.0


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word and word pair of the texts, and the text that each belongs to."""
    word, bounds = word_hashes(column)
    owner = np.repeat(np.arange(len(column)), np.diff(bounds))
    pair = mixed(word[:-1] * MIX + word[1:])
    within = owner[:-1] == owner[1:]
    slots = np.concatenate([word, pair[within]]) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.concatenate([owner, owner[:-1][within]])


def slot_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of each slot over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for part in text_slices(batches, "text", SLICE):
            total += np.bincount(features(part.column(0))[0], minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS, np.int64)
    out[counts["slot"]] = counts["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log probability of each slot in the target less that in all texts; slots unseen in the target lean on the latter."""
    if not target.sum():
        return np.zeros(SLOTS)
    share = (raw + 1) / (raw.sum() + SLOTS)
    return np.log((target + 100 * SLOTS ** 0.5 * share) / (target.sum() + 100 * SLOTS ** 0.5)) - np.log(share)


def target_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TARGET) -> DataFrame:
    good = labels.where(F.col(label) == 1).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(good), "doc_id", "left_semi")


def weigh(docs: DataFrame, ratios: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """id and weight (mean log ratio) of every document."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE):
            slot, owner = features(part.column(1))
            total, n = (np.bincount(owner, w, part.num_rows) for w in (ratios[slot], None))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total / np.maximum(n, 1))], ["id", "weight"])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, weight double")


def choose(weighed: DataFrame, share: float, sharpness: float = SHARPNESS, seed: int = 1) -> DataFrame:
    """``weighed`` with key and kept: exactly the rounded-up ``share`` of rows with the highest keys."""
    chance = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = saved(weighed.withColumn("key", sharpness * F.col("weight") - F.log(-F.log(chance))).withColumn("level", F.floor(64 * F.col("key"))), "keys")
    levels = sorted(keyed.groupBy("level").count().collect(), reverse=True)
    left, cut = math.ceil(share * sum(r["count"] for r in levels)), None
    for r in levels:
        cut = r.level
        if left <= r["count"]:
            break
        left -= r["count"]
    # Only the level on the border is ranked; the levels above it are kept whole.
    rank = F.row_number().over(Window.partitionBy("level").orderBy(F.desc("key"), "id"))
    border = keyed.where(F.col("level") == F.lit(cut)).withColumn("kept", rank <= left)
    rest = keyed.where(F.col("level") != F.lit(cut)).withColumn("kept", F.col("level") > F.lit(cut))
    return rest.unionByName(border).drop("level")


def resample(docs: DataFrame, labels: DataFrame, share: float = 0.8) -> DataFrame:
    """doc_id, weight, key, kept of every document."""
    ratios = log_ratios(slot_counts(target_documents(docs, labels)), slot_counts(docs))
    return choose(weigh(docs, ratios), share).withColumnRenamed("id", "doc_id")


def quality_query(spark: SparkSession, folder: str) -> DataFrame:
    return resample(read(spark, folder, "documents"), read(spark, folder, "labels"))
