"""Toxic texts, scored by a support vector machine on gapped character subsequences.

The kernel compares two words by the character triples they share, allowing up
to ``MAX_SPAN`` characters between first and last, each skipped character costing
a factor ``DECAY``. A disguised or inflected insult (``st.upid``, ``stuupid``,
``stupidest``) so stays close to the plain one. Punctuation inside a word is
skipped and word ends count as a character. White space between one-letter words is
skipped too, so ``s t u p i d`` is one word.

Training reads a bounded sample of labelled texts in one task. A label belongs
to a whole text, while an insult sits in one of its sentences, so training
alternates: the machine is fitted, then each toxic text names the words that now
score highest as its insults. The kernel is approximated by its Nyström features
on landmark words; as those are linear in the triples, the fitted machine folds
into one table of weights, which scoring looks up for every word of every text.

Defined cases: null and empty texts get the lowest score; labels other than 0
and 1 and labels of unknown documents are ignored; without toxic or without
clean examples every text scores 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.common import read, string_bytes, text_slices

DIM = 1 << 15
DECAY = 0.6
MAX_SPAN = 4
#: Distances from the first to the second and from the second to the third character.
GAPS = [(a, b) for a in range(1, MAX_SPAN) for b in range(1, MAX_SPAN) if a + b <= MAX_SPAN]
#: Labelled texts of each class that training reads at most.
TRAINING_TEXTS = 3000
#: Bytes of text that a model learns from.
TRAINING_BYTES = 32 << 20

#: White space between two one-letter words.
SPACED = re.compile(r"(?<!\S)(\S)\s+(?=\S(?!\S))")

SPACE = 1
LOWEST = -3.0
RIDGE = 1e-4


def _codes() -> np.ndarray:
    """Byte to character code: 0 is skipped, SPACE ends a word."""
    codes = np.zeros(256, np.uint8)
    codes[[9, 10, 11, 12, 13, 32]] = SPACE
    for low, high in ((48, 57), (97, 122), (128, 255)):
        codes[low : high + 1] = np.arange(low, high + 1)
    return codes


CODES = _codes()


def lower_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return string_bytes(pc.utf8_lower(column))


@dataclass
class Words:
    """Words of many texts as one stream of codes, each word between two SPACE codes."""

    stream: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    rows = len(offsets) - 1
    at = np.repeat(np.arange(1, rows + 1), np.diff(offsets)) + np.arange(len(data))
    codes = np.zeros(len(data) + rows + 1, np.uint8)
    codes[at] = CODES[data]
    ends = offsets + np.arange(rows + 1)
    codes[ends] = SPACE
    kept = np.flatnonzero(codes)
    stream = codes[kept]
    single = np.ones(len(stream), bool)
    single[1:] = (stream[1:] != SPACE) | (stream[:-1] != SPACE)
    stream, kept = stream[single], kept[single]
    spaces = np.flatnonzero(stream == SPACE)
    # Letters begin with any byte but a continuation byte of UTF-8.
    letters = np.diff(np.cumsum((stream & 0xC0) != 0x80)[spaces]) - 1
    between = spaces[1:-1][(letters[:-1] == 1) & (letters[1:] == 1)]
    # Words of different texts stay apart.
    between = between[np.searchsorted(ends, kept[between - 1]) == np.searchsorted(ends, kept[between + 1])]
    if len(between):
        stream, kept = np.delete(stream, between), np.delete(kept, between)
        spaces = np.flatnonzero(stream == SPACE)
    text = np.searchsorted(ends, kept[spaces[:-1] + 1], side="right") - 1
    return Words(stream, spaces[:-1] + 1, np.diff(spaces) - 1, text)


def triples(stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: feature of the triple starting at each position, validity, weight."""
    space = stream == SPACE
    wide = stream.astype(np.uint32)
    first, second, third = (wide * np.uint32(m) for m in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))
    for a, b in GAPS:
        n = len(stream) - a - b
        if n <= 0:
            continue
        inside = space[1 : n + 1].copy()
        for k in range(2, a + b):
            inside |= space[k : n + k]
        mixed = first[:n] ^ (second[a : n + a] >> np.uint32(3)) ^ (third[a + b : n + a + b] >> np.uint32(7))
        yield (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17), ~inside, DECAY ** (a + b - 2)


def norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector when no triple repeats."""
    total = np.zeros(len(lengths))
    for a, b in GAPS:
        total += DECAY ** (2 * (a + b - 2)) * np.maximum(lengths + 2 - a - b, 0)
    return np.sqrt(np.maximum(total, 1.0))


def word_scores(words: Words, table: np.ndarray) -> np.ndarray:
    if not len(words.starts):
        return np.zeros(0)
    value = np.zeros(len(words.stream), np.float32)
    for feature, valid, weight in triples(words.stream):
        value[1 : len(feature) + 1] += table[feature] * (valid * np.float32(weight))
    # A triple counts for the word that holds its second position, never a SPACE.
    return np.add.reduceat(value, words.starts) / norms(words.lengths)


def top_scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Score of the highest-scoring word of each text; LOWEST for texts without words."""
    words = words_of(data, offsets)
    top = np.full(len(offsets) - 1, LOWEST)
    np.maximum.at(top, words.text, word_scores(words, table))
    return top


def word_features(words: list[str]) -> np.ndarray:
    w = words_of(*lower_bytes(pa.array(words, pa.large_string())))
    owner = np.repeat(np.arange(len(w.starts)), w.lengths + 1)
    out = np.zeros((len(words), DIM), np.float32)
    for feature, valid, weight in triples(w.stream):
        inside = np.flatnonzero(valid)
        np.add.at(out, (w.text[owner[np.minimum(inside, len(owner) - 1)]], feature[inside]), weight)
    out /= norms(np.bincount(w.text, w.lengths, len(words)))[:, None].astype(np.float32)
    return out


@dataclass
class Model:
    table: np.ndarray
    bias: float
    scale: float
    shift: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic, by its highest-scoring word."""
        top = top_scores(data, offsets, self.table) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.scale * top + self.shift, -30, 30)))


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Linear machine with squared hinge loss; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(ridge * weight.sum() * np.eye(x.shape[1]) + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: list[str], toxic: list[int], rounds: int = 5, landmarks: int = 300, seed: int = 7) -> Model | None:
    """Fit on labelled texts; None when a class is missing."""
    if not 0 < sum(toxic) < len(toxic):
        return None
    place: dict[str, int] = {}
    bags, keys = [], []
    for text, label in zip(texts, toxic, strict=True):
        words = np.array([place.setdefault(w, len(place)) for w in SPACED.sub(r"\1", text.lower()).split()], np.int64)
        bags.append(np.unique(words))
        edge = np.concatenate([[-1], words, [-1]])
        # Copies of a text repeat its contexts and so add nothing.
        context = (edge[:-2] * 0x9E3779B1 + edge[2:] * 0x85EBCA77) & 0xFFFFFF
        keys.append(np.unique((words * 2 + label) << 24 | context))
    vocabulary = list(place)
    seen = np.bincount(np.unique(np.concatenate(keys)) >> 24, minlength=2 * len(vocabulary)).reshape(-1, 2).astype(float)
    del keys, place
    long = np.array([len(w) >= 3 for w in vocabulary])
    share = seen.sum(0)
    score = np.log((seen[:, 1] + 0.1) / share[1]) - np.log((seen[:, 0] + 0.1) / share[0])
    clean = np.flatnonzero((seen[:, 0] > 0) & long)
    bags = [b[long[b]] for b in bags]
    guilty = [b for b, t in zip(bags, toxic, strict=True) if t and len(b)]
    column = lower_bytes(pa.array(vocabulary, pa.large_string()))
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        named: dict[int, float] = defaultdict(float)
        for bag in guilty:
            bag = bag[seen[bag, 0] == 0] if (seen[bag, 0] == 0).any() else bag
            best = bag[np.argsort(-score[bag], kind="stable")[:2]]
            for i in best:
                named[int(i)] += 1 / len(best)
        positive = np.array(sorted(named, key=lambda i: (-named[i], i))[:3000])
        hard = clean[np.argsort(-score[clean], kind="stable")[:2000]]
        negative = np.union1d(hard, rng.choice(clean, min(len(clean), 4000), replace=False))
        chosen = [*positive[: landmarks // 2], *rng.choice(negative, min(len(negative), landmarks // 2), replace=False)]
        basis = word_features([vocabulary[i] for i in chosen])
        values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
        good = values > 1e-4 * values.max()
        project = basis.T @ (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
        rows = np.concatenate([positive, negative])
        x = np.vstack([word_features([vocabulary[i] for i in rows[k : k + 300]]) @ project for k in range(0, len(rows), 300)])
        y = np.concatenate([np.ones(len(positive)), -np.ones(len(negative))])
        # A word that many toxic texts name weighs more than one that a single text does.
        weight = np.concatenate([[min(named[i], 20.0) for i in positive], np.full(len(negative), 1.0)])
        w = fit_svm(x.astype(float), y, weight)
        table = (project @ w[:-1]).astype(np.float32)
        score = top_scores(*column, table) + w[-1]
    model = Model(table, float(w[-1]), 1.0, 0.0)
    top = np.array([score[b].max() if len(b) else LOWEST for b in bags])
    model.scale, model.shift = calibrate(top, np.array(toxic))
    return model


def calibrate(top: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that separates clean from toxic top scores best."""
    edges = np.unique(top)
    cuts = (edges[1:] + edges[:-1]) / 2 if len(edges) > 1 else edges
    clean, bad = np.sort(top[toxic == 0]), np.sort(top[toxic == 1])
    wrong = len(clean) - np.searchsorted(clean, cuts) + np.searchsorted(bad, cuts)
    best = cuts[wrong == wrong.min()]
    # Learnt insults score higher than new forms of them, so the cut lies nearer to the clean texts.
    return 6.0, -6.0 * float(best[0] + 0.2 * (best[-1] - best[0]))


def training_sample(documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_TEXTS, size: int = TRAINING_BYTES) -> DataFrame:
    """At most ``limit`` labelled texts of each class and about ``size`` bytes in all: (text, label)."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("label = 1").orderBy(*order).limit(limit).union(known.where("label = 0").orderBy(*order).limit(limit))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    before = F.sum(F.octet_length("text")).over(Window.orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, -1))
    return texts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < size).select("text", "label")


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_TEXTS, size: int = TRAINING_BYTES) -> Model | None:
    """The model learnt from ``training_sample``, in one task; only the model reaches the driver."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        model = train([text for text, _ in rows], [known for _, known in rows])
        if model is not None:
            yield pa.RecordBatch.from_pylist([{**asdict(model), "table": model.table.tobytes()}])

    sample = training_sample(documents, labels, label, limit, size).coalesce(1)
    learnt = sample.mapInArrow(learn, "table binary, bias double, scale double, shift double").first()
    return learnt and Model(np.frombuffer(learnt.table, np.float32), learnt.bias, learnt.scale, learnt.shift)


def score_texts(docs: DataFrame, model: Model | None, text: str = "text", out: str = "score", keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all by default) and a toxicity score from 0 to 1 named ``out``."""
    keep = docs.columns if keep is None else keep
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias(out))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each byte of text takes some sixty bytes of working memory.
        for piece in text_slices(batches, text, 1 << 20):
            scores = shared.value.score(*lower_bytes(piece.column(piece.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*piece.select(keep).columns, pa.array(scores, pa.float64())], [*keep, out])

    schema = T.StructType([*docs.select(*keep).schema, T.StructField(out, T.DoubleType())])
    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: Model | None, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return score_texts(docs, model, text, "__toxicity").where(F.col("__toxicity") < threshold).drop("__toxicity")


def held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted; a fifth of the labels is never learnt from."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit(documents, read(spark, folder, "labels").where(~held_out()))
    return score_texts(documents, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
